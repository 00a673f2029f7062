"""Forecast weekly department sales with tree models and evaluate their accuracy."""
