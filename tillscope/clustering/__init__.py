"""Clustering of stores by operational features and of store departments by seasonality."""
