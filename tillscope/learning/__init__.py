"""Shared utilities for forecasting and clustering models: feature preprocessing and deterministic partitioning."""
