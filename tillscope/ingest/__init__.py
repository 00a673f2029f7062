"""Ingestion of raw CSV text into typed tables, tracking every malformed line."""
