"""Timed comparisons that show whether caching, a layout or a setting pays on a given cluster."""
