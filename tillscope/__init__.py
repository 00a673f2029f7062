"""Weekly retail sales analytics on Spark: ingest, enrich, audit, report, forecast and cluster."""

__version__ = "0.1.0"
