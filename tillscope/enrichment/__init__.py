"""Build the enriched sales table, impute missing values and apply incremental updates."""
