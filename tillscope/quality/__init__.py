"""Data quality checks on table size, completeness and keys. Checks report issues and never fail a job."""
