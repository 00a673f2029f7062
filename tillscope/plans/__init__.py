"""Execution utilities: size checks, caching, concurrent jobs and query plan inspection."""
