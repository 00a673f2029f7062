"""Orchestration of the batch jobs as a single resumable pipeline."""
