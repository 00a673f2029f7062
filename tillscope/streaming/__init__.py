"""Structured Streaming jobs for the store feed and CSV uploads.

Each job takes a stream and an output folder and returns an unstarted writer, so the caller can
use :func:`tillscope.streaming.batches.run_available_now` or run it indefinitely. Late reports are
always accepted, so there are no watermarks. When restarted on the same folder, a job resumes from
its checkpoint without losing or duplicating rows.
"""
