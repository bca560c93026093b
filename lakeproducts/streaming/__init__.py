"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and then exits, so it can be
scheduled at any frequency. Spark's checkpoint tracks processed files. Every batch handler is
idempotent because an interrupted micro-batch is replayed on restart.
"""
