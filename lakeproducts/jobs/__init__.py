"""Batch jobs that read sources, run the plans and write to the lake.

All jobs are idempotent: rerunning after an interruption at any point produces the same tables.
"""
