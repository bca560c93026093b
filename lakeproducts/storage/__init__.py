"""The lake's storage layer: plain Parquet, JSON and CSV folders with atomic updates.

Data is never overwritten in place. Each write goes to a new folder that is then committed
atomically, so a job that fails at any point leaves every table readable and consistent.
"""
