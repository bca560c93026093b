"""PySpark ingestion, data products, quality checks and reports for research and emissions data."""

__version__ = "0.1.0"
