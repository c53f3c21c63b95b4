"""Book retail analytics on PySpark: ingestion, trading, reporting and recommendations."""

__version__ = "0.1.0"
