"""Monthly flight-delay analytics on Spark: ingestion, medallion tables, features, models and reports."""

__version__ = "0.1.0"
