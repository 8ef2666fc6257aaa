"""A taxi trip data warehouse on PySpark: monthly loads, data quality checks, marts and analytics."""

__version__ = "0.2.0"
