"""A retail sales warehouse on PySpark: staging, star schema, reporting, auditing, streaming and ML models."""

__version__ = "0.1.0"
