"""Conversion and churn analytics on Spark: from raw event logs to readable decision trees."""

__version__ = "0.1.0"
