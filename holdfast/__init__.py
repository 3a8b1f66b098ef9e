"""Customer-churn analytics on Spark: from raw transaction exports to explained predictions."""

__version__ = "0.1.0"
