"""Order-funnel and customer-retention analytics on Spark DataFrames."""

__version__ = "0.1.0"
