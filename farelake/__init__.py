"""A medallion (Bronze, Silver, Gold) data lake for cab trips, built on PySpark DataFrames."""

__version__ = "0.1.0"
