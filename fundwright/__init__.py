"""Mutual-fund analytics on Spark: cleaning, warehousing, risk, performance and investor reports."""

__version__ = "0.1.0"
