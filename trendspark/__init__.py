"""Trend-following research on large panels of asset returns, built on PySpark."""

__version__ = "0.1.0"
