"""Candlestick analytics for end-of-day market data, built from Spark DataFrame operations."""

__version__ = "0.1.0"
