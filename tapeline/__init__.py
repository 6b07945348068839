"""Tapeline: Spark jobs and analytics for equity trades and quotes."""

__version__ = "0.1.0"
