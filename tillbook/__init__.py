"""Retention and revenue analytics for an online shop, built on Spark."""

__version__ = "0.2.0"
