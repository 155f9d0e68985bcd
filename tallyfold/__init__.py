"""Spark analytics for a shop, a restaurant, football leagues and daily stock quotes."""

__version__ = "0.1.0"
