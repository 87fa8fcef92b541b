"""Analytics and data jobs for a social feed service, built on PySpark."""

__version__ = "0.2.0"
