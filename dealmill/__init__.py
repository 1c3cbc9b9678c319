"""PySpark jobs that turn crawled retail offers into a deal catalog, reports, alerts and models."""

__version__ = "0.1.0"
