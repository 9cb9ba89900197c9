"""A Spark sales data warehouse that builds a validated star schema and reports from extracts."""

__version__ = "0.2.0"
