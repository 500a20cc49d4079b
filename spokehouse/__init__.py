"""A bike-share data warehouse on Spark that builds history tables and KPIs from landed files."""

__version__ = "0.1.0"
