"""Electricity-market analytics on Spark: feed ingestion, rollups, briefings and price forecasts."""

__version__ = "0.1.0"
