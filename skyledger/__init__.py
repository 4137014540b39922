"""Weather, administrative-area and railway-station tables, built from landed responses with Spark."""

__version__ = "0.1.0"
