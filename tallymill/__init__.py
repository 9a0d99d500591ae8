"""Extract, validate, load and profile survey indicators and landed API data with Spark."""

__version__ = "0.2.0"
