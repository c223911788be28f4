"""Spark jobs for a health insurer: warehouse loads, county risk models and policy quoting."""

__version__ = "0.1.0"
