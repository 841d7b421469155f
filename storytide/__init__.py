"""Trend analytics over polled feeds of stories and comments, built on PySpark."""

__version__ = "0.1.0"
