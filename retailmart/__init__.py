"""Spark jobs that turn many retailers' operational tables into published datasets and reports."""

__version__ = "0.1.0"
