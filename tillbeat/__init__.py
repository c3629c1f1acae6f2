"""Batch and streaming reports on retail orders and city crime records, built on PySpark."""

__version__ = "0.1.0"
