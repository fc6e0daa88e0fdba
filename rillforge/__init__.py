"""Spark jobs for tabular data, from file and message stream ingestion through to prediction."""

__version__ = "0.1.0"
