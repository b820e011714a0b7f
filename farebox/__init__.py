"""Spark jobs that ingest taxi rides from a JSON message log into a table and compute dashboard metrics."""

__version__ = "0.3.0"
