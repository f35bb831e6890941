"""Ingest, clean, store and analyse ride-hailing trip records with Spark."""

__version__ = "0.1.0"
