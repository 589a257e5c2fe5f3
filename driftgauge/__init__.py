"""Spark jobs that monitor drift and model quality for a deployed classifier."""

__version__ = "0.1.0"
