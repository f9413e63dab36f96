"""Spark pipeline for analysing coding agent adoption by industry over time."""

__version__ = "0.1.0"
