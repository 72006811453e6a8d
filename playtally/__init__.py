"""Cleaning, loading and analysis of game telemetry on Apache Spark."""

__version__ = "0.1.0"
