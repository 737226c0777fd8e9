"""Ingestion, reports, maps and time-to-close models for a city's service requests, built on Apache Spark."""

__version__ = "0.1.0"
