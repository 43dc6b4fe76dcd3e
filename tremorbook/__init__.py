"""Earthquake feed ingestion, change data capture and port index snapshots on Apache Spark."""

__version__ = "0.1.0"
