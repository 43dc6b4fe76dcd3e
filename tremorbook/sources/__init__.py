"""Data sources and sinks: Parquet tables, topics, CSV snapshots and databases."""
