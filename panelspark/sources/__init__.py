"""Data sources and sinks: Parquet tables, CSV files, topics and keyed result tables."""
