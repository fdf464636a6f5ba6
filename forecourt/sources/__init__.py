"""Data sources and sinks: delivery files, SQL databases and Parquet tables."""
