"""Data sources and sinks: source tables, Parquet tables, the data lake and relational databases."""
