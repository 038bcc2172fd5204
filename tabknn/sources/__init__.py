"""Data sources and sinks: Parquet tables, incoming CSV files, and tables maintained by jobs."""
