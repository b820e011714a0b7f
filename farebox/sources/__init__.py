"""Data sources and sinks: message logs, catalogs, tables and Parquet directories."""
