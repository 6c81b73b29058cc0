"""Outputs: compressed and partitioned Parquet writes, catalog tables, staged publishes."""
