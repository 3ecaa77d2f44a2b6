"""Readers and writers: parquet extracts, JDBC, sync names, poll answers, sinks."""

from tillsync.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
