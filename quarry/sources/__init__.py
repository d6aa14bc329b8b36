"""Readers: landed parquet tables, delimited files, raw file listings and zip archives."""

from quarry.sources.tables import landed_table_name, read_table, register_external, table_path

__all__ = ["landed_table_name", "read_table", "register_external", "table_path"]
