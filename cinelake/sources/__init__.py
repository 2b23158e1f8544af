"""Readers and writers: landing tables, raw folders, zone tables and the catalog."""
from cinelake.sources.zones import load_table, save_table, table_path, write_and_read

__all__ = [
    "load_table",
    "save_table",
    "table_path",
    "write_and_read",
]
