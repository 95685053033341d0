"""Readers and writers: the only modules that touch storage."""

from starloom.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
