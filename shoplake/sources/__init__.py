"""Readers and writers: store tables, CSV folders and the run-month layout."""

from shoplake.sources.store import (
    ARMS,
    CHANNELS,
    KEYS,
    RELATIONS,
    SCHEMAS,
    SHORT_NAMES,
    STORE_TABLES,
    read_store_table,
    read_store_tables,
    required_columns,
)

__all__ = [
    "ARMS",
    "CHANNELS",
    "KEYS",
    "RELATIONS",
    "SCHEMAS",
    "SHORT_NAMES",
    "STORE_TABLES",
    "read_store_table",
    "read_store_tables",
    "required_columns",
]
