"""Stored tables on plain Parquet: creation, safe writes, layouts, maintenance."""

from lakestrata.sinks.tables import GeneratedColumn, Table, materialize

__all__ = ["GeneratedColumn", "Table", "materialize"]
