"""Reading stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.names import TableName
from lakestrata.sinks.tables import Table


def table_scan(spark: SparkSession, table: str, schema: str | None = None, catalog: str | None = None) -> DataFrame:
    """All current rows of a stored table, columns in declared order.

    Empty name parts are dropped. Each call is a new lazy scan, so it sees later writes.
    Reading a missing table raises an analysis error.
    """
    return Table(spark, TableName(table, schema, catalog)).df
