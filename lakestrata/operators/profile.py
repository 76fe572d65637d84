"""Table profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_count_summary(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass: ``(column_name, null_count, row_count)``, one row per column."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            F.col("rows").alias("row_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*structs)))
