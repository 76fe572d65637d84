"""Differences between two tables of the same columns, neither of which needs a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of rows that are compared by checksum first; those that agree are not compared further.
GROUPS = 4096


def table_difference(left: DataFrame, right: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Every distinct row that the tables do not hold equally often, with its number in each.

    Rows fall into groups by a hash. Each group's rows are counted and their hashes added up in
    partial aggregation, which moves no rows; only groups whose sums differ are shuffled and
    compared row by row. Null equals null, and text must match exactly.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError("the tables have different columns")
    columns = left.columns
    # a hash passes over nulls, so where they stand is hashed too
    values = [*columns, *[F.isnull(c) for c in columns]]

    def sides(count: str, row: DataFrame) -> DataFrame:
        other = "right_copies" if count == "left_copies" else "left_copies"
        return row.select(*columns).withColumns(
            {count: F.lit(1), other: F.lit(0), "_group": F.pmod(F.xxhash64(*values), F.lit(groups))}
        )

    both = sides("left_copies", left).unionByName(sides("right_copies", right))
    sign = F.col("left_copies") - F.col("right_copies")
    sums = [
        F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") * sign).alias(f"sum{seed}") for seed in (1, 2)
    ]
    unequal = both.groupBy("_group").agg(F.sum(sign).alias("more"), *sums).where("more != 0 or sum1 != 0 or sum2 != 0")
    touched = [row[0] for row in unequal.select("_group").collect()]
    return (
        both.where(F.col("_group").isin(touched))
        .groupBy(*columns)
        .agg(F.sum("left_copies").alias("left_copies"), F.sum("right_copies").alias("right_copies"))
        .where("left_copies != right_copies")
    )
