"""Data checks. Each returns its violations; an empty result means the check passes.

Single checks (``check_unique`` ...) return the offending values or rows. ``check_report``
runs a declared set of checks on one table and returns failure counts as rows of
``(table_name, check_name, column_name, failures)``: every unique, not-null and
accepted-values check of the table comes out of one scan and one shuffle (one grouping
set per checked column); each relationship check is an anti join.
Matching in ``accepted_values`` is exact (case and white space count) and NULL passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "failures")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in more than one row: ``(value, occurrences)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside ``values`` with their row counts: ``(value, occurrences)``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _distinct_keys(parent: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Distinct non-null parent keys renamed to ``names``; dedup keeps repeated parents from multiplying rows."""
    keys = parent.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    return keys.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])).distinct()


def check_foreign_key(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Child rows whose key columns are all non-null and match no parent row in every pair.

    A child row with any NULL key column passes. Implemented as a left anti join against
    the distinct parent keys, so repeated parents never multiply child rows.
    """
    if len(child_columns) != len(parent_columns) or not child_columns:
        raise ValueError("child and parent key lists must be non-empty and of equal length")
    names = [f"__parent_key_{i}" for i in range(len(parent_columns))]
    keys = _distinct_keys(parent, parent_columns, names)
    cond = reduce(
        lambda a, b: a & b, [child[c] == keys[n] for c, n in zip(child_columns, names)]
    )
    non_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_columns])
    return child.where(non_null).join(keys, cond, "left_anti")


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-null ``column`` equals no ``parent_column`` value."""
    return check_foreign_key(child, [column], parent, [parent_column])


def check_primary_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Key values that repeat, plus NULL keys: ``(*key_columns, occurrences)``.

    A key with a NULL part is reported whatever its count; a complete key only when it
    occurs in more than one row.
    """
    if not key_columns:
        raise ValueError("a primary key needs at least one column")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_columns])
    return (
        df.groupBy(*key_columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | any_null)
    )


@dataclass
class TableChecks:
    """The checks declared on one table."""

    table_name: str
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)
    relationships: Sequence[tuple[str, DataFrame, str]] = ()


def _rows(table: str, pairs: Sequence[tuple[str, str, str]], agg_df: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into report rows; ``pairs`` = (check, column, agg column)."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            F.col(src).cast("bigint").alias("failures"),
        )
        for check, column, src in pairs
    ]
    return agg_df.select(F.inline(F.array(*structs)))


def _grouped_counts(df: DataFrame, checks: TableChecks) -> DataFrame | None:
    """All grouping-based checks of a table in one pass: one scan, one shuffle.

    Each checked column is one grouping set, so the row count per value of every checked
    column comes out of a single ``GROUPING SETS`` aggregate (partial aggregation runs
    before the shuffle). Plain null counts ride along as sums. A global aggregate over the
    grouped rows then yields every failure count.
    """
    grouped = list(dict.fromkeys([*checks.unique, *checks.accepted_values]))
    plain_nn = [c for c in checks.not_null if c not in checks.unique]
    if not grouped and not plain_nn:
        return None
    if not grouped:
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(plain_nn)]
        pairs = [("not_null", c, f"nn_{i}") for i, c in enumerate(plain_nn)]
        return _rows(checks.table_name, pairs, df.agg(*aggs))
    keys = [f"__g{i}" for i in range(len(grouped))]
    nulls = [f"__z{j}" for j in range(len(plain_nn))]
    base = df.select(
        *[F.col(c).alias(k) for c, k in zip(grouped, keys)],
        *[F.col(c).isNull().cast("bigint").alias(z) for c, z in zip(plain_nn, nulls)],
    )
    counted = base.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__gid"), *[F.sum(z).alias(z) for z in nulls]
    )
    width = len(keys)
    full = (1 << width) - 1
    aggs, pairs = [], []
    n = F.col("__n")
    for i, (c, k) in enumerate(zip(grouped, keys)):
        in_set = F.col("__gid") == full - (1 << (width - 1 - i))
        key = F.col(k)
        if c in checks.unique:
            aggs.append(F.count_if(in_set & key.isNotNull() & (n > 1)).alias(f"u_{i}"))
            pairs.append(("unique", c, f"u_{i}"))
            if c in checks.not_null:
                aggs.append(F.coalesce(F.sum(F.when(in_set & key.isNull(), n)), F.lit(0)).alias(f"un_{i}"))
                pairs.append(("not_null", c, f"un_{i}"))
        if c in checks.accepted_values:
            outside = key.isNotNull() & ~key.isin(list(checks.accepted_values[c]))
            aggs.append(F.count_if(in_set & outside).alias(f"av_{i}"))
            pairs.append(("accepted_values", c, f"av_{i}"))
    first_set = F.col("__gid") == full - (1 << (width - 1))
    for j, (c, z) in enumerate(zip(plain_nn, nulls)):
        aggs.append(F.coalesce(F.sum(F.when(first_set, F.col(z))), F.lit(0)).alias(f"nn_{j}"))
        pairs.append(("not_null", c, f"nn_{j}"))
    return _rows(checks.table_name, pairs, counted.agg(*aggs))


def check_report(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Failure counts for every declared check on ``df``, one row per check."""
    parts: list[DataFrame] = []
    grouped = _grouped_counts(df, checks)
    if grouped is not None:
        parts.append(grouped)
    for col, parent, parent_col in checks.relationships:
        bad = check_relationships(df, col, parent, parent_col).agg(F.count(F.lit(1)).alias("r"))
        parts.append(_rows(checks.table_name, [("relationships", col, "r")], bad))
    if not parts:
        raise ValueError(f"no checks declared for {checks.table_name}")
    return reduce(DataFrame.unionByName, parts)
