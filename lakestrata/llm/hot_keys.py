"""Keys that hold so many rows that one task should not get them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is hot, so there are fewer than 500 hot keys.
HOT_SHARE = 0.002
SALTS = 64


def hot_keys(rows: DataFrame, key: Column) -> list[int]:
    """The values of a 64-bit key that hold over ``HOT_SHARE`` of all rows, by a frequency sketch.

    The sketch is merged in partial aggregation and has a fixed size. It may miss or add a key
    near the limit, so its keys may steer where rows go but not what becomes of them.
    """
    most = round(1 / HOT_SHARE)
    keys = rows.select(key.alias("key"))
    found, total = keys.agg(F.expr(f"approx_top_k(key, {most}, {16 * most})"), F.count("*")).first()
    return [item["item"] for item in found or () if item["count"] > total * HOT_SHARE]


def salt(key: Column, hot: list[int], spread: Column) -> Column:
    """0 for most rows; those of a hot key are dealt over ``SALTS`` values by a hash of ``spread``."""
    return F.when(key.isin(hot), F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(0).cast("int")


def all_salts(key: Column, hot: list[int]) -> Column:
    """Every value that ``salt`` gives to rows of this key, as an array."""
    return F.when(key.isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
