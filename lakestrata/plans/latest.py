"""Stored tables with one row per key, whatever order their input arrives in.

Rows of a key are combined into one: their latest (``LatestRows``), or whatever a function makes of
them. Tables are partitioned by a hash of the key, and a merge reads and rewrites only the
partitions of the keys it brings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.plans.incremental import BUCKET, PROP_BUCKETS, key_bucket, merge_partitions, table_buckets
from lakestrata.sinks.tables import Table, materialize_table, restrict_partitions


class KeyedRows:
    """``combine`` makes one row per key of rows with the stored columns.

    It must give the same for any order and grouping of its input, and for rows that come again. A
    table begins with a partition for about ``partition_rows`` rows and is dealt anew, into more,
    once they hold four times as many.
    """

    def __init__(
        self, table: Table, key: Sequence[str], combine: Callable[[DataFrame], DataFrame],
        partition_rows: int = 1_000_000,
    ):
        self.table, self.key, self.combine, self.partition_rows = table, key, combine, partition_rows

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, key_bucket(F.struct(*self.key), buckets))

    def _store_whole(self, rows: DataFrame, count: int) -> None:
        buckets = max(1, -(-count // self.partition_rows))
        materialize_table(
            self.table, self._dealt(rows, buckets), partition_by=[BUCKET], properties={PROP_BUCKETS: str(buckets)}
        )

    def merge(self, batch: DataFrame) -> None:
        """Take in new rows; merging rows again, or in another order, gives the same table.

        A merge that fails leaves the rows as they were.
        """
        if not self.table.exists():
            self._store_whole(self.combine(batch), batch.count())
            return
        buckets = table_buckets(self.table, 1)
        new = self._dealt(batch, buckets)
        stored = restrict_partitions(self.table.df, BUCKET, new)
        merge_partitions(self.table, self._dealt(self.combine(stored.unionByName(new).drop(BUCKET)), buckets))
        count = self.table.df.count()
        if count > 4 * self.partition_rows * buckets:
            self._store_whole(self.rows, count)

    @property
    def rows(self) -> DataFrame:
        return self.table.df.drop(BUCKET)


class LatestRows(KeyedRows):
    """``version`` orders the rows of a key; rows equal in both are copies.

    ``withdrawn`` names a boolean column. A latest row that has it set is kept, unseen by readers,
    so that an older one that arrives after it cannot bring the key back.
    """

    def __init__(
        self, table: Table, key: Sequence[str], version: str, withdrawn: str | None = None,
        partition_rows: int = 1_000_000,
    ):
        super().__init__(table, key, self._latest, partition_rows)
        self.version, self.withdrawn = version, withdrawn

    def _latest(self, rows: DataFrame) -> DataFrame:
        """One row per key, reduced before the shuffle where a key has many."""
        last = F.max_by(F.struct(*rows.columns), F.struct(self.version)).alias("last")
        return rows.groupBy(*self.key).agg(last).select("last.*")

    @property
    def df(self) -> DataFrame:
        """The latest row of every key that is not withdrawn."""
        return self.rows.where(~F.col(self.withdrawn)).drop(self.withdrawn) if self.withdrawn else self.rows


def forecast_latest(spark: SparkSession, env: Environment) -> LatestRows:
    """The last issued forecast of every location and date."""
    table = Table(spark, env.table("silver", "forecast_latest"))
    return LatestRows(table, ["location_key", "forecast_date"], "issued_at")
