"""Compaction: rewrite many small files into fewer large ones without changing rows.

Only partitions that hold more files than their size calls for are rewritten (an unpartitioned
table counts as one partition); the others keep their files. A partition never
ends up with more files than before.

* Unpartitioned table: the rows are written as a new version that replaces the old one.
* Partitioned table: the crowded partitions (of all, or of those matching a predicate on
  partition columns) are rewritten through dynamic partition overwrite. A predicate that names
  any other column is rejected before anything changes (a dynamic overwrite would
  otherwise replace each partition with only its matching rows).

Sizes come from the metadata of the rows read (``_metadata``), so they are computed by the
cluster, not by listing folders on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.sinks.tables import Table, _quote, cluster_rows, restrict_partitions, session_settings

# The size that compaction aims at for a file.
FILE_BYTES = 128 * 1024 * 1024


def _partition_predicate(table: Table, where: str) -> None:
    """Raise unless ``where`` resolves against the partition columns alone."""
    if not table.partition_columns():
        raise ValueError(f"table {table.name.dotted} is not partitioned; compact it whole")
    if not table.uses_only_partition_columns(where):
        raise ValueError(
            f"compaction predicate must use partition columns {table.partition_columns()} only: {where}"
        )


def _partition_sizes(rows: DataFrame, parts: list[str], file_bytes: int) -> DataFrame:
    """Per partition: its values as ``p0, p1, ...``, rows, files, and the files its size calls for."""
    names = [f"p{i}" for i in range(len(parts))]
    files = rows.groupBy(
        *[F.col(_quote(p)).alias(n) for p, n in zip(parts, names)],
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
    ).agg(F.count(F.lit(1)).alias("n"))
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / F.lit(file_bytes)))
    return files.groupBy(*names).agg(
        F.sum("n").alias("num_rows"), F.countDistinct("file").alias("files"), wanted.cast("bigint").alias("wanted")
    )


def compact(table: Table, where: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact the table, or the partitions matching ``where``; returns one metrics row.

    Columns: ``files_removed, files_added, num_rows`` and, for a partition predicate,
    ``partitions_compacted`` first. The last two cover all selected partitions, also those whose
    files are fine as they are.
    """
    spark = table.spark
    where = (where or "").strip() or None
    if where:
        _partition_predicate(table, where)
    parts = table.partition_columns()

    def selected() -> DataFrame:
        rows = spark.table(table.sql_name)
        return rows.where(where) if where else rows

    sizes = _partition_sizes(selected(), parts, file_bytes)
    crowded = sizes.where("files > wanted")
    total = sizes.agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("num_rows").alias("num_rows"),
        F.sum("files").alias("files"),
        F.sum(F.when(F.expr("files > wanted"), F.col("files"))).alias("removed"),
        F.sum(F.when(F.expr("files > wanted"), F.col("wanted"))).alias("wanted"),
    ).first()
    added = 0
    if total["removed"]:
        _rewrite(table, selected(), parts, crowded, total["wanted"])
        table.refresh()
        files_after = selected().agg(F.countDistinct("_metadata.file_path")).first()[0]
        added = files_after - (total["files"] - total["removed"])
    values = [total["removed"] or 0, added, total["num_rows"] or 0]
    schema = "files_removed bigint, files_added bigint, num_rows bigint"
    if where:
        values = [total["partitions"]] + values
        schema = "partitions_compacted bigint, " + schema
    return spark.createDataFrame([tuple(values)], schema)


def _rewrite(table: Table, rows: DataFrame, parts: list[str], crowded: DataFrame, files: int) -> None:
    """Rewrite the crowded partitions, in ``files`` files overall."""
    columns = [F.col(_quote(c)) for c in rows.columns]
    cluster = table.cluster_columns()
    if cluster:
        table._replace_with(cluster_rows(rows, cluster, files), {}, laid_out=True)
        return
    if not parts:
        table._replace_with(rows.repartition(files), {}, laid_out=True)
        return
    rows = restrict_partitions(rows, parts[0], crowded.select(F.col("p0").alias(parts[0])))
    same = reduce(lambda a, b: a & b, [rows[_quote(p)].eqNullSafe(crowded[f"p{i}"]) for i, p in enumerate(parts)])
    # the rows of a partition are dealt out to as many tasks as it should have files
    dealt = rows.join(crowded, same).withColumn("__file", F.monotonically_increasing_id() % F.col("wanted"))
    out = dealt.repartition(files, *[F.col(_quote(p)) for p in parts], "__file").select(*columns)
    # every rewritten partition is present in the output, so a dynamic overwrite
    # replaces exactly those; Spark allows it while reading the same table
    with session_settings(table.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        out.write.insertInto(table.sql_name, overwrite=True)
