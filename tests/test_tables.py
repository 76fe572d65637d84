"""Table toolkit: what a stored table looks like after each operation."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from lakestrata.names import Environment, TableName
from lakestrata.sinks.maintenance import compact
from lakestrata.sinks.tables import GeneratedColumn, Table, materialize, session_settings
from lakestrata.sources.catalog import table_scan

_ids = itertools.count()


@pytest.fixture()
def table(spark):
    return Table(spark, Environment(tag=f"t{next(_ids)}").table("bronze", "t"))


@pytest.fixture()
def rows(spark):
    data = [(i, f"n{i % 3}", dt.date(2025, 1, 1 + i % 4), None if i % 5 == 0 else float(i)) for i in range(40)]
    return spark.createDataFrame(data, "id bigint, name string, day date, value double")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(df):
    return {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}


def test_create_keeps_existing_rows_and_rejects_two_layouts(table, rows):
    table.create_if_not_exists(rows.schema, properties={"layer": "bronze"})
    table.append(rows)
    table.create_if_not_exists(rows.schema, properties={"layer": "bronze"})
    assert bag(table.df) == bag(rows)
    assert table.properties()["layer"] == "bronze"
    other = Table(table.spark, table.name.with_table("u"))
    with pytest.raises(ValueError):
        other.create_if_not_exists(rows.schema, cluster_by=["id"], partition_by=["day"])
    assert not other.exists()


def test_append_matches_columns_by_name(table, rows):
    table.append(rows)
    table.append(rows.select(*reversed(rows.columns)))
    assert bag(table.df) == sorted(bag(rows) * 2, key=repr)
    for bad in (rows.withColumn("extra", F.lit(1)), rows.drop("value")):
        with pytest.raises(ValueError):
            table.append(bad)
    assert table.df.count() == 80


def test_overwrite_keeps_definition_and_survives_failure(table, rows):
    table.create_if_not_exists(rows.schema, partition_by=["day"], properties={"team": "ops"})
    table.append(rows)
    table.overwrite(rows.where("id < 10"))
    assert bag(table.df) == bag(rows.where("id < 10"))
    table.overwrite(table.df.where("id < 5"))  # from itself
    assert table.df.count() == 5
    failing = table.df.withColumn("value", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception):
        table.overwrite(failing)
    assert table.df.count() == 5
    assert table.properties()["team"] == "ops" and table.partition_columns() == ["day"]
    assert table.df.columns == rows.columns


def test_skip_and_fail_modes(table, rows, spark):
    table.write(rows, "ignore")
    table.write(rows.limit(1), "ignore")
    with pytest.raises(ValueError):
        table.write(rows.limit(1), "errorifexists")
    assert table.df.count() == 40


def test_writer_options(table, rows):
    with pytest.raises(ValueError):
        table.append(rows, options={"someUnknownOption": "x"})
    assert not table.exists()
    table.append(rows, options={"compression": "zstd"})
    assert all(".zstd." in f for f in files(table.df))
    wider = rows.withColumn("extra", F.lit("x"))
    with pytest.raises(ValueError):
        table.append(wider)
    table.append(wider, options={"mergeSchema": "true"})
    assert table.df.columns == rows.columns + ["extra"]
    assert table.df.where("extra IS NULL").count() == 40
    table.overwrite(rows.select("id"), options={"overwriteSchema": "true"})
    assert table.df.columns == ["id"] and table.df.count() == 40


def test_partitioned_layout_and_pruning(table, rows):
    table.create_if_not_exists(rows.schema, partition_by=["day"])
    table.append(rows)
    assert table.df.columns == rows.columns
    for path in files(table.df):
        day = path.split("day=")[1].split("/")[0]
        in_file = table.df.where(F.col("_metadata.file_path") == path).select("day").distinct().collect()
        assert [str(r.day) for r in in_file] == [day]
    one_day = table.df.where(F.col("day") == dt.date(2025, 1, 2))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert bag(one_day) == bag(rows.where(F.col("day") == dt.date(2025, 1, 2)))


def test_clustered_files_cover_disjoint_ranges(table, spark):
    data = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v"))
    table.create_if_not_exists(data.schema, cluster_by=["k"])
    # keep every range partition as its own file on this small input
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(data)
    ranges = sorted(
        (r.lo, r.hi)
        for r in table.df.groupBy(F.col("_metadata.file_path")).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    )
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    # one key holding most rows is split over several files, each covering that key only
    hot = data.select(F.when(F.col("v") % 4 != 0, F.lit(7)).otherwise(F.col("k")).alias("k"), "v")
    t2 = Table(spark, table.name.with_table("hot"))
    t2.create_if_not_exists(hot.schema, cluster_by=["k"])
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        t2.append(hot)
    spans = t2.df.groupBy(F.col("_metadata.file_path")).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    assert sum(1 for r in spans if r.lo == r.hi == 7) > 1
    assert bag(t2.df) == bag(hot)
    assert table.cluster_columns() == ["k"]
    with pytest.raises(ValueError):
        Table(spark, table.name.with_table("u")).create_if_not_exists(data.schema, cluster_by=["k"], partition_by=["v"])


@pytest.mark.parametrize("keys", [("k", "day"), ("day", "name")])
def test_every_clustering_key_skips_files(table, spark, keys):
    data = spark.range(0, 20_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("k"),
        F.date_add(F.lit("2025-01-01").cast("date"), F.pmod(F.hash("id"), F.lit(300))).alias("day"),
        F.when(F.col("id") % 50 > 0, F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 8)).alias("name"),
    )
    table.create_if_not_exists(data.schema, cluster_by=keys)
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}):
        table.append(data)
    assert bag(table.df) == bag(data)
    wanted = {"k": (600, 610), "day": (dt.date(2025, 4, 20), dt.date(2025, 4, 24)), "name": ("50", "54")}
    for key in keys:
        low, high = wanted[key]
        ranges = table.df.groupBy(F.col("_metadata.file_path")).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
        read = [r for r in ranges if r.lo is not None and r.lo <= high and r.hi >= low]
        assert len(ranges) > 30 and len(read) < 0.5 * len(ranges)


def test_generated_columns(table, spark):
    base = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23, 0), None), (dt.datetime(2025, 1, 2, 1, 0), dt.datetime(2025, 1, 3, 0, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    gen = [GeneratedColumn("da", "date", "CAST(a AS DATE)"), GeneratedColumn("db", "date", "CAST(b AS DATE)")]
    table.create_if_not_exists(base.schema, generated_columns=gen)
    table.append(base)
    assert sorted((r.da, r.db) for r in table.df.collect()) == [
        (dt.date(2025, 1, 1), None),
        (dt.date(2025, 1, 2), dt.date(2025, 1, 3)),
    ]
    good = base.withColumn("da", F.to_date("a")).withColumn("db", F.to_date("b"))
    table.append(good)
    with pytest.raises(Exception):
        table.append(good.withColumn("db", F.lit(dt.date(2000, 1, 1))))
    assert table.df.count() == 4


def test_compaction(table, rows, spark):
    table.create_if_not_exists(rows.schema)
    for i in range(6):
        table.append(rows.where(F.col("id") % 6 == i).coalesce(1))
    before = bag(table.df)
    (m,) = compact(table).collect()
    assert (m.files_removed, m.files_added, m.num_rows) == (6, 1, 40)
    assert bag(table.df) == before

    parts = Table(spark, table.name.with_table("p"))
    parts.create_if_not_exists(rows.schema, partition_by=["day"])
    for i in range(3):
        parts.append(rows.where(F.col("id") % 3 == i).coalesce(1))
    untouched = {f for f in files(parts.df) if "day=2025-01-01" not in f}
    with pytest.raises(ValueError):
        compact(parts, "value > 3")
    (m,) = compact(parts, "day = DATE'2025-01-01'").collect()
    assert (m.partitions_compacted, m.files_removed, m.files_added) == (1, 3, 1)
    assert untouched <= files(parts.df)
    assert bag(parts.df) == bag(rows)


def test_compaction_leaves_large_files_alone(table, rows, spark):
    table.create_if_not_exists(rows.schema, partition_by=["day"])
    table.append(rows.where(F.col("id") % 2 == 0).coalesce(1))
    jan1 = F.col("day") == dt.date(2025, 1, 1)
    table.append(rows.where((F.col("id") % 2 == 1) | jan1).coalesce(1))
    before = bag(table.df)
    kept = files(table.df)
    # every file is larger than this size
    (m,) = compact(table, file_bytes=100).collect()
    assert (m.files_removed, m.files_added, m.num_rows) == (0, 0, len(before))
    assert files(table.df) == kept
    (m,) = compact(table).collect()
    assert m.files_added < m.files_removed
    assert len(files(table.df)) == 4
    assert bag(table.df) == before


def test_upsert_and_delete_by_key(table, rows, spark):
    table.append(rows)
    new = rows.where("id IN (3, 4)").withColumn("name", F.lit("new"))
    added = new.where("id = 3").withColumn("id", F.lit(None).cast("bigint"))
    table.upsert(new.unionByName(added), ["id"])
    table.upsert(added, ["id"])
    want = rows.where("id NOT IN (3, 4)").unionByName(new)
    assert bag(table.df) == bag(want.unionByName(added))
    table.delete_keys(added.select("id"), ["id"])
    assert bag(table.df) == bag(want)
    table.delete_where("name = 'new' OR value > 30")
    assert bag(table.df) == bag(want.where("NOT (name = 'new' OR coalesce(value, 0) > 30)"))


def test_append_rejects_types_that_lose_digits(table, spark):
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="lose digits"):
        table.append(spark.sql("SELECT 3.99 AS id"))
    assert table.df.count() == 2


def test_a_schema_keeps_the_root_it_was_created_with(table, spark, tmp_path):
    table.create_schema_if_not_exists(f"{tmp_path}/own/")
    table.append(spark.range(3))
    table.create_schema_if_not_exists(f"{tmp_path}/other")
    with session_settings(spark, {f"lakestrata.lake.root.{table.name.schema}": f"{tmp_path}/third"}):
        table.overwrite(spark.range(5))
        Table(spark, table.name.with_table("second")).append(spark.range(2))
    assert table.df.count() == 5
    assert all(f"{tmp_path}/own/" in f for f in files(table.df) | files(spark.table(table.name.with_table("second").sql(spark))))


@pytest.mark.parametrize("bad", ["cast(id as double) + 0.5 as id", "array(id) as id"])
def test_a_refused_append_does_not_widen_the_table(table, spark, bad):
    table.append(spark.range(3))
    with pytest.raises(Exception):
        table.append(spark.range(3).selectExpr(bad, "1 as extra"), {"mergeSchema": "true"})
    assert table.df.columns == ["id"] and table.df.count() == 3


def test_a_schema_may_have_its_own_storage_root(table, spark, tmp_path):
    schema = table.name.schema
    with session_settings(spark, {f"lakestrata.lake.root.{schema}": str(tmp_path)}):
        table.append(spark.range(3))
    assert all(str(tmp_path) in f for f in files(table.df))


def test_replace_where_and_dynamic_overwrite(table, rows, spark):
    table.create_if_not_exists(rows.schema, partition_by=["day"])
    table.append(rows)
    jan2 = F.col("day") == dt.date(2025, 1, 2)
    new = rows.where(jan2).withColumn("value", F.lit(-1.0))
    with pytest.raises(ValueError):
        table.overwrite(rows, options={"replaceWhere": "day = DATE'2025-01-02'"})
    table.overwrite(new, options={"replaceWhere": "day = DATE'2025-01-02'"})
    assert bag(table.df) == bag(rows.where(~jan2).unionByName(new))
    # a predicate on the partition column rewrites only the matching partitions
    untouched = files(table.df.where(F.col("day") != dt.date(2025, 1, 2)))
    jan1 = rows.where(F.col("day") == dt.date(2025, 1, 1)).withColumn("value", F.lit(-2.0))
    table.overwrite(jan1, options={"replaceWhere": "day BETWEEN DATE'2025-01-01' AND DATE'2025-01-02'"})
    want = rows.where(F.col("day") > dt.date(2025, 1, 2)).unionByName(jan1)
    assert bag(table.df) == bag(want)
    assert {f for f in untouched if "day=2025-01-01" not in f} <= files(table.df)
    table.overwrite(new, options={"replaceWhere": "day = DATE'2025-01-02'"})
    keep = files(table.df.where(~jan2))
    table.overwrite(new.limit(2), options={"partitionOverwriteMode": "dynamic"})
    assert table.df.where(jan2).count() == 2
    assert keep <= files(table.df)
    assert table.df.where(~jan2).count() == rows.where(F.col("day") > dt.date(2025, 1, 2)).count() + jan1.count()


def test_materialize_and_scan(spark, rows):
    env = Environment(tag=f"m{next(_ids)}")
    t = materialize(spark, "model", rows, env.schema_name("default"), f"  {env.schema_name('silver')} ")
    assert t.name.schema == env.schema_name("silver")
    t2 = materialize(spark, "model", rows.select("id"), env.schema_name("default"), env.schema_name("silver"))
    assert t2.df.columns == ["id"]
    with pytest.raises(Exception):
        materialize(spark, "model", rows.select(F.raise_error(F.lit("made-up failure")).alias("x")), "", env.schema_name("silver"))
    assert table_scan(spark, "model", env.schema_name("silver")).columns == ["id"]
    with pytest.raises(Exception):
        table_scan(spark, "missing", env.schema_name("silver"))


def test_names_fold_unknown_catalog(spark):
    name = TableName("trips", "silver", "lake_dev")
    assert name.dotted == "lake_dev.silver.trips"
    assert name.parts(spark) == ["lake_dev__silver", "trips"]
    assert TableName("t", "", None).dotted == "t"
    assert TableName("t", "s", "spark_catalog").parts(spark) == ["spark_catalog", "s", "t"]


@pytest.mark.parametrize("mode", ["append", "overwrite", "ignore"])
def test_failed_first_write_leaves_no_table(spark, table, mode):
    bad = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception):
        table.write(bad, mode)
    assert not table.exists()
    table.write(spark.range(3), mode)
    assert table.df.count() == 3


def test_overwrite_that_fails_while_writing_keeps_rows_and_layout(spark, table):
    rows = spark.range(10).withColumn("part", F.col("id") % 2)
    table.create_if_not_exists(rows.schema, partition_by=["part"], properties={"owner_team": "trips"})
    table.append(rows)
    with pytest.raises(Exception):
        table.overwrite(rows.limit(2), options={"compression": "brotli"})
    assert table.df.count() == 10
    table.overwrite(table.df.where("id < 4"))
    assert sorted(r.id for r in table.df.collect()) == [0, 1, 2, 3]
    assert table.partition_columns() == ["part"]
    assert table.properties()["owner_team"] == "trips"


def test_write_brings_back_the_old_version_after_a_stop_between_renames(spark, table):
    table.append(spark.range(5))
    spark.sql(f"ALTER TABLE {table.sql_name} RENAME TO {table._sibling('old').sql_name}")
    table.append(spark.range(5, 7))
    assert table.df.count() == 7


def test_unsupported_overwrite_creates_nothing(spark, table):
    with pytest.raises(ValueError):
        table.overwrite(spark.range(3), options={"partitionOverwriteMode": "dynamic"})
    assert not table.exists()
