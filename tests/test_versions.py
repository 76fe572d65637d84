"""Tables that keep their earlier versions."""

from __future__ import annotations

import glob
import itertools

import pytest
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.sinks import versions
from lakestrata.sinks.versions import VersionedTable

_ids = itertools.count()


@pytest.fixture
def table(spark):
    return VersionedTable(spark, Environment(tag=f"versions{next(_ids)}").table("bronze", "numbers"))


def numbers(df):
    return sorted(r[0] for r in df.collect())


def part_folders(table):
    folder = table.parts.version().removeprefix("file:")
    return sorted(int(f.split("=")[1]) for f in glob.glob(f"{folder}/{versions.PART}=*"))


def test_every_write_is_a_version_that_can_be_read_and_restored(spark, table):
    assert table.append(spark.range(3)) == 1
    assert table.append(spark.range(2)) == 2
    assert table.overwrite(table.df.where("id = 0")) == 3
    assert numbers(table.df) == [0, 0]
    assert table.restore(2) == 4
    assert table.append(spark.range(7, 8)) == 5
    assert table.overwrite(spark.range(0)) == 6
    expected = [[0, 1, 2], [0, 0, 1, 1, 2], [0, 0], [0, 0, 1, 1, 2], [0, 0, 1, 1, 2, 7], []]
    assert [numbers(table.as_of(v)) for v in table.versions] == expected
    assert numbers(table.df) == []


def test_forgotten_versions_leave_no_files_that_others_do_not_need(spark, table):
    table.append(spark.range(3))
    table.overwrite(spark.range(5))
    table.append(spark.range(5, 6))
    table.restore(1)
    assert table.forget_versions(2) == []
    assert table.versions == [3, 4] and part_folders(table) == [1, 2, 3]
    assert table.forget_versions(1) == []
    assert part_folders(table) == [1] and numbers(table.df) == [0, 1, 2]
    for action in (table.as_of, table.restore):
        with pytest.raises(ValueError, match="no version 3"):
            action(3)
    assert table.versions == [4] and numbers(table.df) == [0, 1, 2]
    # numbers are not used again
    assert table.append(spark.range(1)) == 5


def test_files_of_another_process_are_reported_and_kept(spark, table):
    table.overwrite(spark.range(3))
    table.overwrite(spark.range(1))
    versions._OWN_PARTS.clear()
    assert table.forget_versions(1) == [1]
    assert part_folders(table) == [1, 2] and numbers(table.df) == [0]


def test_a_failed_write_changes_nothing(spark, table):
    table.append(spark.range(3))
    failing = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("bigint")))
    for write in (table.append, table.overwrite):
        with pytest.raises(Exception, match="stop"):
            write(failing)
    with pytest.raises(ValueError):
        table.append(spark.range(3).withColumnRenamed("id", "other"))
    assert table.versions == [1] and numbers(table.df) == [0, 1, 2]
    assert table.append(spark.range(1)) == 2 and numbers(table.df) == [0, 0, 1, 2]
