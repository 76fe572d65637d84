"""Versions of trips, forecasts and customers: jobs against reference SQL, merges in any order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakestrata.jobs import fresh_environment
from lakestrata.jobs import history as jobs
from lakestrata.jobs import history_sql as sql
from lakestrata.operators.difference import table_difference
from lakestrata.sources.files import read_input
from tests.oracle import assert_matches_sql, duck_rows, multiset

CASES = [
    (jobs.trip_version_periods_job, sql.TRIP_VERSION_PERIODS_SQL),
    (jobs.trips_as_reported_job, sql.TRIPS_AS_REPORTED_SQL),
    (jobs.trips_with_forecast_job, sql.TRIPS_WITH_FORECAST_SQL),
    (jobs.trip_weather_daily_job, sql.TRIP_WEATHER_DAILY_SQL),
    (jobs.forecast_revision_by_lead_job, sql.FORECAST_REVISION_BY_LEAD_SQL),
    (jobs.forecast_version_history_job, sql.FORECAST_VERSION_HISTORY_SQL),
    (jobs.customer_cohort_retention_job, sql.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job, statement", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_reference(spark, request, data, job, statement):
    folder = request.getfixturevalue(data)
    assert_matches_sql(job(spark, folder), folder, statement)


@pytest.mark.parametrize("seed", range(3))
def test_feed_merges_give_one_table_for_every_split_and_order(spark, odd, seed):
    feed = read_input(spark, odd, "trip_feed")
    trips = jobs.trips_from_feed(spark, fresh_environment())
    rng = random.Random(seed)
    parts = rng.randint(2, 4)
    part = F.pmod(F.xxhash64("trip_id", "received_at", F.lit(seed)), F.lit(parts))
    order = rng.sample(range(parts), parts)
    for number in [*order, order[0]]:
        trips.merge(feed.where(part == number))
    _, want = duck_rows(odd, sql.TRIPS_FROM_FEED_SQL)
    assert multiset(map(tuple, trips.df.collect())) == multiset(want)


def test_a_late_message_does_not_revive_a_voided_trip_and_failures_change_nothing(spark):
    rows = "trip_id long, received_at timestamp_ntz, voided boolean, fare_amount double"

    def batch(*messages):
        texts = [(i, f"2025-01-{day:02}", voided, fare) for i, day, voided, fare in messages]
        return spark.createDataFrame(texts, rows.replace("timestamp_ntz", "string")).withColumn(
            "received_at", F.col("received_at").cast("timestamp_ntz")
        )

    trips = jobs.trips_from_feed(spark, fresh_environment())
    trips = type(trips)(trips.table, trips.key, trips.version, trips.withdrawn, partition_rows=4)

    def fares():
        return {r.trip_id: r.fare_amount for r in trips.df.collect()}

    trips.merge(batch((1, 5, True, None), (2, 5, False, 2.0)))
    trips.merge(batch((1, 3, False, 1.0), (2, 4, False, 9.0)))
    assert fares() == {2: 2.0}
    with pytest.raises(Exception):
        trips.merge(batch((2, 9, False, 3.0)).withColumn("fare_amount", F.raise_error(F.lit("stop")).cast("double")))
    assert fares() == {2: 2.0}
    trips.merge(batch((1, 6, False, 7.0), *((i, 1, False, 0.5) for i in range(10, 40))))
    assert fares() == {1: 7.0, 2: 2.0} | {i: 0.5 for i in range(10, 40)}
    # the table has outgrown its first partition
    assert trips.table.df.select("key_bucket").distinct().count() > 1


def test_a_merge_rewrites_only_the_partitions_of_its_keys(spark, odd):
    feed = read_input(spark, odd, "trip_feed")
    trips = jobs.trips_from_feed(spark, fresh_environment())
    trips = type(trips)(trips.table, trips.key, trips.version, trips.withdrawn, partition_rows=200)
    trips.merge(feed)

    def files():
        return {r[0] for r in trips.table.df.select("_metadata.file_path").distinct().collect()}

    before = files()
    trips.merge(feed.orderBy("trip_id").limit(1))
    assert len(before) > 4 and len(before - files()) == 1


def test_trip_periods_never_overlap(spark, odd):
    periods = jobs.trip_version_periods_job(spark, odd)
    other = periods.select("trip_id", F.col("valid_from").alias("start"), F.col("valid_to").alias("end"))
    overlap = "start > valid_from and (valid_to is null or start < valid_to)"
    assert periods.join(other, "trip_id").where(overlap).count() == 0


def test_rolling_customers_are_close_to_exact_counts(spark, sf001):
    names, rows = duck_rows(sf001, sql.ACTIVE_CUSTOMERS_EXACT_SQL)
    found = jobs.active_customers_rolling_job(spark, sf001)
    assert found.columns == names
    want = {row[0]: row[1:] for row in rows}
    got = {row[0]: tuple(row)[1:] for row in found.collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for day in want for a, b in zip(got[day], want[day]))


def test_table_difference_finds_planted_changes_and_copies(spark):
    rows = [(i, None if i % 3 else "a", i / 2) for i in range(200)] + [(None, None, None)] * 2
    schema = "id long, name string, value double"
    left = spark.createDataFrame(rows, schema)
    changed = [r for r in rows if r[0] != 7] + [(8, "a ", 4.0), (9, "a", 4.5), (None, None, None)]
    right = spark.createDataFrame(changed, schema)
    want = {(7, None, 3.5, 1, 0), (8, "a ", 4.0, 0, 1), (9, "a", 4.5, 1, 2), (None, None, None, 2, 3)}
    assert {tuple(r) for r in table_difference(left, right).collect()} == want
    assert {(*r[:3], r[4], r[3]) for r in table_difference(right, left).collect()} == want
    assert table_difference(left, left).count() == 0
    # a null that moves to another column is a difference too
    one, two = (spark.createDataFrame([row], "x string, y string") for row in (("a", None), (None, "a")))
    assert table_difference(one, two).count() == 2
