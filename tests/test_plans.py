"""Physical plans: pruning reaches the scans, and no row goes through Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.jobs import shop as shop_jobs
from lakestrata.jobs import tables as table_jobs
from lakestrata.jobs import trips as trip_jobs
from lakestrata.names import Environment
from lakestrata.plans import incremental as inc
from lakestrata.sinks.tables import session_settings
from lakestrata.sources.files import read_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    # full scan metadata instead of the default 100-character cut
    with session_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    shop_jobs.customer_mart_query,
    shop_jobs.orders_with_payments_job,
    shop_jobs.payments_with_customer_job,
    shop_jobs.customer_payment_totals_job,
    shop_jobs.payment_method_pivot_job,
    shop_jobs.repeated_order_fanout_job,
    shop_jobs.staging_checks_job,
    shop_jobs.check_relationships_job,
    shop_jobs.check_primary_key_job,
    shop_jobs.null_count_summary_job,
    trip_jobs.trip_daily_totals_job,
    trip_jobs.fare_quantiles_by_day_job,
    trip_jobs.fare_distance_fit_job,
    trip_jobs.distinct_customers_by_month_approx_job,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_trip_summary_reads_four_columns(spark, sf001):
    text = plan(trip_jobs.trip_daily_totals_job(spark, sf001))
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert schema.startswith("tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,trip_distance")
    assert "pickup_zip" not in schema


def test_fit_filters_reach_the_scan(spark, sf001):
    text = plan(trip_jobs.fare_distance_fit_job(spark, sf001))
    assert "ReadSchema: struct<trip_distance:double,fare_amount:double>" in text
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(trip_distance)" in pushed and "IsNotNull(fare_amount)" in pushed


def test_date_range_read_prunes_partitions(spark, sf001):
    table = table_jobs.bronze_trips_partitioned_job(spark, sf001)
    week = table.where(F.col("pickup_date").between(dt.date(2025, 2, 1), dt.date(2025, 2, 7)))
    text = plan(week)
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    src = read_input(spark, sf001, "taxi_trips")
    want = src.where(F.to_date("tpep_pickup_datetime").between(dt.date(2025, 2, 1), dt.date(2025, 2, 7))).count()
    assert week.count() == want
    files = {r[0] for r in week.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("pickup_date=2025-02-0" in f for f in files)


def test_merges_prune_partitions(spark, sf001):
    trips = read_input(spark, sf001, "taxi_trips")
    tables = inc.trip_summary_tables(spark, Environment(tag="plan1"))
    inc.apply_trip_batch(spark, trips, 0, tables)
    batch = trips.where(F.to_date("tpep_pickup_datetime") == dt.date(2025, 2, 3))
    dates = batch.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    rows = inc.restrict_partitions(tables.bronze.df, "pickup_date", dates)
    files = {r[0] for r in rows.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("pickup_date=2025-02-03" in f for f in files)
    assert rows.count() == batch.count()
