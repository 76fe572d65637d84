"""Incremental merges: any split and order of batches, and reruns, give the full result."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.operators.shop import customer_mart, order_mart
from lakestrata.operators.staging import stage_customers, stage_orders, stage_payments
from lakestrata.operators.trips import trip_daily_totals
from lakestrata.plans import incremental as inc
from lakestrata.plans.latest import forecast_latest
from lakestrata.plans.shop import ChecksFailed, ShopRaw, shop_refresh
from lakestrata.sinks.tables import Table
from lakestrata.sources.files import read_input

_ids = itertools.count()


def env():
    return Environment(tag=f"inc{next(_ids)}")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split(df, n, seed):
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(h == i) for i in range(n)]


@pytest.mark.parametrize("n", [1, 3])
def test_forecast_latest_any_split(spark, sf001, n):
    forecast = read_input(spark, sf001, "weather_forecast")
    latest = forecast_latest(spark, env())
    parts = split(forecast, n, 7)
    for p in parts[::-1] + parts[:1]:
        latest.merge(p)
    versions = sorted(forecast.collect(), key=lambda r: r.issued_at)
    want = {(r.location_key, r.forecast_date): tuple(r) for r in versions}
    assert bag(latest.df) == sorted(want.values(), key=repr)


def test_latest_version_ignores_older_and_equal(spark):
    schema = "location_key bigint, forecast_date date, issued_at timestamp_ntz, t double"
    d = dt.date(2025, 1, 1)
    old = spark.createDataFrame([(1, d, dt.datetime(2024, 12, 30), 1.0)], schema)
    new = spark.createDataFrame([(1, d, dt.datetime(2024, 12, 31), 2.0), (1, d, dt.datetime(2024, 12, 31), 2.0)], schema)
    latest = forecast_latest(spark, env())
    latest.merge(new)
    latest.merge(old)
    assert [tuple(r) for r in latest.df.collect()] == [(1, d, dt.datetime(2024, 12, 31), 2.0)]


def test_trip_summary_any_split_and_rerun(spark, sf001):
    trips = read_input(spark, sf001, "taxi_trips")
    tables = inc.trip_summary_tables(spark, env())
    parts = split(trips, 3, 3)
    for i, p in enumerate(parts):
        inc.apply_trip_batch(spark, p, i, tables)
    inc.apply_trip_batch(spark, parts[0], 0, tables)
    want = {(r[0], r[1]): (r[2], round(r[3] or 0, 6), round(r[4] or 0, 6)) for r in bag(trip_daily_totals(trips))}
    got = {(r[0], r[1]): (r[2], round(r[3] or 0, 6), round(r[4] or 0, 6)) for r in bag(tables.summary)}
    assert got == want


def test_a_trip_batch_rewrites_only_its_months(spark, sf001):
    trips = read_input(spark, sf001, "taxi_trips")
    tables = inc.trip_summary_tables(spark, env())
    inc.apply_trip_batch(spark, trips, 0, tables)

    def files():
        rows = spark.table(tables.silver.sql_name).select(inc.MONTH, "_metadata.file_path").distinct().collect()
        return {month: {r[1] for r in rows if r[0] == month} for month in {r[0] for r in rows}}

    before = files()
    inc.apply_trip_batch(spark, trips.where("CAST(tpep_pickup_datetime AS DATE) = DATE'2025-02-03'"), 1, tables)
    after = files()
    assert {month for month in after if after[month] != before.get(month)} == {"2025-02"}


def test_order_and_customer_marts_any_order(spark, sf001):
    c = read_input(spark, sf001, "shop_customers")
    o = read_input(spark, sf001, "shop_orders")
    p = read_input(spark, sf001, "shop_payments")
    both = env()
    tables = inc.customer_mart_tables(spark, both)
    cs, os_, ps = split(c, 2, 1), split(o, 2, 2), split(p, 2, 3)
    # payments first, then orders, customers last, and one batch twice
    inc.merge_customer_batch(spark, tables, 0, payments=ps[0])
    inc.merge_customer_batch(spark, tables, 1, orders=os_[0], payments=ps[1])
    inc.merge_customer_batch(spark, tables, 2, customers=cs[0], orders=os_[1])
    inc.merge_customer_batch(spark, tables, 3, customers=cs[1])
    inc.merge_customer_batch(spark, tables, 1, orders=os_[0], payments=ps[1])
    want = customer_mart(stage_customers(c), stage_orders(o), stage_payments(p))
    assert bag(inc.mart_rows(tables.mart, inc.CUSTOMER_MART_COLUMNS)) == bag(want)

    # the order mart in the same environment, from batches numbered alike
    tables = inc.order_mart_tables(spark, both)
    inc.merge_order_batch(spark, tables, 0, payments=ps[0])
    inc.merge_order_batch(spark, tables, 1, orders=os_[1])
    inc.merge_order_batch(spark, tables, 2, orders=os_[0], payments=ps[1])
    inc.merge_order_batch(spark, tables, 2, orders=os_[0], payments=ps[1])
    want = order_mart(stage_orders(o), stage_payments(p))
    assert bag(inc.mart_rows(tables.mart, inc.ORDER_MART_COLUMNS)) == bag(want)


def test_rerun_completes_a_half_stored_batch(spark):
    t = Table(spark, env().table("bronze", "x"))
    df = spark.range(10)
    inc.store_batch(t, df.where("id < 4"), 7, "a")
    inc.store_batch(t, df, 7, "a")
    assert t.df.count() == 10
    # another feed numbers its batches on its own
    inc.store_batch(t, df, 7, "b")
    assert t.df.count() == 20


def test_closed_batches_share_one_partition(spark):
    t = Table(spark, env().table("bronze", "x"))

    def partitions():
        return {(r[0], r[1]) for r in spark.table(t.sql_name).select(*inc.INGEST_COLUMNS).distinct().collect()}

    for i in range(12):
        inc.store_batch(t, spark.range(i, i + 1), i, "a")
    inc.store_batch(t, spark.range(50, 51), 3, "b")
    inc.close_batches(t)
    assert partitions() == {("a", -1), ("a", 11), ("b", 3)}
    inc.store_batch(t, spark.range(11, 12), 11, "a")  # a rerun of the newest batch
    with pytest.raises(ValueError, match="batch 4 of a is closed"):
        inc.store_batch(t, spark.range(4, 5), 4, "a")
    inc.store_batch(t, spark.range(12, 13), 12, "a")
    inc.close_batches(t)
    inc.close_batches(t)
    assert partitions() == {("a", -1), ("a", 12), ("b", 3)}
    assert sorted(r[0] for r in t.df.select("id").collect()) == [*range(13), 50]


def test_merges_go_on_after_closing_batches(spark, sf001):
    trips = read_input(spark, sf001, "taxi_trips")
    tables = inc.trip_summary_tables(spark, env())
    parts = split(trips, 3, 5)
    for i, part in enumerate(parts[:2]):
        inc.apply_trip_batch(spark, part, i, tables)
    inc.close_batches(tables.bronze)
    for i in (1, 2):
        inc.apply_trip_batch(spark, parts[i], i, tables)
    counts = ["pickup_date", "dropoff_date", "trip_count"]
    assert bag(tables.summary.select(*counts)) == bag(trip_daily_totals(trips).select(*counts))


def test_merges_continue_from_the_daily_build(spark, sf001):
    names = ("customers", "orders", "payments")
    c, o, p = (read_input(spark, sf001, f"shop_{n}") for n in names)
    late = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    e = env()
    try:
        shop_refresh(spark, ShopRaw(c, o.where(~late), p.where(~late)), e)
    except ChecksFailed:
        pass
    orders, customers = inc.order_mart_tables(spark, e), inc.customer_mart_tables(spark, e)
    for _ in range(2):
        inc.merge_order_batch(spark, orders, 0, orders=o.where(late), payments=p.where(late))
        inc.merge_customer_batch(spark, customers, 0, orders=o.where(late), payments=p.where(late))
    staged = stage_orders(o), stage_payments(p)
    assert bag(inc.mart_rows(orders.mart, inc.ORDER_MART_COLUMNS)) == bag(order_mart(*staged))
    assert bag(inc.mart_rows(customers.mart, inc.CUSTOMER_MART_COLUMNS)) == bag(customer_mart(stage_customers(c), *staged))


def test_merges_read_only_touched_bronze_buckets(spark, sf001):
    o = read_input(spark, sf001, "shop_orders")
    p = read_input(spark, sf001, "shop_payments")
    tables = inc.order_mart_tables(spark, env())
    inc.merge_order_batch(spark, tables, 0, orders=o, payments=p)
    assert inc.table_buckets(tables.orders, 99) == inc.DEFAULT_BUCKETS
    one = o.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id")).limit(1)
    rows = inc._bronze_rows(tables.orders, one, "id", inc.EMPTY_ORDERS)
    files = {r[0] for r in rows.select(F.col("_metadata.file_path")).distinct().collect()}
    (bucket,) = {f.split(f"{inc.BUCKET}=")[1].split("/")[0] for f in files}
    want = one.select(inc.key_bucket(F.col("order_id"), inc.DEFAULT_BUCKETS)).collect()[0][0]
    assert int(bucket) == want
