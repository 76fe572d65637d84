"""Streaming jobs stopped and restarted from their checkpoints between landings."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.operators.trips import trip_daily_totals
from lakestrata.plans import incremental as inc
from lakestrata.plans.unpaid_orders import order_payments, unpaid_orders
from lakestrata.sources.files import read_input
from lakestrata.streaming import jobs as sj

_ids = itertools.count()


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land_and_run(spark, df, landing, start, parts=4):
    """Land rows as files in two steps; the job runs to completion after each step."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    chunks = [df.where(h == i) for i in range(parts)]
    for step in (chunks[: parts // 2], chunks[parts // 2:]):
        for c in step:
            c.coalesce(1).write.mode("append").parquet(landing)
        q = start()
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture()
def setup(spark, tmp_path):
    e = Environment(tag=f"st{next(_ids)}")
    return e, str(tmp_path / "landing"), str(tmp_path / "checkpoint")


def test_bronze_stream_restart(spark, sf001, setup):
    e, landing, ckpt = setup
    trips = read_input(spark, sf001, "taxi_trips")
    land_and_run(spark, trips, landing, lambda: sj.start_bronze_trips(spark, landing, trips.schema, e, ckpt, max_files_per_trigger=1))
    assert bag(sj.bronze_trips_stream_table(spark, e).df.drop(*inc.INGEST_COLUMNS)) == bag(trips)


def test_summary_stream_state_survives_restart(spark, sf001, setup):
    e, landing, ckpt = setup
    trips = read_input(spark, sf001, "taxi_trips")
    land_and_run(spark, trips, landing, lambda: sj.start_silver_trip_summary(spark, landing, trips.schema, e, ckpt, max_files_per_trigger=1))
    norm = lambda rows: {(r[0], r[1]): (r[2], round(r[3] or 0, 6), round(r[4] or 0, 6)) for r in rows}
    assert norm(bag(sj.silver_summary_stream_table(spark, e).df)) == norm(bag(trip_daily_totals(trips)))


def test_payment_checks_stream(spark, odd, setup):
    e, landing, ckpt = setup
    pay = read_input(spark, odd, "shop_payments")
    land_and_run(spark, pay, landing, lambda: sj.start_payment_checks(spark, landing, pay.schema, e, ckpt))
    got = {r.check_name: r.failures for r in sj.payment_check_report(sj.payment_violations_table(spark, e)).collect()}
    ids = pay.groupBy("id").count()
    assert got["unique"] == ids.where("id IS NOT NULL AND count > 1").count()
    assert got["not_null"] == pay.where("id IS NULL").count()
    bad = pay.where(~F.col("payment_method").isin("credit_card", "coupon", "bank_transfer", "gift_card"))
    assert got["accepted_values"] == bad.select("payment_method").distinct().count()


def test_one_future_trip_leaves_the_hourly_windows_whole(spark, sf001, setup):
    e, landing, ckpt = setup
    trips = read_input(spark, sf001, "taxi_trips")
    # made up for the test: a trip dated years ahead, and one without a time
    odd = trips.limit(1).withColumn("tpep_pickup_datetime", F.lit(dt.datetime(2131, 1, 1)).cast("timestamp_ntz"))
    odd = odd.unionByName(odd.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz")))
    odd.coalesce(1).write.parquet(landing)

    def start():
        sj.start_future_trips(spark, landing, trips.schema, e, checkpoint=ckpt + "-future").awaitTermination()
        return sj.start_trip_hourly_windows(spark, landing, trips.schema, e, watermark="9000 days", checkpoint=ckpt, max_files_per_trigger=2)

    land_and_run(spark, trips, landing, start)
    # the input itself holds a few trips of years to come
    past = F.coalesce(F.col("tpep_pickup_datetime") < F.current_timestamp(), F.lit(False))
    known, apart = trips.where(past), trips.where(~past)
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    exact = known.groupBy(hour.alias("window_start"), "pickup_zip").agg(F.count(F.lit(1)).alias("trips"))
    got = sj.hourly_windows(sj.hourly_windows_table(spark, e))
    assert bag(got.select("window_start", "pickup_zip", "trips")) == bag(exact)
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert bag(sj.future_trips_table(spark, e).df.drop(*inc.INGEST_COLUMNS)) == bag(odd.unionByName(apart))


def test_every_trip_is_in_a_window_late_or_in_the_future(spark, odd, setup):
    e, landing, ckpt = setup
    trips = read_input(spark, odd, "taxi_trips")

    def start():
        sj.start_future_trips(spark, landing, trips.schema, e, checkpoint=ckpt + "-future").awaitTermination()
        return sj.start_trip_hourly_windows(spark, landing, trips.schema, e, checkpoint=ckpt, max_files_per_trigger=1)

    land_and_run(spark, trips, landing, start)
    late, future = (t(spark, e).df.drop(*inc.INGEST_COLUMNS) for t in (sj.late_trips_table, sj.future_trips_table))
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    counted = trips.exceptAll(late.select(*trips.columns)).exceptAll(future.select(*trips.columns))
    exact = counted.groupBy(hour.alias("window_start"), "pickup_zip").agg(F.count("*").alias("trips"))
    windows = sj.hourly_windows(sj.hourly_windows_table(spark, e))
    assert bag(windows.select("window_start", "pickup_zip", "trips")) == bag(exact)
    assert late.count() > 0 and counted.count() + late.count() + future.count() == trips.count()


def test_the_trips_of_a_batch_are_added_up_once(spark, sf001, setup, monkeypatch):
    e, landing, ckpt = setup
    merge, plans = inc.merge_by_key, []

    def watched(target, rows, key, touched, **options):
        plans.append(touched._jdf.queryExecution().optimizedPlan().toString())
        merge(target, rows, key, touched, **options)

    monkeypatch.setattr(inc, "merge_by_key", watched)
    trips = read_input(spark, sf001, "taxi_trips")
    land_and_run(spark, trips, landing, lambda: sj.start_trip_hourly_windows(spark, landing, trips.schema, e, checkpoint=ckpt), parts=2)
    # the sums are kept, so what follows does not aggregate the trips again
    assert len(plans) == 2 and not any("Aggregate [" in plan for plan in plans)


def test_a_batch_of_windows_that_runs_again_counts_once(spark, setup, tmp_path):
    e, landing, ckpt = setup
    columns = "tpep_pickup_datetime timestamp_ntz, fare_amount double, pickup_zip int"

    def land(*rows):
        data = [(dt.datetime(2025, 1, 1, hour, minute), fare, 1) for hour, minute, fare in rows]
        spark.createDataFrame(data, columns).coalesce(1).write.mode("append").parquet(landing)
        sj.start_trip_hourly_windows(spark, landing, columns, e, checkpoint=ckpt).awaitTermination()
        table = sj.hourly_windows(sj.hourly_windows_table(spark, e))
        return {r.window_start.hour: (r.trips, r.total_fare) for r in table.collect()}

    land((8, 0, 5.0), (9, 10, None))
    assert land((9, 40, 2.0), (12, 0, 1.0)) == {8: (1, 5.0), 9: (2, 2.0), 12: (1, 1.0)}
    # as if the stream had stopped before it noted that the second batch was done
    (tmp_path / "checkpoint" / "commits" / "1").unlink()
    (tmp_path / "checkpoint" / "commits" / ".1.crc").unlink(missing_ok=True)
    assert land((9, 50, 7.0), (10, 30, 7.0)) == {8: (1, 5.0), 9: (2, 2.0), 10: (1, 7.0), 12: (1, 1.0)}
    assert sj.late_trips_table(spark, e).df.count() == 1


def test_unpaid_orders_whatever_arrives_late(spark, setup, tmp_path):
    e, _, ckpt = setup
    schemas = {"orders": "id long, order_date date", "payments": "order_id long, paid_on date"}
    landings = {name: str(tmp_path / name) for name in schemas}
    state = order_payments(spark, e)

    def run(orders, payments):
        for name, rows in (("orders", orders), ("payments", payments)):
            days = [(i, dt.date(2025, 1, 1) + dt.timedelta(day)) for i, day in rows]
            spark.createDataFrame(days, schemas[name]).coalesce(1).write.mode("append").parquet(landings[name])
        sj.start_unpaid_orders(spark, *landings.values(), schemas, e, ckpt).awaitTermination()
        return {r.order_id for r in unpaid_orders(state).collect()}

    # order 1 is never paid, 2 in time, 3 a day late, 4 is not yet due
    orders = [(1, 0), (2, 0), (2, 9), (3, 0), (4, 10), (None, 15)]
    assert run(orders, [(2, 14), (3, 15), (99, 3), (None, 1)]) == {1, 3}
    assert run([(1, 5), (5, 30)], []) == {1, 3, 4}
    # a payment made in time arrives after the order was listed
    assert run([(3, 0)], [(4, 24), (4, 40)]) == {1, 3}


def test_new_checkpoint_adds_its_batches(spark, tmp_path, setup):
    e, _, ckpt = setup
    for name in ("a", "b"):
        landing = str(tmp_path / name)
        spark.range(10).coalesce(1).write.parquet(landing)
        sj.start_bronze_trips(spark, landing, "id bigint", e, f"{ckpt}-{name}").awaitTermination()
    assert sj.bronze_trips_stream_table(spark, e).df.count() == 20


def test_csv_files_stream(spark, tmp_path, setup):
    e, _, ckpt = setup
    landing = tmp_path / "csv"
    (landing / "seeds").mkdir(parents=True)
    # made-up seed files
    (landing / "seeds" / "raw_orders_000.csv").write_text("id,user_id,order_date,status\r\n1,2,2024-01-01,placed\r\nx,2,2024-01-01,placed\r\n")
    q = sj.start_csv_load(spark, str(landing), e, ckpt)
    q.awaitTermination()
    (landing / "seeds" / "raw_customers_000.csv").write_text("\ufeffid,first_name,last_name\n5,A,B\n", encoding="utf-8")
    q = sj.start_csv_load(spark, str(landing), e, ckpt)
    q.awaitTermination()
    from lakestrata.plans.seeds import seed_tables

    report = sorted(tuple(r) for r in seed_tables(spark, e).report.df.drop(*inc.INGEST_COLUMNS).collect())
    assert report == [("seeds/raw_customers_000.csv", "raw_customers", 1, 1, 0), ("seeds/raw_orders_000.csv", "raw_orders", 2, 1, 1)]
