"""Trips pipeline, task runner and trip statistics."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakestrata.jobs import trips as jobs
from lakestrata.jobs import trips_sql as sql
from lakestrata.names import Environment
from lakestrata.operators import stats
from lakestrata.operators.demand import zone_demand
from lakestrata.operators.trips import trip_daily_totals
from lakestrata.plans import tasks
from lakestrata.plans.layers import SILVER_TRIP_SUMMARY
from lakestrata.sinks.tables import Table
from lakestrata.sources.files import read_input
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (jobs.bronze_trips_job, sql.TRIP_COPY_SQL),
    (jobs.bronze_forecast_job, sql.FORECAST_COPY_SQL),
    (jobs.silver_trip_summary_job, sql.TRIP_DAILY_TOTALS_SQL),
    (jobs.trips_refresh_job, sql.TRIP_DAILY_TOTALS_SQL),
    (jobs.fare_distance_fit_job, sql.FARE_DISTANCE_FIT_SQL),
    (jobs.derive_dates_job, sql.TRIP_DATES_SQL),
    (jobs.trip_daily_totals_job, sql.TRIP_DAILY_TOTALS_SQL),
    (jobs.trip_zone_share_job, sql.TRIP_ZONE_SHARE_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, reference)


def test_overnight_and_null_dates(spark):
    rows = [
        (dt.datetime(2025, 1, 1, 23, 50), dt.datetime(2025, 1, 2, 0, 10), 1.0, 5.0),
        (dt.datetime(2025, 1, 1, 10, 0), None, None, None),
        (dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 9, 0), -2.0, -3.0),
    ]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double")
    got = {(r.pickup_date, r.dropoff_date): tuple(r)[2:] for r in trip_daily_totals(df).collect()}
    assert got == {
        (dt.date(2025, 1, 1), dt.date(2025, 1, 2)): (1, 1.0, 5.0),
        (dt.date(2025, 1, 1), None): (1, None, None),
        (dt.date(2025, 1, 1), dt.date(2025, 1, 1)): (1, -2.0, -3.0),
    }


def test_task_runner_stops_at_first_failure(spark, sf001):
    sources = tasks.TripSources(
        trips=lambda s: read_input(s, sf001, "taxi_trips"), forecast=lambda s: read_input(s, sf001, "weather_forecast")
    )
    results, status = tasks.run_tasks(spark, ["BronzeTaxiTask", "Nope", "SilverTaxiAggTask"], sources, tag="runner1")
    assert status == 1
    assert results == [(1, "BronzeTaxiTask", "succeeded"), (2, "Nope", "failed"), (3, "SilverTaxiAggTask", "not_run")]
    env = Environment("lake_dev", "runner1")
    assert not Table(spark, env.table(*SILVER_TRIP_SUMMARY)).exists()
    results, status = tasks.run_tasks(spark, ["SilverTaxiAggTask", "BronzeTaxiTask"], sources, tag="runner2")
    assert status == 1 and [r[2] for r in results] == ["failed", "not_run"]


def test_fare_quantiles_within_rank_error(spark, sf001):
    got = {r.pickup_date: r for r in jobs.fare_quantiles_by_day_job(spark, sf001).collect()}
    _, fares = duck_rows(sf001, "SELECT CAST(tpep_pickup_datetime AS DATE), fare_amount FROM taxi_trips")
    by_day: dict = {}
    for d, f in fares:
        by_day.setdefault(d, []).append(f)
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        row = got[d]
        assert row.trips == len(values)
        vals = sorted(v for v in values if v is not None)
        if not vals:
            assert row.median_fare is None and row.p95_fare is None
            continue
        n = len(vals)
        for q, v in ((0.5, row.median_fare), (0.95, row.p95_fare)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.month: r for r in jobs.distinct_customers_by_month_approx_job(spark, sf001).collect()}
    _, exact = duck_rows(
        sf001,
        "SELECT strftime(order_date, '%Y-%m'), count(*), count(DISTINCT user_id) FROM shop_orders GROUP BY 1",
    )
    assert set(got) == {m for m, _, _ in exact}
    for month, rows, customers in exact:
        assert got[month].order_rows == rows
        assert abs(got[month].customers - customers) <= 0.05 * customers


def test_linear_fit_recovers_line(spark):
    df = spark.createDataFrame([(float(x), 2.5 + 3.0 * x) for x in range(1, 50)] + [(0.0, 1000.0), (None, 1.0)], "trip_distance double, fare_amount double")
    (row,) = stats.least_squares_fit(df, "fare_amount", "trip_distance", stats.plausible_trip()).collect()
    assert row.rows_used == 49
    assert row.intercept == pytest.approx(2.5) and row.slope == pytest.approx(3.0) and row.r2 == pytest.approx(1.0)


def test_bronze_rerun_replaces_rows(spark, sf001):
    e = Environment(tag="rerun1")
    src = read_input(spark, sf001, "taxi_trips")
    from lakestrata.plans import trips as plan

    plan.bronze_trips(spark, src, e)
    t = plan.bronze_trips(spark, src, e)
    assert t.df.count() == src.count()
    summary = plan.silver_trip_summary(spark, e)
    plan.silver_trip_summary(spark, e)
    assert summary.df.agg({"trip_count": "sum"}).collect()[0][0] == src.count()


def test_command_entry_point_exit_status(spark, sf001, capsys):
    from lakestrata.__main__ import main

    trips_path = f"{sf001}/taxi_trips.parquet"
    forecast_path = f"{sf001}/weather_forecast.parquet"
    args = ["--trips", trips_path, "--forecast", forecast_path, "--catalog", "lake_cli"]
    assert main(["BronzeTaxiTask", "Nope", "SilverTaxiAggTask", *args]) == 1
    out = capsys.readouterr().out.split("\n")
    assert out[:3] == ["1\tBronzeTaxiTask\tsucceeded", "2\tNope\tfailed", "3\tSilverTaxiAggTask\tnot_run"]
    assert main(["BronzeTaxiTask", "BronzeAccuweatherTask", "SilverTaxiAggTask", *args]) == 0


def test_registered_task_runs_by_name(spark, sf001):
    from lakestrata.plans.tasks import TASKS, register_task

    @register_task("AppendOneRowTask")
    def append_one(spark_, sources, env):
        t = Table(spark_, env.table("bronze", "task_output"))
        t.append(spark_.createDataFrame([(1, "test")], "id bigint, name string"))

    try:
        sources = tasks.TripSources(trips=lambda s: None, forecast=lambda s: None)
        results, status = tasks.run_tasks(spark, ["AppendOneRowTask"], sources, tag="custom1")
        assert status == 0 and results == [(1, "AppendOneRowTask", "succeeded")]
        out = Table(spark, Environment("lake_dev", "custom1").table("bronze", "task_output")).df
        assert out.columns == ["id", "name"] and out.count() == 1
        with pytest.raises(ValueError):
            register_task("AppendOneRowTask")(append_one)
    finally:
        TASKS.pop("AppendOneRowTask", None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zone_demand_beats_last_week_and_never_looks_ahead(spark, request, folder):
    trips = read_input(spark, request.getfixturevalue(folder), "taxi_trips")
    first = dt.datetime(2025, 3, 25)
    at = F.col("tpep_pickup_datetime")
    predicted = {(r[0], r[1]): r[2] for r in zone_demand(trips, first).collect()}
    zones = {r[0] for r in trips.where((at < F.lit(first)) & F.col("pickup_zip").isNotNull()).select("pickup_zip").distinct().collect()}
    assert set(predicted) == {(z, first + dt.timedelta(hours=h)) for z in zones for h in range(168)}
    assert min(predicted.values()) >= 0
    started = Counter((r[0], r[1].replace(minute=0, second=0, microsecond=0)) for r in trips.select("pickup_zip", at).collect())
    actual = {key: started[key] for key in predicted}
    error = sum((predicted[key] - n) ** 2 for key, n in actual.items())
    guess = sum((started[zone, hour - dt.timedelta(days=7)] - n) ** 2 for (zone, hour), n in actual.items())
    assert error <= 0.75 * guess
    assert abs(sum(predicted.values()) / sum(actual.values()) - 1) < 0.25
    known = {(r[0], r[1]): r[2] for r in zone_demand(trips.where(at < F.lit(first)), first).collect()}
    assert known == pytest.approx(predicted)


def test_zone_demand_of_old_short_and_empty_histories(spark):
    schema = "tpep_pickup_datetime timestamp_ntz, pickup_zip int"
    first = dt.datetime(2025, 3, 25)
    hour = dt.timedelta(hours=1)
    assert zone_demand(spark.createDataFrame([], schema), first).count() == 0
    old = [(dt.datetime(2001, 1, 1), 1), (first - hour, None), (first, 3)]
    rows = zone_demand(spark.createDataFrame(old, schema), first).collect()
    assert len(rows) == 168 and {(r[0], r[2]) for r in rows} == {(1, 0.0)}
    # one week of history: the only zone is expected to repeat it
    week = [(first - 168 * hour, 2)] * 3 + [(first - hour, 2)]
    found = {r[1]: r[2] for r in zone_demand(spark.createDataFrame(week + old, schema), first).collect() if r[0] == 2}
    assert found.pop(first) == pytest.approx(3) and found.pop(first + 167 * hour) == pytest.approx(1)
    assert set(found.values()) == {0.0}
