"""Trips jobs: bronze snapshots, the silver daily summary, the refresh and the task runner,
plus the daily trip statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakestrata.functions.dates import derive_dates
from lakestrata.names import Environment
from lakestrata.operators import stats
from lakestrata.operators.demand import zone_demand
from lakestrata.operators.trips import trip_daily_totals, zone_daily_share
from lakestrata.plans import tasks, trips
from lakestrata.sources.files import read_input


def bronze_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trip records into bronze and return the stored table."""
    env = Environment()
    return trips.bronze_trips(spark, read_input(spark, data_dir, "taxi_trips"), env).df


def bronze_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the forecast feed into bronze and return the stored table."""
    env = Environment()
    return trips.bronze_forecast(spark, read_input(spark, data_dir, "weather_forecast"), env).df


def silver_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips, then the silver daily summary over them; returns the silver table."""
    env = Environment()
    trips.bronze_trips(spark, read_input(spark, data_dir, "taxi_trips"), env)
    return trips.silver_trip_summary(spark, env).df


def trips_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trips refresh; returns the silver table."""
    env = Environment()
    return trips.trips_refresh(
        spark,
        read_input(spark, data_dir, "taxi_trips"),
        read_input(spark, data_dir, "weather_forecast"),
        env,
    ).df


def run_tasks_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three trips tasks by name in a fresh environment of catalog ``lake_dev``."""
    sources = tasks.TripSources(
        trips=lambda s: read_input(s, data_dir, "taxi_trips"),
        forecast=lambda s: read_input(s, data_dir, "weather_forecast"),
    )
    env = Environment()
    results, _ = tasks.run_tasks(
        spark,
        ["BronzeTaxiTask", "BronzeAccuweatherTask", "SilverTaxiAggTask"],
        sources,
        catalog=tasks.DEFAULT_CATALOG,
        tag=env.tag,
    )
    return tasks.results_frame(spark, results)


def fare_quantiles_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fare_quantiles_by_day(read_input(spark, data_dir, "taxi_trips"))


def fare_distance_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df = read_input(spark, data_dir, "taxi_trips")
    return stats.least_squares_fit(
        trips_df, "fare_amount", "trip_distance", where=stats.plausible_trip()
    )


def distinct_customers_by_month_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_customers_by_month(read_input(spark, data_dir, "shop_orders"))


def derive_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the calendar dates of its pickup and dropoff times."""
    return derive_dates(
        read_input(spark, data_dir, "taxi_trips"),
        {"pickup_date": "tpep_pickup_datetime", "dropoff_date": "tpep_dropoff_datetime"},
    )


def trip_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily totals per date pair straight from the raw trips, without storing them."""
    return trip_daily_totals(read_input(spark, data_dir, "taxi_trips"))


def trip_zone_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date and zone: trips, fares and the zone's share of the day's trips."""
    return zone_daily_share(read_input(spark, data_dir, "taxi_trips"))


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per zone and hour of the week from 25 March 2025 on."""
    return zone_demand(read_input(spark, data_dir, "taxi_trips"), dt.datetime(2025, 3, 25))
