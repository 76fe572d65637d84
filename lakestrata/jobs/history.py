"""Jobs over versions: the trip feed, forecast versions, and who orders when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.jobs import fresh_environment
from lakestrata.names import Environment
from lakestrata.operators import customers, forecast, trip_history
from lakestrata.plans.latest import LatestRows
from lakestrata.plans.layers import MART_SCHEMA
from lakestrata.sinks.tables import Table, materialize
from lakestrata.sources.files import read_input, read_inputs


def trips_from_feed(spark: SparkSession, env: Environment) -> LatestRows:
    """The stored trips that the feed's messages are merged into; voided trips are left out."""
    return LatestRows(Table(spark, env.table("silver", "trips_from_feed")), ["trip_id"], "received_at", "voided")


def trip_version_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values each trip had in which period."""
    return trip_history.version_periods(read_input(spark, data_dir, "trip_feed"))


def trips_as_reported_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals as each past day's report had them."""
    return trip_history.totals_as_reported(read_input(spark, data_dir, "trip_feed"))


def trips_with_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the forecast known when it began, for the first location."""
    trips, versions = read_inputs(spark, data_dir, "taxi_trips", "weather_forecast")
    return forecast.trips_with_forecast(trips, versions, forecast.first_location(versions))


def trip_weather_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's trips beside its weather, stored as ``gold.trip_weather_daily``."""
    trips, versions = read_inputs(spark, data_dir, "taxi_trips", "weather_forecast")
    rows = forecast.trips_beside_weather(trips, versions, forecast.first_location(versions))
    return materialize(spark, "trip_weather_daily", rows, Environment().schema_name(MART_SCHEMA)).df


def forecast_revision_by_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revision_by_lead(read_input(spark, data_dir, "weather_forecast"))


def forecast_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.version_history(read_input(spark, data_dir, "weather_forecast"))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(read_input(spark, data_dir, "shop_orders"))


def active_customers_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the last 7, 30 and 365 days, from a stored sketch per day."""
    sketches = customers.daily_customer_sketches(read_input(spark, data_dir, "shop_orders"))
    schema = fresh_environment().schema_name(MART_SCHEMA)
    return customers.active_customers(materialize(spark, "customers_by_day", sketches, schema).df)
