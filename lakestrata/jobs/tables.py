"""Table toolkit jobs: each stores a raw input through the toolkit and returns the table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.config import lake_root, run_id
from lakestrata.jobs import fresh_environment
from lakestrata.names import Environment
from lakestrata.sinks.tables import GeneratedColumn, Table
from lakestrata.sources.catalog import table_scan
from lakestrata.sources.files import read_input

TRIP_DATES = (
    GeneratedColumn("pickup_date", "date", "CAST(tpep_pickup_datetime AS DATE)"),
    GeneratedColumn("dropoff_date", "date", "CAST(tpep_dropoff_datetime AS DATE)"),
)


def _table(spark: SparkSession, layer: str, name: str) -> Table:
    return Table(spark, fresh_environment().table(layer, name))


def table_create_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, fill, create again: the second create leaves table and rows alone."""
    trips = read_input(spark, data_dir, "taxi_trips")
    t = _table(spark, "bronze", "trips")
    t.create_if_not_exists(trips.schema, properties={"layer": "bronze"})
    t.append(trips)
    t.create_if_not_exists(trips.schema, properties={"layer": "bronze"})
    return t.df


def write_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a missing table (created), then append again with columns reversed."""
    payments = read_input(spark, data_dir, "shop_payments")
    t = _table(spark, "bronze", "payments")
    t.append(payments)
    t.append(payments.select(*reversed(payments.columns)))
    return t.df


def write_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-if-exists creates the table once; later skip and fail modes leave it alone."""
    t = _table(spark, "bronze", "customers")
    t.write(read_input(spark, data_dir, "shop_customers"), "ignore")
    orders = read_input(spark, data_dir, "shop_orders")
    t.write(orders, "ignore")
    try:
        t.write(orders, "errorifexists")
    except ValueError:
        pass
    else:
        raise AssertionError("fail-if-exists wrote to an existing table")
    return t.df


def write_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a missing table with zstd compression."""
    t = _table(spark, "bronze", "payments")
    t.append(read_input(spark, data_dir, "shop_payments"), options={"compression": "zstd"})
    return t.df


def write_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the forecast feed partitioned by forecast date."""
    forecast = read_input(spark, data_dir, "weather_forecast")
    t = _table(spark, "bronze", "forecast")
    t.create_if_not_exists(forecast.schema, partition_by=["forecast_date"])
    t.append(forecast)
    return t.df


def write_clustered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders clustered by customer id (files cover narrow id ranges)."""
    orders = read_input(spark, data_dir, "shop_orders")
    t = _table(spark, "bronze", "orders")
    t.create_if_not_exists(orders.schema, cluster_by=["user_id"])
    t.append(orders)
    return t.df


def generated_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with generated pickup and dropoff dates, filled on append."""
    trips = read_input(spark, data_dir, "taxi_trips")
    t = _table(spark, "bronze", "trips")
    t.create_if_not_exists(trips.schema, generated_columns=TRIP_DATES)
    t.append(trips)
    return t.df


def table_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A drop-create-load task run twice: rows are loaded once, not twice."""
    customers = read_input(spark, data_dir, "shop_customers")
    t = _table(spark, "bronze", "customers")
    for _ in range(2):
        t.drop_if_exists()
        t.create_if_not_exists(customers.schema)
        t.append(customers)
    return t.df


def append_with_new_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-column table widened to six by an append with schema merging."""
    trips = read_input(spark, data_dir, "taxi_trips")
    four = trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount")
    t = _table(spark, "bronze", "trips")
    t.append(four)
    t.append(trips, options={"mergeSchema": "true"})
    return t.df


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips, then read the table back by its name parts."""
    env = fresh_environment()
    name = env.table("bronze", "trips")
    t = Table(spark, name)
    t.append(read_input(spark, data_dir, "taxi_trips"))
    return table_scan(spark, name.table, name.schema, name.catalog)


def bronze_trips_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with a generated pickup date partition column."""
    trips = read_input(spark, data_dir, "taxi_trips")
    t = Table(spark, Environment().table("bronze_nyctaxi", "trips_by_day"))
    t.create_if_not_exists(trips.schema, partition_by=["pickup_date"], generated_columns=TRIP_DATES[:1])
    t.overwrite(trips)
    return t.df


def schema_storage_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A schema with its own storage root keeps it, also for overwrites after another root was asked for."""
    customers = read_input(spark, data_dir, "shop_customers")
    t = _table(spark, "landing", "customers")
    root = f"{lake_root(spark)}/own-{run_id()}"
    t.create_schema_if_not_exists(root)
    t.append(customers)
    t.create_schema_if_not_exists(f"{root}-other")
    t.overwrite(customers)
    return t.df
