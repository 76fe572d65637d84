"""Trips pipeline: bronze snapshots of the trip and forecast feeds, silver daily summary.

``trips_refresh`` runs the three steps as one application: both bronze copies, then the
silver summary, which starts only after both copies succeeded and reads the bronze trips
table just written. An exception in any step stops the job; tables written by earlier
steps stay. Every step overwrites its table from a staged result, so a rerun after a
stop at any point gives the same three tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakestrata.names import Environment
from lakestrata.operators.trips import trip_daily_totals
from lakestrata.plans.layers import BRONZE_FORECAST, BRONZE_TRIPS, SILVER_TRIP_SUMMARY
from lakestrata.sinks.tables import Table

log = logging.getLogger(__name__)


def bronze_snapshot(spark: SparkSession, source: DataFrame, target: Table) -> Table:
    """Copy a source unchanged into a bronze table: create if absent, then overwrite."""
    target.create_if_not_exists(source.schema)
    target.overwrite(source)
    return target


def bronze_trips(spark: SparkSession, trips: DataFrame, env: Environment) -> Table:
    return bronze_snapshot(spark, trips, Table(spark, env.table(*BRONZE_TRIPS)))


def bronze_forecast(spark: SparkSession, forecast: DataFrame, env: Environment) -> Table:
    return bronze_snapshot(spark, forecast, Table(spark, env.table(*BRONZE_FORECAST)))


def silver_trip_summary(spark: SparkSession, env: Environment) -> Table:
    """Aggregate the stored bronze trips into the silver daily summary, replacing it."""
    bronze = Table(spark, env.table(*BRONZE_TRIPS))
    summary = trip_daily_totals(bronze.df)
    target = Table(spark, env.table(*SILVER_TRIP_SUMMARY))
    target.create_if_not_exists(summary.schema)
    target.overwrite(summary)
    return target


def trips_refresh(
    spark: SparkSession, trips: DataFrame, forecast: DataFrame, env: Environment
) -> Table:
    """Both bronze snapshots, then the silver summary; returns the silver table."""
    bronze_trips(spark, trips, env)
    bronze_forecast(spark, forecast, env)
    return silver_trip_summary(spark, env)
