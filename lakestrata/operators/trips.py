"""Trip aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import derive_dates

SUMMARY_COLUMNS = (
    "pickup_date",
    "dropoff_date",
    "trip_count",
    "total_trip_distance",
    "total_fare_amount",
)


def trip_daily_totals(
    trips: DataFrame,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
) -> DataFrame:
    """Row count and two sums per (pickup date, dropoff date) pair.

    Both dates are grouping keys, so an overnight trip forms its own pair; a NULL date is a
    group of its own. Every row counts: nothing is filtered. The aggregate runs partial
    (map-side) then final, so a hot date pair never reaches one task as raw rows.
    """
    dated = derive_dates(
        trips.select(pickup, dropoff, "trip_distance", "fare_amount"),
        {"pickup_date": pickup, "dropoff_date": dropoff},
    )
    return dated.groupBy("pickup_date", "dropoff_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_trip_distance"),
        F.sum("fare_amount").alias("total_fare_amount"),
    )


def zone_daily_share(trips: DataFrame, pickup: str = "tpep_pickup_datetime", zone: str = "pickup_zip") -> DataFrame:
    """Per pickup date and zone: trips, total fare and the zone's share of the day's trips.

    The per-zone aggregate runs partial then final, so the hot zone is reduced map-side;
    the share is a window over the aggregated rows of one day (one row per zone).
    """
    per_zone = trips.groupBy(F.to_date(F.col(pickup)).alias("pickup_date"), F.col(zone).alias("pickup_zip")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare")
    )
    day = Window.partitionBy("pickup_date")
    return per_zone.withColumn("trip_share", F.col("trips") / F.sum("trips").over(day))
