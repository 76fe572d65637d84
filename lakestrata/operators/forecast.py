"""Weather forecasts in their versions: beside trips, and how much they change until the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import calendar_date

WEATHER = ("temperature_avg", "precipitation_mm", "condition_text")
#: Most days whose forecasts are sent to every task; trips on more days meet them in a shuffle.
BROADCAST_DAYS = 20_000


def first_location(forecast: DataFrame) -> int | None:
    """The smallest location key."""
    return forecast.agg(F.min("location_key")).first()[0]


def _versions_by_day(forecast: DataFrame, location: int | None) -> DataFrame:
    """Per day the distinct versions for one location, oldest first: ``(day, versions)``."""
    version = F.struct("issued_at", *WEATHER)
    days = (
        forecast.where(F.col("location_key") == F.lit(location).cast("bigint"))
        .groupBy(F.col("forecast_date").alias("day"))
        .agg(F.array_sort(F.collect_set(version)).alias("versions"))
    )
    return F.broadcast(days) if days.count() <= BROADCAST_DAYS else days


def trips_with_forecast(trips: DataFrame, forecast: DataFrame, location: int | None) -> DataFrame:
    """Every trip with the last forecast for its day that was issued before it began.

    A trip meets one row with its day's few versions and picks from it, so no pairs of trips and
    later versions arise. Trips without a known forecast stay, with nulls.
    """
    known = F.filter("versions", lambda version: version["issued_at"] <= F.col("tpep_pickup_datetime"))
    day = calendar_date("tpep_pickup_datetime")
    return (
        trips.join(_versions_by_day(forecast, location), F.col("day") == day, "left")
        .withColumn("known", F.try_element_at(known, F.lit(-1)))
        .select(*trips.columns, *[F.col("known")[c].alias(c) for c in ("issued_at", *WEATHER)])
    )


def trips_beside_weather(trips: DataFrame, forecast: DataFrame, location: int | None) -> DataFrame:
    """Per pickup date the trips and fares and the weather of the day's last forecast.

    Trips are added up before the join, so a busy day is one row in it.
    """
    daily = trips.groupBy(calendar_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare_amount")
    )
    here = forecast.where(F.col("location_key") == F.lit(location).cast("bigint"))
    last = here.groupBy(F.col("forecast_date").alias("pickup_date")).agg(
        F.max_by(F.struct(*WEATHER), "issued_at").alias("last")
    )
    return daily.join(last, "pickup_date", "left").select(
        *daily.columns, *[F.col("last")[c].alias(c) for c in WEATHER]
    )


def revision_by_lead(forecast: DataFrame) -> DataFrame:
    """How far versions issued some days ahead were from the last one, by days ahead."""
    versions = Window.partitionBy("location_key", "forecast_date").orderBy(F.desc("issued_at"))
    last = F.first(F.struct("issued_at", "temperature_avg", "precipitation_mm")).over(versions)
    earlier = (
        forecast.withColumns({"last": last, "next": F.lag("issued_at").over(versions)})
        # a version delivered twice follows itself
        .where("issued_at < last.issued_at and issued_at < next")
    )
    rain, last_rain = F.col("precipitation_mm"), F.col("last.precipitation_mm")
    return earlier.groupBy(F.date_diff("forecast_date", calendar_date("issued_at")).alias("lead_days")).agg(
        F.count("*").alias("versions"),
        F.avg(F.abs(F.col("temperature_avg") - F.col("last.temperature_avg"))).alias("mean_temperature_change"),
        F.count_if((rain > 0) != (last_rain > 0)).alias("rain_changed"),
    )


def version_history(forecast: DataFrame) -> DataFrame:
    """Per location and day the number of versions, when they were issued and how they spread."""
    measures = ("temperature_min", "temperature_max", "temperature_avg")
    return forecast.groupBy("location_key", "forecast_date").agg(
        F.count_distinct("issued_at").alias("versions"),
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
        *[(F.max(m) - F.min(m)).alias(f"{m}_spread") for m in measures],
    )
