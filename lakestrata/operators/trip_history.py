"""What was known about trips, and when, from a feed of messages that correct and void them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import calendar_date

TRIP_COLUMNS = (
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip",
)


def version_periods(feed: DataFrame) -> DataFrame:
    """One row per trip version: its values, ``valid_from`` and ``valid_to`` (null while it runs).

    A message opens a version if it brings other values than the one before or follows a void;
    the next version or void ends it. Messages delivered twice stand next to each other in order
    of time and change nothing, so one pass over each trip's messages is enough.
    """
    trip = Window.partitionBy("trip_id").orderBy("received_at")
    before = F.lag(F.struct("voided", *TRIP_COLUMNS)).over(trip)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col("before")[c]) for c in TRIP_COLUMNS])
    running = F.coalesce(~F.col("before.voided"), F.lit(False))
    opens = ~F.col("voided") & ~(running & same)
    changes = (
        feed.withColumn("before", before)
        .withColumns({"opens": opens, "ends": F.col("voided") & running})
        .where("opens or ends")
        .withColumn("valid_to", F.lead("received_at").over(trip))
    )
    return changes.where("opens").select("trip_id", *TRIP_COLUMNS, F.col("received_at").alias("valid_from"), "valid_to")


def totals_as_reported(feed: DataFrame) -> DataFrame:
    """Per report date and pickup date the trips and fares known at the end of the report date.

    A message counts from its day of arrival until the day a later one of the same trip arrives.
    Messages are added up by pickup date and these two days first, so only totals, whose number
    depends on the calendar alone, are spread over the report dates that they hold for.
    """
    trip = Window.partitionBy("trip_id").orderBy("received_at")
    arrived = feed.select(
        "voided", "fare_amount", calendar_date("tpep_pickup_datetime").alias("pickup_date"),
        calendar_date("received_at").alias("since"),
        calendar_date(F.lead("received_at").over(trip)).alias("until"),
    )
    totals = (
        arrived.where("not voided and (until is null or until > since)")
        .groupBy("pickup_date", "since", "until")
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )
    report_dates = feed.select(calendar_date("received_at").alias("report_date")).distinct()
    last = report_dates.agg(F.max("report_date")).first()[0]
    days = F.sequence("since", F.coalesce(F.date_sub("until", 1), F.lit(last).cast("date")))
    return (
        totals.withColumn("report_date", F.explode(days))
        .join(report_dates, "report_date", "left_semi")
        .groupBy("report_date", "pickup_date")
        .agg(F.sum("trips").alias("trip_count"), F.sum("fares").alias("total_fare_amount"))
    )
