"""How many trips will start in each zone and hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 7 * 24


def zone_demand(
    trips: DataFrame, first_hour: dt.datetime, weeks: int = 12, prior_weeks: float = 12.0
) -> DataFrame:
    """Expected trips per pickup zone and hour: ``(pickup_zip, hour_start, predicted_trips)``.

    Every zone of the trips before ``first_hour`` gets a row for each of the 168 hours from then
    on. What is expected is the zone's mean in that hour of the week over the last ``weeks``,
    drawn towards the zone's weekly trips spread like those of all zones, as if that spread had
    been seen for ``prior_weeks``. Weeks without any trip do not count as quiet ones, so a short
    history is enough. A zone whose trips are all older is expected to have none.

    Trips are reduced to 168 counts a zone before they are shuffled.
    """
    first = F.lit(first_hour.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    at = F.col("tpep_pickup_datetime")
    # calendar arithmetic, so that no time zone's clock changes matter
    hours = F.datediff(at, first) * 24 + F.hour(at) - F.hour(first)
    week = F.floor(-(hours + 1) / HOURS).cast("int")
    counts = (
        trips.where((at < first) & F.col("pickup_zip").isNotNull())
        .select("pickup_zip", F.pmod(hours, F.lit(HOURS)).alias("hour"), week.alias("week"))
        .groupBy("pickup_zip", "hour")
        .agg(
            F.count_if(F.col("week") < weeks).alias("trips"),
            F.bit_or(F.when(F.col("week") < weeks, F.expr("shiftleft(1L, week)")).otherwise(0)).alias("weeks"),
        )
    )
    by_hour = counts.groupBy("hour").agg(F.sum("trips").alias("trips"), F.bit_or("weeks").alias("weeks"))
    hour_trips = F.map_from_entries(F.collect_list(F.struct("hour", "trips")))
    # one row with at most 168 hours, read as a scalar subquery
    overall = by_hour.select(
        F.struct(hour_trips.alias("trips"), F.sum("trips").alias("total"), F.bit_count(F.bit_or("weeks")).alias("seen"))
    ).scalar()
    zones = counts.groupBy("pickup_zip").agg(hour_trips.alias("zone_trips"), F.sum("trips").alias("zone_total"))
    grid = zones.withColumns({"overall": overall, "hour": F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1)))})
    own = F.coalesce(F.try_element_at("zone_trips", F.col("hour")), F.lit(0))
    usual = F.coalesce(F.try_element_at("overall.trips", F.col("hour")), F.lit(0))
    seen = F.col("overall.seen")
    spread = F.coalesce(F.try_divide(F.col("zone_total") * usual, seen * F.col("overall.total")), F.lit(0.0))
    return grid.select(
        "pickup_zip",
        F.timestamp_add("HOUR", F.col("hour"), first).alias("hour_start"),
        ((own + prior_weeks * spread) / (seen + prior_weeks)).alias("predicted_trips"),
    )
