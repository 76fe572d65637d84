"""Approximate and fitted statistics for the daily reports.

All are single distributed aggregates whose partial states merge (quantile sketches,
HyperLogLog++ registers, regression moments), so a hot group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.dates import calendar_date


def fare_quantiles_by_day(
    trips: DataFrame,
    accuracy: int = 10000,
    pickup: str = "tpep_pickup_datetime",
    fare: str = "fare_amount",
) -> DataFrame:
    """Per pickup date: exact trip count, approximate median and 95th percentile fare.

    ``percentile_approx`` returns values present in the data, with rank error at most
    ``n / accuracy``; NULL fares are ignored and a day without fares gets NULL.
    """
    q = F.percentile_approx(F.col(fare), [0.5, 0.95], accuracy)
    return (
        trips.groupBy(calendar_date(pickup).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "pickup_date",
            "trips",
            F.col("q")[0].alias("median_fare"),
            F.col("q")[1].alias("p95_fare"),
        )
    )


def distinct_customers_by_month(
    orders: DataFrame, rsd: float = 0.01, date: str = "order_date", customer: str = "user_id"
) -> DataFrame:
    """Per month ``yyyy-MM``: exact order rows and approximate distinct non-null customers."""
    return orders.groupBy(F.date_format(F.col(date), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct(F.col(customer), rsd).alias("customers"),
    )


def least_squares_fit(df: DataFrame, y: str, x: str, where: Column | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x``: ``(rows_used, intercept, slope, r2)`` in one row."""
    rows = df.where(where) if where is not None else df
    rows = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )


def plausible_trip(
    distance: str = "trip_distance",
    fare: str = "fare_amount",
    max_distance: float = 100.0,
    max_fare: float = 500.0,
) -> Column:
    """Trips usable for fare modelling: positive, bounded distance and fare."""
    d, f = F.col(distance), F.col(fare)
    return (d > 0) & (d <= max_distance) & (f > 0) & (f <= max_fare)
