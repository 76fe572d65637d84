"""Who orders again, and how many customers a period has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months in one word of a customer's bitmap; the sign bit stays free.
WORD_MONTHS = 63
#: Registers of a day's sketch, as a power of two: a standard error of 0.8%.
SKETCH_SIZE = 14


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since then, the customers of the cohort who ordered.

    A customer's months are bits of a few integers, which partial aggregation merges, so neither
    repeated rows nor a customer with very many orders cost more than one row after it.
    """
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    words = (
        orders.where("user_id is not null")
        .select("user_id", month.alias("month"))
        .groupBy("user_id", F.floor(F.col("month") / WORD_MONTHS).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, month % {WORD_MONTHS})")).alias("months"), F.min("month").alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    places = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_MONTHS - 1)), lambda at: F.getbit("months", at) == 1
    )
    active = (
        words.select("first", "word", F.explode(places).alias("place"))
        .groupBy("first", (F.col("word") * WORD_MONTHS + F.col("place") - F.col("first")).cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    year, number = F.floor(F.col("first") / 12).cast("string"), (F.col("first") % 12 + 1).cast("string")
    return active.select(
        F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(number, 2, "0")).alias("cohort_month"),
        "months_since", cohort.alias("cohort_customers"), "active_customers",
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Per order date a sketch of its distinct customers: ``(order_date, customers)``.

    Sketches of any days merge into one for the whole period, and adding orders again changes none.
    """
    return orders.groupBy("order_date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("customers"))


def active_customers(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per order date the distinct customers of the last so many days, from the daily sketches.

    The single window partition holds one row per calendar day.
    """
    day = F.unix_date("order_date")
    days = {
        f"customers_{period}d": F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(Window.orderBy(day).rangeBetween(1 - period, 0))
        )
        for period in periods
    }
    return sketches.select("order_date", *[count.alias(name) for name, count in days.items()])
