"""Orders that stay unpaid, from orders and payments that arrive in any order.

Each order id is kept with its earliest order date and its earliest payment. Both are minima, so
late, repeated and reordered rows lead to the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.plans.latest import KeyedRows
from lakestrata.sinks.tables import Table

DAYS_TO_PAY = 14


def _first_dates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.max("last_order_date").alias("last_order_date"),
        F.min("paid_on").alias("paid_on"),
    )


def order_payments(spark: SparkSession, env: Environment) -> KeyedRows:
    """When each order was placed and first paid; the row without an id only keeps the last date."""
    return KeyedRows(Table(spark, env.table("silver", "order_payment_dates")), ["order_id"], _first_dates)


def merge_orders_and_payments(state: KeyedRows, orders: DataFrame, payments: DataFrame) -> None:
    """Take in rows ``(id, order_date)`` of orders and ``(order_id, paid_on)`` of payments."""
    none = F.lit(None).cast("date")
    placed = orders.select(
        F.col("id").alias("order_id"), F.when(F.col("id").isNotNull(), F.col("order_date")).alias("order_date"),
        F.col("order_date").alias("last_order_date"), none.alias("paid_on"),
    )
    paid = payments.where("order_id is not null").select(
        "order_id", none.alias("order_date"), none.alias("last_order_date"), "paid_on"
    )
    state.merge(reduce(DataFrame.unionByName, [placed, paid]))


def unpaid_orders(state: KeyedRows, days: int = DAYS_TO_PAY) -> DataFrame:
    """Orders without a payment up to their due date, once a later order has been seen.

    A payment that comes after the due date leaves the order in the list; one that was made in
    time but arrives late takes it out.
    """
    rows = state.rows
    last = rows.agg(F.max("last_order_date")).first()[0]
    due = F.date_add("order_date", days)
    overdue = (due < F.lit(last).cast("date")) & F.coalesce(F.col("paid_on") > due, F.lit(True))
    return rows.where(overdue).select("order_id", "order_date", due.alias("due_date"))
