"""Staging views of the shop's raw tables: keep, rename and convert columns.

Nothing is filtered, trimmed, deduplicated or case-folded: staging is a projection,
so repeated and dirty rows flow on to the marts and the data checks see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.money import cents_to_units

def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """``(id, first_name, last_name)`` -> ``(customer_id, first_name, last_name)``."""
    return raw_customers.select(
        F.col("id").alias("customer_id"), F.col("first_name"), F.col("last_name")
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """``(id, user_id, order_date, status)`` -> ``(order_id, customer_id, order_date, status)``."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("order_date"),
        F.col("status"),
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """``(id, order_id, payment_method, amount cents)`` -> ``(payment_id, order_id, payment_method, amount units)``."""
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        F.col("order_id"),
        F.col("payment_method"),
        cents_to_units("amount").alias("amount"),
    )
