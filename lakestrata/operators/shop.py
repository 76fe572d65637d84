"""Joins and aggregates behind the shop's customer and order marts.

Every aggregate over payments is taken per ``order_id`` *before* joining to orders.
That shrinks the join input to one row per order id (map-side partial aggregation
absorbs hot keys), keeps the join free of many-to-many growth, and gives the same
sums as joining row by row first: a payment paired with k copies of its order is
counted k times either way.

Money is summed exactly as decimals (``functions.money``) and given as double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.money import conditional_amount, money_total, units_from_total

# Payment methods that get their own column in the order mart, in column order.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Order statuses the shop accepts.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

CUSTOMER_MART_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "first_order",
    "most_recent_order",
    "number_of_orders",
    "customer_lifetime_value",
)

ORDER_MART_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    *(f"{m}_amount" for m in PAYMENT_METHODS),
    "amount",
)


def payments_with_customer(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each payment with the customer of its order; a payment without an order keeps a NULL customer.

    One output row per (payment row, matching order row): a repeated order id repeats its
    payments. Row-level by definition, so this is a plain left outer join.
    """
    orders = stg_orders.select("order_id", "customer_id")
    return stg_payments.join(orders, "order_id", "left").select(
        "payment_id", "order_id", "payment_method", "amount", "customer_id"
    )


def customer_order_stats(stg_orders: DataFrame) -> DataFrame:
    """Per customer id (NULL is a group): first and latest order date and the non-null order id count."""
    return stg_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
    )


def _paid_per_order(stg_payments: DataFrame) -> DataFrame:
    """Exact payment total per order id; NULL when every amount of the order is NULL."""
    return stg_payments.groupBy("order_id").agg(money_total("amount").alias("paid"))


def customer_payment_totals(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Total payments per customer through each payment's order.

    Payments whose order is missing, and orders without a customer, form the NULL group.
    """
    paid = _paid_per_order(stg_payments)
    orders = stg_orders.select("order_id", "customer_id")
    return (
        paid.join(orders, "order_id", "left")
        .groupBy("customer_id")
        .agg(units_from_total(F.sum("paid")).alias("total_amount"))
    )


def payment_method_pivot(
    stg_payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Per order id: one conditional sum per listed method plus a total over all payments.

    A method the order did not use shows 0; a method whose only payments have NULL amounts
    shows NULL. Unlisted or NULL methods count only in the total. Written as conditional
    sums in a single aggregate rather than ``pivot()``, whose sums are NULL for unused
    methods.
    """
    aggs = [
        units_from_total(money_total(conditional_amount("payment_method", "amount", m))).alias(
            f"{m}_amount"
        )
        for m in methods
    ]
    aggs.append(units_from_total(money_total("amount")).alias("total_amount"))
    return stg_payments.groupBy("order_id").agg(*aggs)


def customer_mart(
    stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame
) -> DataFrame:
    """Gold customers: order history and lifetime value per staged customer row.

    Plan: payments -> total per order id; orders left-join those totals; one aggregate per
    customer id gives dates, order count and value together; customers left-join the
    facts. A customer without orders keeps NULL in all four facts, and one with orders but
    no summed payment keeps a NULL value.
    """
    paid = _paid_per_order(stg_payments)
    facts = (
        stg_orders.select("order_id", "customer_id", "order_date")
        .join(paid, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("most_recent_order"),
            F.count("order_id").alias("number_of_orders"),
            units_from_total(F.sum("paid")).alias("customer_lifetime_value"),
        )
        .where(F.col("customer_id").isNotNull())
    )
    return stg_customers.join(facts, "customer_id", "left").select(*CUSTOMER_MART_COLUMNS)


def order_mart(
    stg_orders: DataFrame,
    stg_payments: DataFrame,
    methods: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Gold orders: each staged order row with its payments split by method and a total.

    Orders without payments, and orders with a NULL id, get NULL in all amounts.
    """
    pivot = payment_method_pivot(stg_payments, methods).withColumnRenamed(
        "total_amount", "amount"
    )
    cols = ["order_id", "customer_id", "order_date", "status"]
    cols += [f"{m}_amount" for m in methods] + ["amount"]
    return stg_orders.join(pivot, "order_id", "left").select(*cols)


def repeated_order_fanout(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Order ids present in several order rows, with the value the customer mart over-counts.

    ``extra_value = payment_total * (copies - 1)``, exact in decimal.
    """
    copies = (
        stg_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    pay = stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), money_total("amount").alias("paid")
    )
    return copies.join(pay, "order_id", "left").select(
        "order_id",
        "copies",
        F.coalesce(F.col("payments"), F.lit(0)).alias("payments"),
        units_from_total("paid").alias("payment_total"),
        units_from_total(F.col("paid") * (F.col("copies") - 1)).alias("extra_value"),
    )
