"""Shop jobs: staging views, marts, their building blocks and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.functions.money import cents_to_units, conditional_amount
from lakestrata.names import Environment
from lakestrata.operators import checks, shop
from lakestrata.operators.profile import null_count_summary
from lakestrata.operators.staging import stage_customers, stage_orders, stage_payments
from lakestrata.plans import shop as shop_plan
from lakestrata.plans.layers import MART_SCHEMA, STAGING_SCHEMA
from lakestrata.plans.seeds import load_seeds
from lakestrata.sinks.tables import materialize
from lakestrata.sources.files import read_input


def _staged(spark: SparkSession, data_dir: str):
    c = stage_customers(read_input(spark, data_dir, "shop_customers"))
    o = stage_orders(read_input(spark, data_dir, "shop_orders"))
    p = stage_payments(read_input(spark, data_dir, "shop_payments"))
    return c, o, p


def _store(spark: SparkSession, schema: str, name: str, df: DataFrame) -> DataFrame:
    env = Environment()
    return materialize(spark, name, df, env.schema_name(schema)).df


def stage_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``silver.stg_customers`` from the raw customers and return it."""
    return _store(spark, STAGING_SCHEMA, "stg_customers", _staged(spark, data_dir)[0])


def stage_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``silver.stg_orders`` from the raw orders and return it."""
    return _store(spark, STAGING_SCHEMA, "stg_orders", _staged(spark, data_dir)[1])


def stage_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``silver.stg_payments`` (cents as units) and return it."""
    return _store(spark, STAGING_SCHEMA, "stg_payments", _staged(spark, data_dir)[2])


def customer_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``gold.customers``; return the stored table."""
    c, o, p = _staged(spark, data_dir)
    return _store(spark, MART_SCHEMA, "customers", shop.customer_mart(c, o, p))


def order_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``gold.orders``; return the stored table."""
    _, o, p = _staged(spark, data_dir)
    return _store(spark, MART_SCHEMA, "orders", shop.order_mart(o, p))


def customer_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer mart as a lazy query, without storing it."""
    c, o, p = _staged(spark, data_dir)
    return shop.customer_mart(c, o, p)


def payments_with_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, o, p = _staged(spark, data_dir)
    return shop.payments_with_customer(p, o)


def customer_order_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.customer_order_stats(_staged(spark, data_dir)[1])


def customer_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, o, p = _staged(spark, data_dir)
    return shop.customer_payment_totals(p, o)


def payment_method_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.payment_method_pivot(_staged(spark, data_dir)[2])


def repeated_order_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, o, p = _staged(spark, data_dir)
    return shop.repeated_order_fanout(o, p)


def staging_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the eight staging checks."""
    return shop_plan.staging_checks(*_staged(spark, data_dir))


def mart_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the twelve mart checks, over both marts built once.

    The marts are checkpointed so that the checks, which read them several times, do not
    rebuild them.
    """
    c, o, p = _staged(spark, data_dir)
    customers = shop.customer_mart(c, o, p).checkpoint()
    orders = shop.order_mart(o, p).checkpoint()
    return shop_plan.mart_checks(customers, orders)


def shop_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily shop build and return its stored check report.

    The build ends with ``ChecksFailed`` when a check fails; the report is stored first
    and is what this entry point returns.
    """
    env = Environment()
    raw = shop_plan.ShopRaw(
        read_input(spark, data_dir, "shop_customers"),
        read_input(spark, data_dir, "shop_orders"),
        read_input(spark, data_dir, "shop_payments"),
    )
    try:
        report = shop_plan.shop_refresh(spark, raw, env)
    except shop_plan.ChecksFailed as failed:
        report = failed.report
    return report.df


def shop_build_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of the CSV seed files, run the daily build over them and return its report."""
    env = Environment()
    raw = load_seeds(spark, read_input(spark, data_dir, "csv_lines"), env).raw
    try:
        return shop_plan.build_from_raw(spark, raw, env).df
    except shop_plan.ChecksFailed as failed:
        return failed.report.df


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(read_input(spark, data_dir, "shop_orders"), "id")


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(read_input(spark, data_dir, "shop_payments"), "amount")


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(
        read_input(spark, data_dir, "shop_orders"), "status", shop.ORDER_STATUSES
    )


def check_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_relationships(
        read_input(spark, data_dir, "shop_orders"),
        "user_id",
        read_input(spark, data_dir, "shop_customers"),
        "id",
    )


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_key(read_input(spark, data_dir, "shop_payments"), ["id"])


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(
        read_input(spark, data_dir, "shop_payments"),
        ["order_id"],
        read_input(spark, data_dir, "shop_orders"),
        ["id"],
    )


def null_count_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_count_summary(read_input(spark, data_dir, "shop_orders"))


def materialize_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``stage_orders`` as model ``stg_orders`` with custom schema ``' silver '``.

    The custom name is trimmed; the environment tag keeps runs apart.
    """
    env = Environment()
    orders = stage_orders(read_input(spark, data_dir, "shop_orders"))
    custom = f" {env.schema_name('silver')} "
    return materialize(spark, "stg_orders", orders, env.schema_name("default"), custom).df



def cents_to_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's cents next to the same amount in currency units (true division by 100)."""
    payments = read_input(spark, data_dir, "shop_payments")
    return payments.select("id", "amount", cents_to_units("amount").alias("amount_units"))


def conditional_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged payment with its amount under its method's column and 0 under the others."""
    p = _staged(spark, data_dir)[2]
    return p.select(
        "payment_id",
        "order_id",
        *[conditional_amount("payment_method", "amount", m).alias(f"{m}_amount") for m in shop.PAYMENT_METHODS],
    )


def customers_with_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged customer with its order facts and lifetime value attached, not stored."""
    return customer_mart_query(spark, data_dir)


def orders_with_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged order with its payment breakdown attached, not stored."""
    _, o, p = _staged(spark, data_dir)
    return shop.order_mart(o, p)
