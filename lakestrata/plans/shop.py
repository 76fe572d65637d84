"""Shop pipeline: raw seed tables, staging, data checks and the two marts.

``shop_refresh`` is the daily build. It loads the raw tables, stores the three staging
tables and checks them; only when every staging check passes are both marts rebuilt and
checked. The 20 check results are stored as a report, after which the job fails if any
check failed. Gating is per layer: a failed staging check stops both marts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.operators.checks import TableChecks, check_report
from lakestrata.operators.shop import ORDER_STATUSES, PAYMENT_METHODS, customer_mart, order_mart
from lakestrata.operators.staging import stage_customers, stage_orders, stage_payments
from lakestrata.plans.erasure import without_erased_names
from lakestrata.plans.layers import MART_SCHEMA, QUALITY_SCHEMA, SEED_SCHEMA, STAGING_SCHEMA
from lakestrata.plans.seeds import load_seeds
from lakestrata.sinks.tables import Table, materialize, materialize_table
from lakestrata.sources.csv_seeds import seed_lines_from_files

AMOUNT_COLUMNS = ("amount", *(f"{m}_amount" for m in PAYMENT_METHODS))


class ChecksFailed(RuntimeError):
    """Raised after the report is stored when any data check failed."""

    def __init__(self, report: Table, failed: int):
        super().__init__(f"{failed} data checks failed; report in {report.name.dotted}")
        self.report = report
        self.failed = failed


@dataclass(frozen=True)
class ShopRaw:
    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def staging_checks(stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """The eight checks declared on the staging tables, as failure counts."""
    return reduce(
        DataFrame.unionByName,
        [
            check_report(stg_customers, TableChecks("stg_customers", unique=["customer_id"], not_null=["customer_id"])),
            check_report(
                stg_orders,
                TableChecks("stg_orders", unique=["order_id"], not_null=["order_id"], accepted_values={"status": ORDER_STATUSES}),
            ),
            check_report(
                stg_payments,
                TableChecks(
                    "stg_payments",
                    unique=["payment_id"],
                    not_null=["payment_id"],
                    accepted_values={"payment_method": PAYMENT_METHODS},
                ),
            ),
        ],
    )


def mart_checks(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The twelve checks declared on the marts, as failure counts."""
    return check_report(
        customers, TableChecks("customers", unique=["customer_id"], not_null=["customer_id"])
    ).unionByName(
        check_report(
            orders,
            TableChecks(
                "orders",
                unique=["order_id"],
                not_null=["order_id", "customer_id", *AMOUNT_COLUMNS],
                accepted_values={"status": ORDER_STATUSES},
                relationships=[("customer_id", customers, "customer_id")],
            ),
        )
    )


def load_raw(spark: SparkSession, raw: ShopRaw, env: Environment) -> dict[str, Table]:
    """Replace the raw seed tables with the given rows, without the names of erased customers."""
    tables = {}
    customers = without_erased_names(raw.customers, Table(spark, env.table(SEED_SCHEMA, "raw_customers")))
    for name, df in (("raw_customers", customers), ("raw_orders", raw.orders), ("raw_payments", raw.payments)):
        t = Table(spark, env.table(SEED_SCHEMA, name))
        t.create_if_not_exists(df.schema)
        t.overwrite(df)
        tables[name] = t
    return tables


def build_staging(spark: SparkSession, raw_tables: dict[str, Table], env: Environment) -> dict[str, Table]:
    schema = env.schema_name(STAGING_SCHEMA)
    return {
        "stg_customers": materialize(spark, "stg_customers", stage_customers(raw_tables["raw_customers"].df), schema, catalog=env.catalog),
        "stg_orders": materialize(spark, "stg_orders", stage_orders(raw_tables["raw_orders"].df), schema, catalog=env.catalog),
        "stg_payments": materialize(spark, "stg_payments", stage_payments(raw_tables["raw_payments"].df), schema, catalog=env.catalog),
    }


def build_marts(spark: SparkSession, staging: dict[str, Table], env: Environment) -> dict[str, Table]:
    schema = env.schema_name(MART_SCHEMA)
    c, o, p = (staging[k].df for k in ("stg_customers", "stg_orders", "stg_payments"))
    return {
        "customers": materialize(spark, "customers", customer_mart(c, o, p), schema, catalog=env.catalog),
        "orders": materialize(spark, "orders", order_mart(o, p), schema, catalog=env.catalog),
    }


def _with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _skipped_marts(spark: SparkSession) -> DataFrame:
    rows = [("customers", "unique", "customer_id"), ("customers", "not_null", "customer_id")]
    rows += [("orders", "unique", "order_id"), ("orders", "not_null", "order_id"), ("orders", "not_null", "customer_id")]
    rows += [("orders", "relationships", "customer_id"), ("orders", "accepted_values", "status")]
    rows += [("orders", "not_null", c) for c in AMOUNT_COLUMNS]
    return spark.createDataFrame(
        [(t, c, col, None, "skipped") for t, c, col in rows],
        "table_name string, check_name string, column_name string, failures bigint, status string",
    )


def shop_refresh(spark: SparkSession, raw: ShopRaw, env: Environment) -> Table:
    """Daily shop build; returns the stored check report or raises ``ChecksFailed`` after storing it."""
    return build_from_raw(spark, load_raw(spark, raw, env), env)


def shop_from_files(spark: SparkSession, paths: str | list[str], env: Environment) -> Table:
    """Load the CSV seed files, then run the daily build over them."""
    return build_from_raw(spark, load_seeds(spark, seed_lines_from_files(spark, paths), env).raw, env)


def build_from_raw(spark: SparkSession, raw_tables: dict[str, Table], env: Environment) -> Table:
    """Staging, checks and marts from the stored raw tables, as ``shop_refresh`` describes."""
    staging = build_staging(spark, raw_tables, env)
    stg_report = staging_checks(*(staging[k].df for k in ("stg_customers", "stg_orders", "stg_payments")))
    report_table = Table(spark, env.table(QUALITY_SCHEMA, "shop_check_report"))
    # the small report is stored first so the gate reads counts, not the checks again
    materialize_table(report_table, _with_status(stg_report))
    staging_failed = report_table.df.where(F.col("failures") > 0).count()
    if staging_failed == 0:
        marts = build_marts(spark, staging, env)
        mart_report = _with_status(mart_checks(marts["customers"].df, marts["orders"].df))
    else:
        mart_report = _skipped_marts(spark)
    staged_rows = report_table.df
    materialize_table(report_table, staged_rows.unionByName(mart_report))
    failed = report_table.df.where(F.col("status") == "fail").count()
    if failed:
        raise ChecksFailed(report_table, failed)
    return report_table
