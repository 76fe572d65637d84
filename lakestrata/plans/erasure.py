"""Erase the names of customers who asked for it, and keep them erased.

The source of the shop's data still holds the names, so the ids are kept in a list beside the raw
customers, and every later load and merge of customers leaves their names out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.plans.layers import MART_SCHEMA, SEED_SCHEMA, STAGING_SCHEMA
from lakestrata.sinks.tables import Table

PERSONAL_COLUMNS = ("first_name", "last_name")

# Stored tables with customer names: schema, table, column of the customer's id.
NAMED_TABLES = (
    (SEED_SCHEMA, "raw_customers", "id"),
    (SEED_SCHEMA, "customer_mart_customers", "id"),
    (STAGING_SCHEMA, "stg_customers", "customer_id"),
    (MART_SCHEMA, "customers", "customer_id"),
)


def erased_customers(raw_customers: Table) -> Table:
    """The list of erased ids, which lies in the schema of the raw customers."""
    return Table(raw_customers.spark, raw_customers.name.with_table("erased_customers"))


def without_erased_names(customers: DataFrame, raw_customers: Table, key: str = "id") -> DataFrame:
    """The same rows with the names of erased customers set to null."""
    erased = erased_customers(raw_customers)
    if not erased.exists():
        return customers
    ids = erased.df.select(F.col("customer_id").alias("__erased")).distinct()
    names = {c: F.when(F.col("__erased").isNull(), F.col(c)) for c in PERSONAL_COLUMNS}
    return customers.join(ids, customers[key] == ids["__erased"], "left").withColumns(names).drop("__erased")


def erase_customers(spark: SparkSession, ids: DataFrame, env: Environment) -> list[str]:
    """Erase the names of the customers in the one column of ``ids`` from every stored table.

    Erasing again changes nothing, and ids without a customer only join the list. Returns the
    folders of earlier table versions that other processes wrote. They may still hold the names
    and are left for an operator to delete.
    """
    raw = Table(spark, env.table(SEED_SCHEMA, "raw_customers"))
    erased = erased_customers(raw)
    asked = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).dropna().distinct()
    # the list comes first: a run that stops later is completed by running it again
    erased.create_if_not_exists(asked.schema)
    erased.append(asked.join(erased.df, "customer_id", "left_anti"))
    left = []
    for layer, name, key in NAMED_TABLES:
        table = Table(spark, env.table(layer, name))
        if table.exists():
            table.revise(without_erased_names(table.df, raw, key))
            left += table.earlier_folders()
    return left
