"""Names of erased customers are gone from every stored table and stay away."""

from __future__ import annotations

import glob
import itertools

import duckdb
import pytest

from lakestrata.names import Environment
from lakestrata.plans import incremental as inc
from lakestrata.plans.erasure import NAMED_TABLES, erase_customers
from lakestrata.plans.shop import ShopRaw, build_marts, build_staging, load_raw
from lakestrata.sinks import tables as sinks
from lakestrata.sinks.tables import Table

_ids = itertools.count()

# customers, orders and payments made up for the tests; two customers share a name
CUSTOMERS = [(1, "Ada", "Gone"), (1, "Ada", "Gone-Too"), (2, "Ada", "Stays"), (3, None, "Stays")]


@pytest.fixture
def shop(spark):
    env = Environment(tag=f"erase{next(_ids)}")
    raw = ShopRaw(
        spark.createDataFrame(CUSTOMERS, "id bigint, first_name string, last_name string"),
        spark.sql("SELECT 10L AS id, 1L AS user_id, DATE'2025-01-01' AS order_date, 'placed' AS status"),
        spark.sql("SELECT 5L AS id, 10L AS order_id, 'coupon' AS payment_method, 300L AS amount"),
    )
    return env, raw


def build(spark, raw, env):
    return build_marts(spark, build_staging(spark, load_raw(spark, raw, env), env), env)["customers"]


def names(table):
    return sorted(tuple(r) for r in table.df.selectExpr("coalesce(first_name, '-')", "coalesce(last_name, '-')").collect())


def stored_names(spark, env):
    """Last names in any file of the tables with names, earlier versions included."""
    found = set()
    for layer, name, _ in NAMED_TABLES:
        table = Table(spark, env.table(layer, name))
        if table.exists():
            folder = table._schema_folder().removeprefix("file:")
            files = glob.glob(f"{folder}/{name}*/**/*.parquet", recursive=True)
            found |= {r[0] for r in duckdb.sql(f"SELECT DISTINCT last_name FROM read_parquet({files})").fetchall()}
    return found


KEPT = [("-", "-"), ("-", "-"), ("-", "Stays"), ("Ada", "Stays")]


def test_names_are_erased_from_all_files_and_later_builds(spark, shop):
    env, raw = shop
    mart = build(spark, raw, env)
    assert "Gone" in stored_names(spark, env)
    for _ in range(2):  # erasing again changes nothing; nobody has the id 99
        assert erase_customers(spark, spark.createDataFrame([(1,), (99,), (None,)], "id int"), env) == []
        assert names(mart) == KEPT
        assert stored_names(spark, env) == {None, "Stays"}
    mart = build(spark, raw, env)
    assert names(mart) == KEPT and stored_names(spark, env) == {None, "Stays"}
    assert mart.df.where("customer_id = 1 AND customer_lifetime_value = 3.0").count() == 2


def test_merges_go_on_after_an_erasure(spark, shop):
    env, raw = shop
    build(spark, raw, env)
    tables = inc.customer_mart_tables(spark, env)
    # a customer who is not in the daily build
    new = spark.createDataFrame([(4, "New", "Here")], raw.customers.schema)
    inc.merge_customer_batch(spark, tables, 0, customers=new)
    erase_customers(spark, spark.createDataFrame([(1,)], "id bigint"), env)
    again = spark.createDataFrame([(1, "Ada", "Gone"), (5, "Also", "Here")], raw.customers.schema)
    inc.merge_customer_batch(spark, tables, 1, customers=again)
    assert names(tables.mart) == sorted([*KEPT, ("-", "-"), ("New", "Here"), ("Also", "Here")])
    assert stored_names(spark, env) == {None, "Stays", "Here"}


def test_versions_of_other_processes_are_reported(spark, shop):
    env, raw = shop
    build(spark, raw, env)
    sinks._OWN_FOLDERS.clear()
    left = erase_customers(spark, spark.createDataFrame([(1,)], "id bigint"), env)
    assert len(left) == 3 and all(glob.glob(f"{f.removeprefix('file:')}/*.parquet") for f in left)
