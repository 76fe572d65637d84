"""Shop staging, marts and their building blocks against reference SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lakestrata.jobs import shop as jobs
from lakestrata.jobs import shop_sql as sql
from lakestrata.operators import shop
from lakestrata.operators.staging import stage_customers, stage_orders, stage_payments
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.stage_customers_job, sql.STAGED_CUSTOMERS_SQL),
    (jobs.stage_orders_job, sql.STAGED_ORDERS_SQL),
    (jobs.stage_payments_job, sql.STAGED_PAYMENTS_SQL),
    (jobs.customer_mart_job, sql.CUSTOMER_MART_SQL),
    (jobs.order_mart_job, sql.ORDER_MART_SQL),
    (jobs.payments_with_customer_job, sql.PAYMENTS_WITH_CUSTOMER_SQL),
    (jobs.customer_order_stats_job, sql.CUSTOMER_ORDER_STATS_SQL),
    (jobs.customer_payment_totals_job, sql.CUSTOMER_PAYMENT_TOTALS_SQL),
    (jobs.payment_method_pivot_job, sql.PAYMENT_METHOD_PIVOT_SQL),
    (jobs.repeated_order_fanout_job, sql.REPEATED_ORDER_FANOUT_SQL),
    (jobs.materialize_model_job, sql.STAGED_ORDERS_SQL),
    (jobs.cents_to_units_job, sql.PAYMENT_UNITS_SQL),
    (jobs.conditional_amount_job, sql.PAYMENT_METHOD_AMOUNTS_SQL),
    (jobs.customers_with_facts_job, sql.CUSTOMER_MART_SQL),
    (jobs.orders_with_payments_job, sql.ORDER_MART_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, reference)


# Made-up rows for cases the real tables may miss: a returned order, an order without
# payments, a customer without orders, an unlisted method, a NULL amount, an orphan payment.
@pytest.fixture()
def edge(spark):
    customers = spark.createDataFrame(
        [(1, "A", "X"), (2, "B", "Y"), (3, "C", "Z")], "id bigint, first_name string, last_name string"
    )
    orders = spark.createDataFrame(
        [
            (10, 1, dt.date(2024, 1, 1), "completed"),
            (11, 1, dt.date(2024, 1, 5), "returned"),
            (12, 2, dt.date(2024, 1, 7), "placed"),
            (13, 9, dt.date(2024, 1, 8), "lost"),
        ],
        "id bigint, user_id bigint, order_date date, status string",
    )
    payments = spark.createDataFrame(
        [
            (100, 10, "credit_card", 1050),
            (101, 10, "coupon", 250),
            (102, 11, "voucher", 500),
            (103, 99, "gift_card", 700),
            (103, 13, "coupon", None),
        ],
        "id bigint, order_id bigint, payment_method string, amount bigint",
    )
    return stage_customers(customers), stage_orders(orders), stage_payments(payments)


def test_customer_mart_edge_cases(edge):
    c, o, p = edge
    got = {r.customer_id: tuple(r)[3:] for r in shop.customer_mart(c, o, p).collect()}
    assert got[1] == (dt.date(2024, 1, 1), dt.date(2024, 1, 5), 2, 18.0)
    assert got[2] == (dt.date(2024, 1, 7), dt.date(2024, 1, 7), 1, None)
    assert got[3] == (None, None, None, None)


def test_order_mart_edge_cases(edge):
    _, o, p = edge
    got = {r.order_id: tuple(r)[4:] for r in shop.order_mart(o, p).collect()}
    assert got[10] == (10.5, 2.5, 0.0, 0.0, 13.0)
    assert got[11] == (0.0, 0.0, 0.0, 0.0, 5.0)
    assert got[12] == (None, None, None, None, None)
    assert got[13] == (0.0, None, 0.0, 0.0, None)


def test_repeated_order_multiplies_payments(spark):
    orders = stage_orders(
        spark.createDataFrame(
            [(1, 7, dt.date(2024, 1, 1), "placed"), (1, 7, dt.date(2024, 1, 1), "placed")],
            "id bigint, user_id bigint, order_date date, status string",
        )
    )
    payments = stage_payments(
        spark.createDataFrame([(5, 1, "coupon", 333)], "id bigint, order_id bigint, payment_method string, amount bigint")
    )
    customers = stage_customers(spark.createDataFrame([(7, "a", "b")], "id bigint, first_name string, last_name string"))
    (row,) = shop.customer_mart(customers, orders, payments).collect()
    assert row.number_of_orders == 2 and row.customer_lifetime_value == 6.66
    (fan,) = shop.repeated_order_fanout(orders, payments).collect()
    assert tuple(fan) == (1, 2, 1, 3.33, 3.33)


def test_money_sums_are_exact(spark):
    # 0.1 + 0.2 style cents whose double sum would drift
    payments = stage_payments(
        spark.createDataFrame(
            [(i, 1, "coupon", c) for i, c in enumerate([10, 20, -7, 1, 1, 1] * 50)],
            "id bigint, order_id bigint, payment_method string, amount bigint",
        )
    )
    (row,) = shop.payment_method_pivot(payments).collect()
    assert row.coupon_amount == 13.0 and row.total_amount == 13.0


def test_marts_use_no_python_and_prune_columns(spark, sf001):
    plan = jobs.customer_mart_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<id:bigint,user_id:bigint,order_date:date>" in plan


def test_shop_refresh_gates_marts_on_staging_checks(spark, sf001):
    from lakestrata.names import Environment
    from lakestrata.plans import shop as plan
    from lakestrata.plans.layers import MART_SCHEMA
    from lakestrata.sinks.tables import Table
    from lakestrata.sources.files import read_input

    c = read_input(spark, sf001, "shop_customers").dropDuplicates(["id"])
    o = read_input(spark, sf001, "shop_orders").where(
        "id IS NOT NULL AND status IN ('placed','shipped','completed','return_pending','returned')"
    ).dropDuplicates(["id"])
    p = read_input(spark, sf001, "shop_payments").where(
        "id IS NOT NULL AND payment_method IN ('credit_card','coupon','bank_transfer','gift_card')"
    ).dropDuplicates(["id"])
    env = Environment(tag="refresh1")
    with pytest.raises(plan.ChecksFailed) as first:
        plan.shop_refresh(spark, plan.ShopRaw(c, o, p), env)
    report = {(r.table_name, r.check_name, r.column_name): r.status for r in first.value.report.df.collect()}
    assert len(report) == 20 and report[("stg_orders", "unique", "order_id")] == "pass"
    assert report[("orders", "not_null", "amount")] == "fail"  # unpaid orders
    marts = Table(spark, env.table(MART_SCHEMA, "orders"))
    before = bag(marts.df)
    dirty = plan.ShopRaw(c.unionByName(c.limit(1)), o, p)
    with pytest.raises(plan.ChecksFailed) as second:
        plan.shop_refresh(spark, dirty, env)
    statuses = {(r.table_name, r.check_name, r.column_name): (r.status, r.failures) for r in second.value.report.df.collect()}
    assert statuses[("stg_customers", "unique", "customer_id")] == ("fail", 1)
    assert statuses[("orders", "not_null", "amount")] == ("skipped", None)
    assert bag(marts.df) == before


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
