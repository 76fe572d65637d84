"""Data checks: each finds planted violations and passes clean rows."""

from __future__ import annotations

import pytest

from lakestrata.jobs import shop as jobs
from lakestrata.jobs import shop_sql as sql
from lakestrata.operators import checks
from lakestrata.operators.checks import TableChecks, check_report
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.check_unique_job, sql.CHECK_UNIQUE_ORDER_ID_SQL),
    (jobs.check_not_null_job, sql.CHECK_NOT_NULL_PAYMENT_AMOUNT_SQL),
    (jobs.check_accepted_values_job, sql.CHECK_ACCEPTED_ORDER_STATUS_SQL),
    (jobs.check_relationships_job, sql.CHECK_ORDER_CUSTOMER_RELATIONSHIP_SQL),
    (jobs.check_primary_key_job, sql.CHECK_PAYMENT_PRIMARY_KEY_SQL),
    (jobs.check_foreign_key_job, sql.CHECK_PAYMENT_ORDER_FOREIGN_KEY_SQL),
    (jobs.null_count_summary_job, sql.ORDER_NULL_COUNTS_SQL),
    (jobs.staging_checks_job, sql.STAGING_CHECKS_SQL),
    (jobs.mart_checks_job, sql.MART_CHECKS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, reference)


@pytest.fixture()
def frames(spark):
    dirty = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (2, " a", 20), (None, "B", 99), (3, None, None)],
        "k bigint, v string, p bigint",
    )
    clean = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, v string, p bigint")
    parent = spark.createDataFrame([(10,), (10,), (20,)], "p bigint")
    return dirty, clean, parent


def test_single_checks_find_violations(frames):
    dirty, clean, parent = frames
    assert [tuple(r) for r in checks.check_unique(dirty, "k").collect()] == [(1, 2)]
    assert checks.check_not_null(dirty, "k").count() == 1
    assert sorted(tuple(r) for r in checks.check_accepted_values(dirty, "v", ["a", "b"]).collect()) == [(" a", 1), ("B", 1)]
    assert [r.p for r in checks.check_relationships(dirty, "p", parent, "p").collect()] == [99]
    pk = sorted((tuple(r) for r in checks.check_primary_key(dirty, ["k"]).collect()), key=str)
    assert pk == [(1, 2), (None, 1)]
    assert checks.check_foreign_key(dirty, ["p"], parent, ["p"]).count() == 1


def test_single_checks_pass_clean_rows(frames):
    _, clean, parent = frames
    assert checks.check_unique(clean, "k").count() == 0
    assert checks.check_not_null(clean, "k").count() == 0
    assert checks.check_accepted_values(clean, "v", ["a", "b"]).count() == 0
    assert checks.check_relationships(clean, "p", parent, "p").count() == 0
    assert checks.check_primary_key(clean, ["k"]).count() == 0


def test_report_counts(frames):
    dirty, _, parent = frames
    spec = TableChecks("t", unique=["k"], not_null=["k", "v"], accepted_values={"v": ["a", "b"]}, relationships=[("p", parent, "p")])
    got = {(r.check_name, r.column_name): r.failures for r in check_report(dirty, spec).collect()}
    assert got == {
        ("unique", "k"): 1,
        ("not_null", "k"): 1,
        ("not_null", "v"): 1,
        ("accepted_values", "v"): 2,
        ("relationships", "p"): 1,
    }


def test_multi_column_foreign_key(spark):
    child = spark.createDataFrame([(1, 1), (1, 2), (None, 5)], "a bigint, b bigint")
    parent = spark.createDataFrame([(1, 1), (1, 1)], "x bigint, y bigint")
    assert [tuple(r) for r in checks.check_foreign_key(child, ["a", "b"], parent, ["x", "y"]).collect()] == [(1, 2)]
    with pytest.raises(ValueError):
        checks.check_foreign_key(child, ["a"], parent, ["x", "y"])
