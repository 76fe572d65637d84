"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits + 3}e}") if abs(v) >= 1e6 else round(v, digits)
    return v


def duck_rows(data: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_matches_sql(df, data: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(data, sql)
    assert df.columns == cols
    got = multiset([tuple(r) for r in df.collect()], digits)
    want = multiset(expected, digits)
    only_got = list((got - want).items())[:5]
    only_want = list((want - got).items())[:5]
    assert got == want, f"only in result: {only_got}; only in reference: {only_want}"
