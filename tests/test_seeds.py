"""CSV seed loading against a plain-Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakestrata.__main__ import main
from lakestrata.config import checkpoint_root
from lakestrata.names import Environment
from lakestrata.plans.seeds import load_seeds
from lakestrata.sinks.tables import session_settings
from lakestrata.sources.csv_seeds import load_report, number_lines, parse_seed_lines, rejected_lines, seed_lines_from_files, typed_rows
from lakestrata.sources.files import read_input

KINDS = {
    "raw_customers": [("id", "int"), ("first_name", "str"), ("last_name", "str")],
    "raw_orders": [("id", "int"), ("user_id", "int"), ("order_date", "date"), ("status", "str")],
    "raw_payments": [("id", "int"), ("order_id", "int"), ("payment_method", "str"), ("amount", "int")],
}


def split(text: str) -> list[str] | None:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return None if inside else fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def typed(value: str, kind: str):
    t = value.strip(" ")
    if kind == "str":
        return None if value == "" else value
    if t == "":
        return None
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", t) or not -(2**63) <= int(t) < 2**63:
            raise ValueError
        return int(t)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        raise ValueError
    return dt.date.fromisoformat(t)


def brute_force(rows):
    """(loaded rows per kind, rejected (file, line_no), report) by the load rules."""
    clean = {}
    for f, n, line in rows:
        text = line[1:] if line.startswith("\ufeff") else line
        clean[(f, n)] = text[:-1] if text.endswith("\r") else text
    header = {f: len(split(t) or []) for (f, n), t in clean.items() if n == 1}
    loaded, rejected, report = {k: Counter() for k in KINDS}, set(), {}
    for (f, n), text in clean.items():
        kind = re.search(r"(raw_customers|raw_orders|raw_payments)_[^/]*$", f).group(1)
        rep = report.setdefault(f, [kind, 0, 0, 0])
        if n == 1 or re.fullmatch(r"\s*", text):
            continue
        rep[1] += 1
        fields = split(text)
        ok = fields is not None and len(fields) == header[f]
        if ok:
            fields = [unquote(x) for x in fields]
            try:
                if fields[0].strip(" ") == "":
                    raise ValueError
                values = tuple(typed(v, k) for v, (_, k) in zip(fields, KINDS[kind]))
            except ValueError:
                ok = False
        if ok:
            loaded[kind][values] += 1
            rep[2] += 1
        else:
            rejected.add((f, n))
            rep[3] += 1
    return loaded, rejected, {f: tuple(v) for f, v in report.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_brute_force(spark, request, folder):
    lines = read_input(spark, request.getfixturevalue(folder), "csv_lines")
    rows = [tuple(r) for r in lines.collect()]
    loaded, rejected, report = brute_force(rows)
    parsed = parse_seed_lines(lines).cache()
    for kind in KINDS:
        assert Counter(tuple(r) for r in typed_rows(parsed, kind).collect()) == loaded[kind], kind
    assert {(r.file_name, r.line_number) for r in rejected_lines(parsed).collect()} == rejected
    got = {r.file_name: (r.kind, r.data_lines, r.loaded_rows, r.rejected_rows) for r in load_report(parsed).collect()}
    assert got == report


# Made-up seed lines covering each rule.
ODD_LINES = [
    ("seeds/raw_orders_001.csv", 1, "id,user_id,order_date,status\r"),
    ("seeds/raw_orders_001.csv", 2, '1,2,2024-02-29," shipped "\r'),
    ("seeds/raw_orders_001.csv", 3, "2,,2024-02-30,placed\r"),
    ("seeds/raw_orders_001.csv", 4, "   \r"),
    ("seeds/raw_orders_001.csv", 5, ",3,2024-01-01,placed\r"),
    ("seeds/raw_orders_001.csv", 6, '4,5,2024-01-01,"unclosed\r'),
    ("seeds/raw_orders_001.csv", 7, " 5 ,,2024-01-01,\r\r"),
    ("seeds/raw_orders_001.csv", 8, "99999999999999999999,1,2024-01-01,placed\r"),
    ("seeds/raw_customers_001.csv", 1, "\ufeffid,first_name,last_name"),
    ("seeds/raw_customers_001.csv", 2, '7,"O""Neil","Smith, Jr."'),
    ("seeds/raw_customers_001.csv", 3, "8,,  "),
]


def test_rules_on_odd_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_number bigint, line string")
    parsed = parse_seed_lines(lines)
    reasons = {r.line_number: r.reason for r in rejected_lines(parsed).where("file_name like '%orders%'").collect()}
    assert set(reasons) == {3, 5, 6, 8}
    assert reasons[6] == "unclosed quote" and "date" in reasons[3] and "empty" in reasons[5]
    orders = sorted(tuple(r) for r in typed_rows(parsed, "raw_orders").collect())
    # only one carriage return is removed; the second stays in the untrimmed status
    assert orders == [(1, 2, dt.date(2024, 2, 29), " shipped "), (5, None, dt.date(2024, 1, 1), "\r")]
    customers = sorted(tuple(r) for r in typed_rows(parsed, "raw_customers").collect())
    assert customers == [(7, 'O"Neil', "Smith, Jr."), (8, None, "  ")]
    report = {r.file_name: (r.data_lines, r.loaded_rows, r.rejected_rows) for r in load_report(parsed).collect()}
    assert report == {"seeds/raw_orders_001.csv": (6, 2, 4), "seeds/raw_customers_001.csv": (2, 2, 0)}


def test_files_read_as_numbered_lines(spark, tmp_path):
    # made-up seed files; tiny splits so that each file is read by several tasks
    (tmp_path / "raw_orders_000.csv").write_bytes(b"id,user_id,order_date,status\r\n1,2,2024-01-01,placed\r\n\r\n")
    body = "".join(f"{i},A{i},B\n" for i in range(300))
    (tmp_path / "raw_customers_000.csv").write_text("\ufeffid,first_name,last_name\n" + body, encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "0"}):
        lines = seed_lines_from_files(spark, str(tmp_path), str(tmp_path)).collect()
    got = {(r.file_name, r.line_number): r.line for r in lines}
    want = {("raw_orders_000.csv", 1): "id,user_id,order_date,status\r", ("raw_orders_000.csv", 2): "1,2,2024-01-01,placed\r", ("raw_orders_000.csv", 3): "\r"}
    # the text reader consumes a leading byte-order mark
    want[("raw_customers_000.csv", 1)] = "id,first_name,last_name"
    want.update({("raw_customers_000.csv", i + 2): f"{i},A{i},B" for i in range(300)})
    assert got == want


def test_numbering_moves_counts_rather_than_lines(spark, capsys):
    # made up for the test: one file, read in two parts
    part = F.spark_partition_id().cast("bigint")
    raw = spark.range(0, 2000, 1, 2).select(F.lit("a.csv").alias("path"), part.alias("block"), F.col("id").cast("string").alias("line"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered = number_lines(raw)
        numbered.explain()
        assert all(r.line_number == int(r.line) + 1 for r in numbered.collect())
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "SortMergeJoin" not in plan


def test_load_writes_tables(spark, sf001):
    checkpoint_root(spark)
    tables = load_seeds(spark, read_input(spark, sf001, "csv_lines"), Environment(tag="seedtest"))
    rep = {r.file_name: r for r in tables.report.df.collect()}
    assert sum(r.loaded_rows for r in rep.values()) == sum(t.df.count() for t in tables.raw.values())
    assert sum(r.rejected_rows for r in rep.values()) == tables.quarantine.df.count()
    assert tables.raw["raw_payments"].df.schema.simpleString() == "struct<id:bigint,order_id:bigint,payment_method:string,amount:bigint>"


def _text(rng):
    body = "".join(rng.choice('ab ,"Z') for _ in range(rng.randint(0, 6)))
    if '"' in body or "," in body or rng.random() < 0.2:
        return '"' + body.replace('"', '""') + '"'
    return body


def _random_line(rng, kind):
    """A valid seed line of ``kind``, corrupted one way in about a third of the cases."""
    num = lambda: rng.choice(["", " "]) + str(rng.randint(-10**12, 10**12)) + rng.choice(["", " "])
    day = lambda: f"{rng.randint(2020, 2026)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
    if kind == "raw_orders":
        fields = [num(), rng.choice([num(), ""]), day(), _text(rng)]
    else:
        fields = [num(), num(), _text(rng), rng.choice([num(), ""])]
    bad = rng.random()
    if bad < 0.05:
        fields[0] = ""
    elif bad < 0.1:
        fields[1] = rng.choice(["12.50", "N/A", "99999999999999999999", "1e3"])
    elif bad < 0.15 and kind == "raw_orders":
        fields[2] = rng.choice(["2023-02-29", "2024-13-01", "07/06/2024", "2024-1-5"])
    elif bad < 0.2:
        fields.append(_text(rng))
    elif bad < 0.25:
        fields.pop()
    elif bad < 0.3:
        fields[-1] = '"' + fields[-1]
    return ",".join(fields)


def test_random_lines_match_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = [("seeds/raw_orders_900.csv", 1, "id,user_id,order_date,status\r"), ("seeds/raw_payments_900.csv", 1, "id,order_id,payment_method,amount")]
    for n in range(2, 400):
        rows.append(("seeds/raw_orders_900.csv", n, _random_line(rng, "raw_orders") + rng.choice(["", "\r", "\r\r"])))
        rows.append(("seeds/raw_payments_900.csv", n, _random_line(rng, "raw_payments")))
    loaded, rejected, report = brute_force(rows)
    assert 0.5 * 800 < sum(sum(c.values()) for c in loaded.values()) < 0.9 * 800
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    parsed = parse_seed_lines(lines).cache()
    for kind in ("raw_orders", "raw_payments"):
        assert Counter(tuple(r) for r in typed_rows(parsed, kind).collect()) == loaded[kind], kind
    assert {(r.file_name, r.line_number) for r in rejected_lines(parsed).collect()} == rejected
    got = {r.file_name: (r.kind, r.data_lines, r.loaded_rows, r.rejected_rows) for r in load_report(parsed).collect()}
    assert got == report


def test_plain_file_name_carriage_returns_and_very_long_lines(spark):
    quoted = ",".join(['"x"'] * 100_000)
    lines = [
        ("seeds/raw_payments.csv", 1, "id,order_id,payment_method,amount"),
        ("seeds/raw_payments.csv", 2, '1,2,"a, ""b""",100'),
        ("seeds/raw_payments.csv", 3, "2,2,coupon,100\r\r"),
        ("seeds/raw_payments.csv", 4, quoted),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    rows = {r.line_number: r for r in parse_seed_lines(df).collect()}
    assert [rows[n].outcome for n in (1, 2, 3, 4)] == ["header", "loaded", "rejected", "rejected"]
    assert rows[2].fields == ["1", "2", 'a, "b"', "100"]


@pytest.mark.parametrize("status, code", [("placed", 0), ("lost", 1)])
def test_shop_build_from_files_by_command(spark, tmp_path, status, code):
    # made-up seed files; the second status is not an accepted one
    (tmp_path / "raw_customers.csv").write_text("id,first_name,last_name\n1,A,B\n")
    (tmp_path / "raw_orders.csv").write_text(f"id,user_id,order_date,status\n7,1,2024-01-01,{status}\n")
    (tmp_path / "raw_payments.csv").write_text("id,order_id,payment_method,amount\n9,7,coupon,250\n")
    catalog = f"shop_{status}"
    assert main(["ShopBuildTask", "--catalog", catalog, "--seeds", str(tmp_path)]) == code
    if code == 0:
        (row,) = spark.table(f"{catalog}__gold.orders").collect()
        assert (row.order_id, row.customer_id, row.coupon_amount) == (7, 1, 2.5)
