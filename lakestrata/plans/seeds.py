"""Seed load: CSV lines -> typed raw tables, quarantine and per-file report.

The lines are parsed once and checkpointed; the three raw tables, the quarantine and the
report are all written from that one materialised parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakestrata.config import checkpoint_root
from lakestrata.names import Environment
from lakestrata.plans.erasure import without_erased_names
from lakestrata.plans.layers import SEED_SCHEMA
from lakestrata.sinks.tables import Table
from lakestrata.sources.csv_seeds import SEED_KINDS, load_report, parse_seed_lines, rejected_lines, typed_rows

QUARANTINE = "rejected_lines"
REPORT = "load_report"


@dataclass(frozen=True)
class SeedTables:
    raw: dict[str, Table]
    quarantine: Table
    report: Table


def seed_tables(spark: SparkSession, env: Environment) -> SeedTables:
    return SeedTables(
        raw={k: Table(spark, env.table(SEED_SCHEMA, k)) for k in SEED_KINDS},
        quarantine=Table(spark, env.table(SEED_SCHEMA, QUARANTINE)),
        report=Table(spark, env.table(SEED_SCHEMA, REPORT)),
    )


def load_seeds(spark: SparkSession, lines: DataFrame, env: Environment) -> SeedTables:
    """Replace the raw seed tables, the quarantine and the report from the given lines."""
    checkpoint_root(spark)
    parsed = parse_seed_lines(lines).checkpoint()
    tables = seed_tables(spark, env)
    for kind, table in tables.raw.items():
        rows = typed_rows(parsed, kind)
        if kind == "raw_customers":
            rows = without_erased_names(rows, table)
        table.create_if_not_exists(rows.schema)
        table.overwrite(rows)
    bad = rejected_lines(parsed)
    tables.quarantine.create_if_not_exists(bad.schema)
    tables.quarantine.overwrite(bad)
    report = load_report(parsed)
    tables.report.create_if_not_exists(report.schema)
    tables.report.overwrite(report)
    return tables
