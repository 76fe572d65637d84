"""Load the shop's CSV seed files into typed raw tables, with a quarantine for bad lines.

Input is one row per physical line: ``(file_name, line_number, line)``. That is what a
line-numbered text read of the files gives (``seed_lines_from_files``), and it keeps the
work distributed: parsing is a narrow per-row map of built-in expressions, and only the
per-file header field counts are joined back.

A file's kind comes from its name (``raw_customers``, ``raw_orders`` or ``raw_payments``, then
nothing, a dot or an underscore and anything); line 1 is its header. One trailing carriage return and a leading
byte-order mark are removed; empty or white-space-only lines are skipped. A line is
rejected for an unclosed quote, a field count other than the header's, an empty id, or
a typed field that fails after trimming spaces (64-bit integers, ``yyyy-MM-dd`` dates).
Other empty fields load as NULL; text fields load untrimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.csv import (
    empty_to_null,
    is_blank,
    parse_date,
    parse_long,
    quote_count,
    split_fields,
    strip_line_end,
    unquote,
)

# Columns of each seed file kind, in file order, with their types.
SEED_KINDS: Mapping[str, tuple[tuple[str, str], ...]] = {
    "raw_customers": (("id", "bigint"), ("first_name", "string"), ("last_name", "string")),
    "raw_orders": (("id", "bigint"), ("user_id", "bigint"), ("order_date", "date"), ("status", "string")),
    "raw_payments": (("id", "bigint"), ("order_id", "bigint"), ("payment_method", "string"), ("amount", "bigint")),
}

KIND_PATTERN = r"(?:^|/)(raw_customers|raw_orders|raw_payments)(?:[_.][^/]*)?$"

# Largest number of files, or of parts read by one task each, whose counts are broadcast to the
# tasks that parse the lines.
MAX_BROADCAST_FILES = 100_000

REPORT_COLUMNS = ("file_name", "kind", "data_lines", "loaded_rows", "rejected_rows")


def _typed(field: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return parse_long(field)
    if type_name == "date":
        return parse_date(field)
    return empty_to_null(field)


def _kind_reason(fields: Column, columns: tuple[tuple[str, str], ...]) -> Column:
    """First failing typed field of a line of one kind, as a reason; NULL when all parse."""
    reason = F.lit(None).cast("string")
    for i, (name, type_name) in reversed(list(enumerate(columns))):
        if type_name == "string":
            continue
        field = F.get(fields, i)
        bad = (F.trim(field) != "") & _typed(field, type_name).isNull()
        what = "bad integer" if type_name == "bigint" else "bad date"
        reason = F.when(bad, F.lit(f"{what} in {name}")).otherwise(reason)
    first = columns[0][0]
    return F.when(F.trim(F.get(fields, 0)) == "", F.lit(f"empty {first}")).otherwise(reason)


def _header_counts(spark: SparkSession, lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") == 1).select(
        "file_name", F.size(split_fields(strip_line_end(F.col("line")))).alias("header_fields")
    )


def _broadcast_few(counts: DataFrame) -> DataFrame:
    """Have counts per file or part sent to every task, unless there are too many of them."""
    if counts.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES:
        return F.broadcast(counts)
    return counts


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Classify and split every line.

    Returns ``file_name, line_number, line, kind, outcome, reason, fields`` where outcome
    is ``header``, ``skipped``, ``loaded`` or ``rejected`` and ``fields`` holds the
    unquoted text fields of loaded lines.
    """
    spark = lines.sparkSession
    headers = _broadcast_few(_header_counts(spark, lines))
    text = strip_line_end(F.col("line"))
    base = lines.select(
        "file_name",
        "line_number",
        "line",
        F.nullif(F.regexp_extract("file_name", KIND_PATTERN, 1), F.lit("")).alias("kind"),
        text.alias("text"),
    ).join(headers, "file_name", "left")
    raw_fields = split_fields(F.col("text"))
    fields = F.transform(raw_fields, unquote)
    kind_reason = F.lit(None).cast("string")
    for kind, columns in SEED_KINDS.items():
        kind_reason = F.when(F.col("kind") == kind, _kind_reason(F.col("fields"), columns)).otherwise(kind_reason)
    with_fields = base.withColumn("fields", fields).withColumn("n_fields", F.size(raw_fields))
    reason = (
        F.when(F.col("kind").isNull(), F.lit("unknown file kind"))
        .when(quote_count(F.col("text")) % 2 == 1, F.lit("unclosed quote"))
        .when(F.col("header_fields").isNull(), F.lit("file has no header line"))
        .when(
            F.col("n_fields") != F.col("header_fields"),
            F.concat(
                F.lit("wrong field count: "),
                F.col("n_fields").cast("string"),
                F.lit(" instead of "),
                F.col("header_fields").cast("string"),
            ),
        )
        .otherwise(kind_reason)
    )
    outcome = (
        F.when(F.col("line_number") == 1, F.lit("header"))
        .when(is_blank(F.col("text")), F.lit("skipped"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return (
        with_fields.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumn("reason", F.when(F.col("outcome") == "rejected", F.col("reason")))
        .select("file_name", "line_number", "line", "kind", "outcome", "reason", "fields")
    )


def typed_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """The loaded lines of one kind as a typed raw table (repeated lines repeat)."""
    columns = SEED_KINDS[kind]
    return parsed.where((F.col("kind") == kind) & (F.col("outcome") == "loaded")).select(
        *[_typed(F.get(F.col("fields"), i), t).cast(t).alias(name) for i, (name, t) in enumerate(columns)]
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: rejected lines exactly as stored, with the reason."""
    return parsed.where(F.col("outcome") == "rejected").select("file_name", "line_number", "line", "reason")


def load_report(parsed: DataFrame) -> DataFrame:
    """One row per file: data lines (after line 1, not skipped), loaded and rejected rows."""
    return parsed.groupBy("file_name").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.count_if(F.col("outcome").isin("loaded", "rejected")).alias("data_lines"),
        F.count_if(F.col("outcome") == "loaded").alias("loaded_rows"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected_rows"),
    )


def seed_lines_from_files(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Read CSV files as ``(file_name, line_number, line)``, split-parallel.

    Files are read as text with ``\n`` as the only line separator (a carriage return stays
    in its line), in byte-range splits like any large file; the reader consumes a UTF-8
    byte-order mark at the start of a file. ``file_name`` is the path relative to
    ``base`` when given.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(raw, base)


def number_lines(raw: DataFrame, base: str | None = None) -> DataFrame:
    """Number the lines of ``(path, block, line)`` rows read split by split.

    Within a split, lines come in file order; a row's position there is its
    ``monotonically_increasing_id`` minus the split's smallest one (ids are consecutive
    within a task, and a split is read by one task). Each split then starts after the
    lines of all earlier splits of its file: a running sum over the per-split counts, a
    table of one row per split. That table is sent to the lines, which stay where they were
    read: left to choose, Spark may collect and broadcast the lines, which take little room when
    cached. No file is ever held whole by one task.
    """
    rows = raw.withColumn("_rid", F.monotonically_increasing_id())
    by_block = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("path", "block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(by_block), F.lit(0)))
    )
    name = F.col("path")
    if base:
        # drop everything up to and including the base folder (paths may carry a scheme)
        prefix = base.rstrip("/").lstrip("/") + "/"
        name = F.regexp_replace(name, r"^.*?\Q" + prefix + r"\E", "")
    return rows.join(_broadcast_few(blocks), ["path", "block"]).select(
        name.alias("file_name"),
        (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias("line_number"),
        "line",
    )
