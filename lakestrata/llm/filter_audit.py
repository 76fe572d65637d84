"""Filter interaction audit: what each text filter removes, whatever the order of the filters.

Every document gets the set of filters that it fails, as bits. Four filters look at one text; the
fifth fails a document whose exact text has a smaller id somewhere, which a left-semi join on
text hash, text and smaller id finds. Documents are then counted by combination of bits, and as
there are few combinations, all orders of the filters are worked out from these counts.

The join sees one row per distinct text on its right side, and very common texts are dealt over
several tasks on its left side, so large groups of copies make neither many pairs nor a hot task.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.expressions import bound, word_array
from lakestrata.llm.hot_keys import all_salts, hot_keys, salt

#: Too few words, few distinct words, many capitals, markup signs, a copy of an earlier document.
FILTERS = "ABCDE"
COPY_BIT = 16


def text_failures(text: Column) -> Column:
    """Bits 1, 2, 4 and 8 for the filters A to D that a text fails; ``text`` must not be null."""
    length = F.length(text).cast("long")
    capitals = length - F.length(F.regexp_replace(text, "[A-Z]", ""))

    def bits(words: Column) -> Column:
        count = F.size(words).cast("long")
        fails = (
            count < 100,
            100 * F.size(F.array_distinct(words)).cast("long") < 80 * count,
            100 * capitals > 10 * length,
            text.rlike("[#$%&*|]"),
        )
        return reduce(Column.bitwiseOR, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)])

    return bound(word_array(text), bits)


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows ``(id, text, ...)`` whose exact text also stands under a smaller id.

    A null id is neither smaller nor greater than any other.
    """
    key = F.xxhash64("text")
    hot = hot_keys(texts, key)
    rows = texts.withColumn("hash", key)
    first = (
        rows.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .select("hash", "text", "first_id", F.explode(all_salts(F.col("hash"), hot)).alias("salt"))
    )
    later = rows.withColumn("salt", salt(F.col("hash"), hot, F.col("id"))).alias("later")
    same = [F.col(f"later.{name}") == F.col(f"first.{name}") for name in ("hash", "text", "salt")]
    smaller = F.col("first.first_id") < F.col("later.id")
    return later.join(first.alias("first"), reduce(Column.__and__, same, smaller), "left_semi").select(*texts.columns)


def failure_counts(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """Documents by part, failed filters and labels: ``(part, bits, good, toxic, n)``.

    A null text counts as empty and a null part as the empty string. Every input row counts,
    repeated ones too; rows with equal ids are not copies of each other. A document is good or
    toxic if any of its labels says so.
    """
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )

    def failing(rows: DataFrame, bits: Column, n: int) -> DataFrame:
        return rows.select("id", "part", F.xxhash64("text").alias("hash"), bits.alias("bits"), F.lit(n).alias("n"))

    each = failing(texts, text_failures(F.col("text")), 1).unionByName(
        failing(later_copies(texts), F.lit(COPY_BIT), 0)
    )
    combined = each.groupBy("id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    labelled = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    return (
        combined.join(labelled, "id", "left")
        .groupBy("part", "bits", *flags)
        .agg(F.sum("n").alias("n"))
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from rows of ``failure_counts``.

    Documents at each step: ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed. ``shapley`` is what the step's filter removes, added up over all orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    )
    place = [(F.instr("filter_order", name), 1 << i) for i, name in enumerate(FILTERS)]
    own, before = (
        reduce(Column.__add__, [F.when(met(at), bit).otherwise(0) for at, bit in place])
        for met in (lambda at: at == F.col("step"), lambda at: at < F.col("step"))
    )
    fails = F.col("bits").bitwiseAND(own) != 0
    gone = F.col("bits").bitwiseAND(before) != 0
    # of the orders of all filters, one in so many as a document fails has this filter come first
    shares = F.col("n") * (factorial(len(FILTERS)) / F.bit_count("bits")).cast("long")

    def total(condition: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("bits") == own).alias("unique_fails"),
        total(~gone & fails & F.col("good")).alias("good_lost"),
        total(~gone & fails & F.col("toxic")).alias("toxic_lost"),
        total(fails, shares).alias("shapley"),
    )
