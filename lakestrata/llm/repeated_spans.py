"""Repeated passages: find word sequences that occur earlier in the corpus and cut them out.

A window is a fixed number of consecutive words. Its smallest k-mer (by hash) is its anchor, and
consecutive windows with the same anchor form an edge of a de Bruijn graph over the corpus, so
equal windows always lie in edges with the same anchor. Edges meet by anchor in one shuffle; only
where an anchor occurs twice are their windows compared, and each window learns where its words
occur first. The edges of a very common anchor are dealt over several tasks, and what comes first
in its task is compared once more. Runs of windows that repeat one place without a branch are compacted into a path
with its source coordinates. Paths are joined with the documents at both ends, and words are cut
only where the passage equals the one at its source.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root, run_id
from lakestrata.llm.batches import list_array, text_slices
from lakestrata.llm.word_arrays import Words, separator_table
from lakestrata.llm.hot_keys import hot_keys, salt
from lakestrata.sinks.storage import delete_tree
from lakestrata.sinks.tables import session_settings

SEPARATORS = separator_table(b" \t\n\x0b\x0c\r")
ANCHOR_WORDS = 6
#: One document in so many is read to find common anchors.
ANCHOR_SAMPLE = 32


def _edges(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Edges ``(anchor, id, start, windows)`` of a slice; ``windows`` holds a hash per window."""
    words = Words(part.column(1), SEPARATORS)
    owners, count = words.owners(), len(words)
    anchor_words = min(ANCHOR_WORDS, window)
    starts = np.arange(max(0, count - window + 1))
    starts = starts[owners[starts] == owners[starts + window - 1]] if len(starts) else starts
    places = np.arange(max(0, count - anchor_words + 1))
    kmers = words.spans(places, places + anchor_words)
    anchor, where = kmers[starts], starts
    for step in range(1, window - anchor_words + 1):
        other = kmers[starts + step]
        smaller = other < anchor
        anchor = np.where(smaller, other, anchor)
        where = np.where(smaller, starts + step, where)
    # a new edge starts where the anchor moves, the text changes or windows are not adjacent
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (where[1:] != where[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    hashes = words.spans(starts, starts + window).view(np.int64)
    owner = owners[starts[first]] if len(first) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor[first].view(np.int64)),
            part.column(0).take(pa.array(owner)),
            pa.array((starts[first] - words.bounds[owner]).astype(np.int32)),
            list_array(hashes, sizes, pa.int64()),
        ],
        ["anchor", "id", "start", "windows"],
    )


def repeated_paths(documents: DataFrame, window: int = 20) -> DataFrame:
    """Paths ``(id, start, end, source_id, source_start)`` of words that occur earlier.

    ``documents`` has rows ``(id, text)``. Earlier means in a document with a smaller id, or
    further up in the same one. The paths are stored in the session's checkpoint folder.
    """
    spark = documents.sparkSession
    kind = documents.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            yield _edges(part, window)

    def edges(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(find, f"anchor long, id {kind}, start int, windows array<long>")

    # Which anchors are common only decides how edges are dealt out, so some documents tell enough.
    some = documents.where(F.pmod(F.xxhash64("id"), F.lit(ANCHOR_SAMPLE)) == 0)
    common = hot_keys(edges(some), F.col("anchor"))
    dealt = edges(documents).withColumns(
        {"salt": salt(F.col("anchor"), common, F.col("id")), "common": F.col("anchor").isin(common)}
    )
    met = dealt.withColumn("met", F.count("*").over(Window.partitionBy("anchor", "salt"))).where("met > 1 or common")
    windows = met.select("anchor", "salt", "common", "id", "start", F.posexplode("windows").alias("step", "hash"))
    windows = windows.withColumn("at", F.col("start") + F.col("step"))
    same = Window.partitionBy("anchor", "salt", "hash")
    first = (F.col("source.id") == F.col("id")) & (F.col("source.at") == F.col("at"))
    # Windows of one edge that repeat one place, with the words between them, equal its words.
    # The first ones of a task stay apart, under their hash, until they have met the others.
    found = (
        windows.withColumn("source", F.min(F.struct("id", "at")).over(same))
        .where(F.col("common") | ~first)
        .groupBy(
            "id", F.col("start").alias("edge"), F.col("source.id").alias("source_id"),
            (F.col("source.at") - F.col("at")).alias("shift"), F.when(first, F.col("hash")).alias("open"),
        )
        .agg(F.min("at").alias("start"), (F.max("at") + window).alias("end"))
        .drop("edge")
    )
    folder = f"{checkpoint_root(spark)}/repeats-{run_id()}"
    # The edges take several times the room of the repeats; their files go once those are stored.
    with session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        found.write.parquet(folder)
    stored = spark.read.parquet(folder)
    earlier = F.min(F.struct("id", "start")).over(Window.partitionBy("open"))
    late = (
        stored.where("open is not null").withColumn("source", earlier)
        .where((F.col("source.id") != F.col("id")) | (F.col("source.start") != F.col("start")))
        .withColumns({"source_id": F.col("source.id"), "shift": F.col("source.start") - F.col("start")})
        .drop("source")
    )
    runs = stored.where("open is null").unionByName(late)
    line = Window.partitionBy("id", "source_id", "shift").orderBy("start", "end")
    before = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before, 0).otherwise(1)
    paths = (
        runs.withColumn("opens", opens)
        .withColumn("path", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "source_id", "shift", "path")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("id", "start", "end", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))
        .checkpoint()
    )
    delete_tree(spark, folder)
    return paths


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _source_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest for each passage asked of a document, from rows ``(id, text, asked)``."""
    for part in text_slices(batches, 1):
        rows, starts, ends, digests = [], [], [], []
        for row, (text, asked) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
            words = (text or "").encode().split()
            for span in asked:
                rows.append(row)
                starts.append(span["start"])
                ends.append(span["end"])
                digests.append(_digest(words[span["start"] : span["end"]]))
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()),
             pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
            ["id", "start", "end", "digest"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of confirmed repeats, from rows ``(id, text, repeats)``."""
    for part in text_slices(batches, 1):
        counts, removed, kept = [], [], []
        for text, repeats in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            words = (text or "").encode().split()
            spans = sorted(
                (span["start"], span["end"])
                for span in repeats or ()
                if _digest(words[span["start"] : span["end"]]) == span["digest"]
            )
            left, at = [], 0
            for start, end in spans:
                left += words[at:start]
                at = max(at, end)
            left += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["id", "n_words", "n_removed", "kept"],
        )


def cut_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20
) -> DataFrame:
    """One row ``(id, n_words, n_removed, kept)`` per document; ``kept`` is the remaining text.

    Words are separated by ASCII white space and ``kept`` joins them with single spaces. Every
    word goes that lies in a window whose words also start earlier in the corpus. Null texts
    have no words. Rows that share an id count as one document, so neither is cut for equalling
    the other, and rows without an id are returned whole.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = rows.where(F.col("id").isNotNull())
    kind = rows.schema["id"].dataType.simpleString()
    paths = repeated_paths(named, window).withColumn(
        "source_end", F.col("source_start") + F.col("end") - F.col("start")
    )

    sources = paths.select(
        F.col("source_id").alias("id"), F.col("source_start").alias("start"), F.col("source_end").alias("end")
    ).distinct()
    asked = sources.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("asked"))
    digests = named.join(asked, "id").select("id", "text", "asked").mapInArrow(
        _source_digests, f"id {kind}, start int, end int, digest binary"
    ).toDF("source_id", "source_start", "source_end", "digest")
    repeats = (
        paths.join(digests, ["source_id", "source_start", "source_end"])
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end", "digest")).alias("repeats"))
    )
    unnamed = rows.where(F.col("id").isNull()).withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    return (
        named.join(repeats, "id", "left").select("id", "text", "repeats")
        .unionByName(unnamed)
        .mapInArrow(_cut, f"id {kind}, n_words long, n_removed long, kept string")
    )
