"""Benchmark decontamination: Wu-Manber search for word windows of test items in documents.

Every window of ten words of a benchmark item is a pattern. A table says for each block of two
words how far the search may move on: usually past nine positions at once, because the block
stands nowhere in a pattern. Where it may not move, the block ends some pattern; the patterns
with that suffix are compared word by word. The search runs over stretches of many texts at once,
so that each step of it is one numpy operation.

The documents are read in place without a shuffle. Patterns are sent to the tasks in blocks of
limited size; a larger benchmark takes several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root
from lakestrata.llm.batches import list_array, text_slices
from lakestrata.llm.word_arrays import Words, separator_table

#: Words are runs of ASCII letters, digits and any character beyond ASCII.
SEPARATORS = separator_table(
    bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122 or 65 <= c <= 90))
)
STRETCH = 256
BLOCK_BYTES = 16 << 20
_TABLE_BITS = 18


class Patterns:
    """Shift table and suffix buckets for the distinct windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[int]], hashes: np.ndarray):
        self.length = length
        self.block = min(2, length)
        self.words, self.items = list(windows), list(windows.values())
        ends = self._codes(hashes[:, length - self.block :])[:, 0]
        order = np.argsort(ends, kind="stable")
        self.suffixes, self.hashes = ends[order], hashes[order]
        self.words = [self.words[i] for i in order]
        self.items = [self.items[i] for i in order]
        most = length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, most, dtype=np.int64)
        codes = self._codes(hashes)
        for column in range(most):
            slots = self._slots(codes[:, column])
            self.shift[slots] = np.minimum(self.shift[slots], most - 1 - column)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        if self.block == 1:
            return hashes
        return hashes[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[..., 1:]

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, words: Words, owners: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(first word, pattern)`` for every occurrence."""
        count = len(words)
        if count < self.length:
            return
        codes = self._codes(words.hashes)
        at = np.arange(self.length - 1, count, STRETCH)
        limit = np.minimum(at + STRETCH, count)
        found = []
        while len(at):
            step = self.shift[self._slots(codes[at - self.block + 1])]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < limit
            at, limit = at[inside], limit[inside]
        starts = np.concatenate(found) - self.length + 1
        starts = starts[owners[starts] == owners[starts + self.length - 1]]
        suffix = codes[starts + self.length - self.block]
        low = np.searchsorted(self.suffixes, suffix, side="left")
        sizes = np.searchsorted(self.suffixes, suffix, side="right") - low
        starts = np.repeat(starts, sizes)
        inner = np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pattern = np.repeat(low, sizes) + inner
        for word in range(self.length):
            same = words.hashes[starts + word] == self.hashes[pattern, word]
            starts, pattern = starts[same], pattern[same]
        for start, which in zip(starts.tolist(), pattern.tolist()):
            if tuple(words.sequence(start, start + self.length)) == self.words[which]:
                yield start, which


def item_patterns(items: list[tuple[str, str | None]], window: int) -> tuple[list[str], list[Patterns]]:
    """The item ids and, for each window length, the patterns that refer to them by position.

    An item of fewer words than the window is one shorter pattern; one without words has none.
    """
    words = Words(pa.array([text for _, text in items], pa.string()), SEPARATORS, lower=True)
    windows: dict[int, dict[tuple[bytes, ...], set[int]]] = {}
    hashes: dict[int, list[np.ndarray]] = {}
    for item, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        length = min(window, end - start)
        for at in range(start, end - length + 1) if length else ():
            key = tuple(words.sequence(at, at + length))
            known = windows.setdefault(int(length), {})
            if key not in known:
                hashes.setdefault(int(length), []).append(words.hashes[at : at + length])
            known.setdefault(key, set()).add(item)
    tables = [Patterns(n, found, np.stack(hashes[n])) for n, found in sorted(windows.items())]
    return [item_id for item_id, _ in items], tables


def find_test_items(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row ``(id, n_words, hits, items)`` per document.

    ``hits`` are the positions of words inside an occurrence of some window, ``items`` the ids
    (as strings, sorted, each once) of the test items with an occurrence. Null texts have no
    words. Items with a null id are searched too and appear under the empty string. An empty
    benchmark leaves every document clean.
    """
    checkpoint_root(documents.sparkSession)
    tests = benchmark.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
        F.col(item_text_column).alias("text"),
    )
    size = tests.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    for block in range(blocks):
        here = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = rows.sparkSession.sparkContext.broadcast([tuple(row) for row in here.collect()])
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            names, tables = item_patterns(shared.value, window)
            for part in text_slices(batches, 1):
                yield _search(part, names, tables, last)

        rows = rows.mapInArrow(
            search, f"id {kind}, text string, n_words long, hits array<int>, items array<string>"
        )
        if not last:
            rows = rows.checkpoint()
    return rows.select("id", "n_words", "hits", "items")


def _search(part: pa.RecordBatch, names: list[str], tables: list[Patterns], last: bool) -> pa.RecordBatch:
    words = Words(part.column(1), SEPARATORS, lower=True)
    owners = words.owners()
    hit = np.zeros(len(words), dtype=bool)
    items = [set(known) for known in part.column(4).to_pylist()]
    for text, known in enumerate(part.column(3).to_pylist()):
        if known:
            hit[words.bounds[text] + np.array(known)] = True
    for table in tables:
        for start, which in table.find(words, owners):
            hit[start : start + table.length] = True
            items[owners[start]].update(names[item] for item in table.items[which])
    where = np.flatnonzero(hit)
    hits = list_array(
        (where - words.bounds[owners[where]]).astype(np.int32),
        np.bincount(owners[where], minlength=part.num_rows), pa.int32(),
    )
    texts = pa.nulls(part.num_rows, pa.string()) if last else part.column(1)
    counts = pa.array(np.diff(words.bounds), pa.int64())
    # code points and UTF-8 bytes sort alike
    found = pa.array([sorted(known) for known in items], pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(
        [part.column(0), texts, counts, hits, found], ["id", "text", "n_words", "hits", "items"]
    )


def without_test_items(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """The documents that hold no window of a test item, with their columns unchanged."""

    def key(rows: DataFrame):
        return F.struct(rows[id_column].alias("id"), F.xxhash64(rows[text_column]).alias("text"))

    keyed = documents.select(key(documents).alias("key"), F.col(text_column).alias("text"))
    found = find_test_items(keyed, benchmark, "key", "text", window=window)
    dirty = found.where(F.size("hits") > 0).select(
        F.col("id.id").alias("dirty_id"), F.col("id.text").alias("dirty_text")
    )
    same = documents[id_column].eqNullSafe(dirty["dirty_id"]) & (
        F.xxhash64(documents[text_column]) == dirty["dirty_text"]
    )
    return documents.join(dirty, same, "left_anti")
