"""Byte-level BPE: token ids of whole texts, and texts back from ids.

The vocabulary is a rank file (base64 token, space, rank; one per line). A text is cut by the
split pattern; a piece that is a token keeps its rank as id, and any other piece starts as
single bytes whose leftmost pair of minimum rank is merged until no pair is a token. Tasks run
that as one recursive DuckDB query over all new pieces of a slice: token-position rows join the
merge table, and each word contracts one pair per step until none joins. Ids are decoded by an
ordered aggregation over the same vocabulary.

Each task holds one slice of texts and bounded caches of pieces it has met, so memory does not
grow with the corpus, and no rows are shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import free_memory, list_array, text_slices
from lakestrata.llm.distinct_words import DistinctWords

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Pieces of more bytes than this are merged from a heap: the recursive query keeps every step
#: of a word, which grows with the square of its length.
LONG_PIECE = 256
CACHED_PIECES = 300_000
QUERY_PIECES = 10_000
QUERY_TOKENS = 200_000

MERGE_SQL = """
WITH RECURSIVE state(word, step, ids) AS (
    SELECT word, 0, ids FROM symbols
    UNION ALL
    SELECT s.word, s.step + 1,
           list_concat(ids[:pick % 65536 - 1], [(pick // 65536)::INTEGER], ids[pick % 65536 + 2:])
    FROM state s JOIN (
        SELECT word, min(merged * 65536 + pos) AS pick
        FROM (
            SELECT word, unnest(ids) AS id, unnest(ids[2:]) AS next_id,
                   unnest(range(1, len(ids) + 1)) AS pos
            FROM state
        ) pairs JOIN merges ON merges.pair = id::BIGINT * 4294967296 + next_id
        GROUP BY word
    ) USING (word)
)
SELECT arg_max(ids, step) AS ids FROM state GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT string_agg(piece, '' ORDER BY pos) FROM tokens JOIN vocabulary USING (id)
"""


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file's content."""
    pairs = (line.split() for line in raw.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _Query:
    """A small in-memory database with one vocabulary's tables."""

    def __init__(self):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")


class Encoder(_Query):
    """Token ids of texts, with caches of the words and pieces met so far."""

    def __init__(self, raw: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = read_ranks(raw)
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        merges = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        table = np.array(merges, dtype=np.int64).reshape(-1, 2)
        self._store("merges", pa.table({"pair": table[:, 0], "merged": table[:, 1]}))
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.first_words: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop what was learned from texts, which may be most of a worker's memory."""
        for known in (self.pieces, self.words, self.first_words):
            known.clear()
        free_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        found = DistinctWords(texts)
        self._learn_words(self.first_words, set(found.openings), "")
        self._learn_words(self.words, set(found.words), " ")
        each = [*map(self.words.__getitem__, found.words), *map(self.first_words.__getitem__, found.openings)]
        known = np.frombuffer(b"".join(each), np.int32)
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        starts = np.cumsum(sizes) - sizes
        size = sizes[found.codes]
        ends = np.cumsum(size)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[found.codes] - ends + size, size)
        return known[places], np.add.reduceat(size, found.bounds) if len(texts) else size

    def _learn_words(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        new = words - known.keys()
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = words
        # the default pattern takes letters with the space before them as one piece
        plain = self.pattern.pattern == SPLIT_PATTERN
        split = {
            word: [before + word] if plain and word.isalpha() else self.pattern.findall(before + word)
            for word in new
        }
        self._learn_pieces({piece for pieces in split.values() for piece in pieces})
        get = self.pieces.__getitem__
        known.update((word, b"".join(map(get, pieces))) for word, pieces in split.items())

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = pieces - self.pieces.keys()
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces.clear()
            new = pieces
        pending = []
        for piece in new:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                self.pieces[piece] = np.int32(rank).tobytes()
            elif len(raw) > LONG_PIECE:
                self.pieces[piece] = np.array(self._merge_long(raw), dtype=np.int32).tobytes()
            else:
                pending.append((piece, raw))
        for start in range(0, len(pending), QUERY_PIECES):
            part = pending[start : start + QUERY_PIECES]
            merged = self._merge([raw for _, raw in part])
            self.pieces.update((piece, ids) for (piece, _), ids in zip(part, merged))

    def _merge(self, words: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        symbols = {"word": np.arange(len(words)), "ids": list_array(ids, sizes, pa.int32())}
        self.db.register("symbols", pa.table(symbols))
        lists = self.db.sql(MERGE_SQL).to_arrow_table()["ids"].combine_chunks()
        self.db.unregister("symbols")
        raw = np.asarray(lists.flatten(), dtype=np.int32).tobytes()
        ends = 4 * np.cumsum(np.asarray(pc.list_value_length(lists), dtype=np.int64))
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, from a heap of candidate pairs."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

        def candidate(left: int):
            right = after[left]
            if left >= 0 and right < len(parts):
                pair = parts[left] + parts[right]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, pair))

        heap: list[tuple[int, int, bytes]] = []
        for left in range(len(parts) - 1):
            candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            candidate(left)
            if before[left] >= 0:
                candidate(before[left])
        return [self.ranks[part] for part in parts if part is not None]


class Decoder(_Query):
    """Bytes of token ids."""

    def __init__(self, raw: bytes):
        super().__init__()
        ranks = read_ranks(raw)
        # one character per byte, so that the query can aggregate bytes as text
        pieces = [token.decode("latin-1") for token in ranks]
        self._store("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": pieces}))
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of texts whose ids lie end to end; an id outside the vocabulary is an error."""
        if not len(ids):
            return [b""] * len(counts)
        if ids.min() < 0 or ids.max() >= len(self.sizes) or not self.sizes[ids].all():
            raise ValueError("token id outside the vocabulary")
        parts = []
        for start in range(0, len(ids), QUERY_TOKENS):
            part = ids[start : start + QUERY_TOKENS]
            self.db.register("tokens", pa.table({"pos": np.arange(len(part)), "id": part}))
            parts.append(self.db.sql(DECODE_SQL).fetchall()[0][0].encode("latin-1"))
            self.db.unregister("tokens")
        joined = b"".join(parts)
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.cumsum(counts)].tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _encoder(raw: bytes, pattern: str) -> Encoder:
    """The encoder of a rank file's content, kept by a Python worker from task to task."""
    return Encoder(raw, pattern)


@lru_cache(maxsize=1)
def _decoder(raw: bytes) -> Decoder:
    return Decoder(raw)


def encode_texts(
    texts: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text",
    pattern: str = SPLIT_PATTERN, decoded: bool = False,
) -> DataFrame:
    """One row ``(id, token_ids)`` per input row; a null text counts as empty.

    ``vocabulary`` is the rank file's content, read once by the caller. Rows with repeated or
    null ids are encoded like any other; other input columns are not read. With ``decoded`` the
    bytes that the ids stand for follow as a third column, so that callers can check them or go
    on with them without sending the ids through another Python process.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        decoder = _decoder(shared.value) if decoded else None
        for part in text_slices(batches, 1):
            ids, counts = encoder.encode(part.column(1))
            columns = {"id": part.column(0), "token_ids": list_array(ids, counts, pa.int32())}
            if decoder:
                columns["decoded"] = pa.array(decoder.decode(ids, counts), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()

    rows = texts.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>" + ", decoded binary" * decoded)


def decode_texts(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded`` (binary) to rows ``(id, token_ids)``; null ids decode to no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(1)
                counts = np.diff(np.asarray(lists.offsets))
                decoded = pa.array(decoder.decode(np.asarray(lists.flatten()), counts), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["id", "token_ids", "decoded"])

    kind = tokens.schema["id"].dataType.simpleString()
    rows = tokens.select("id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    return rows.mapInArrow(decode, f"id {kind}, token_ids array<int>, decoded binary")
