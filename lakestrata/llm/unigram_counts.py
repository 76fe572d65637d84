"""Token counts under a unigram model, with forward scores shared along a trie.

A text's token count is that of its most probable segmentation. The distinct pre-tokens of a
slice of texts are visited in sorted order, which walks their trie depth first: the forward
scores of a shared prefix stay on a stack and are computed once, and the count at the end of a
pre-token is stored. Texts then only add up stored counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import text_slices
from lakestrata.llm.byte_bpe import CACHED_PIECES, SPLIT_PATTERN, read_ranks
from lakestrata.llm.distinct_words import DistinctWords


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law: the token of rank r has a share in proportion to 1 / (r + 1)."""
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -log(rank + 1) - total for token, rank in ranks.items()}


class UnigramCounter:
    """Counts tokens; every single byte must have a score."""

    def __init__(self, scores: dict[bytes, float], pattern: str = SPLIT_PATTERN):
        self.scores = scores
        self.sizes = sorted({len(token) for token in scores})
        self.pattern = regex.compile(pattern)
        self.pieces: dict[str, int] = {}
        self.words: dict[str, int] = {}
        self.first_words: dict[str, int] = {}

    def piece_counts(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Each distinct piece with its token count; of equal scores the fewest tokens win."""
        sizes, score_of = self.sizes, self.scores.get
        best, last = [(0.0, 0)], b""
        for piece in sorted(set(pieces)):
            del best[len(commonprefix([last, piece])) + 1 :]
            for end in range(len(best), len(piece) + 1):
                top, fewest = float("-inf"), 0
                for size in sizes:
                    if size > end:
                        break
                    score = score_of(piece[end - size : end])
                    if score is not None:
                        before, tokens = best[end - size]
                        score += before
                        if score > top or score == top and tokens + 1 < fewest:
                            top, fewest = score, tokens + 1
                best.append((top, fewest))
            last = piece
            yield piece, best[len(piece)][1]

    def count(self, texts: pa.Array) -> np.ndarray:
        found = DistinctWords(texts)
        self._learn(self.first_words, set(found.openings), "")
        self._learn(self.words, set(found.words), " ")
        each = [*map(self.words.__getitem__, found.words), *map(self.first_words.__getitem__, found.openings)]
        counts = np.array(each, dtype=np.int64)[found.codes]
        return np.add.reduceat(counts, found.bounds) if len(texts) else counts

    def _learn(self, known: dict[str, int], words: set[str], before: str) -> None:
        new = words - known.keys()
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = words
        split = {word: self.pattern.findall(before + word) for word in new}
        pieces = {piece for found in split.values() for piece in found}
        if len(self.pieces) + len(pieces) > CACHED_PIECES:
            self.pieces.clear()
        fresh = {piece.encode(): piece for piece in pieces - self.pieces.keys()}
        self.pieces.update((fresh[piece], tokens) for piece, tokens in self.piece_counts(fresh))
        known.update((word, sum(map(self.pieces.__getitem__, found))) for word, found in split.items())


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes, pattern: str) -> UnigramCounter:
    return UnigramCounter(rank_scores(read_ranks(vocabulary)), pattern)


def count_tokens(
    documents: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """One row ``(id, n_tokens)`` per document; null and empty texts have no tokens.

    ``vocabulary`` is a rank file's content. Rows with repeated or null ids are counted alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, pattern)
        for part in text_slices(batches, 1):
            counts = pa.array(counter.count(part.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), counts], ["id", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
