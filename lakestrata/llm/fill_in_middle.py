"""Fill-in-the-middle training texts: cut each text in three and put the middle part last.

Cuts are drawn as code points but texts are stored as bytes. To find a cut, a text is divided
where a rolling hash of its last bytes says so, which gives equal passages equal chunks. How many
code points start in a chunk is counted once per distinct chunk and kept under the chunk's own
bytes, so that nothing but the same content is taken for it. Adding up the counts leads to the
chunk that holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import text_slices
from lakestrata.llm.word_arrays import mixed

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that decide whether a chunk ends; one place in ``CHUNK_BYTES`` does.
HASHED_BYTES = 32
CHUNK_BYTES = 1 << 10
LONGEST_CHUNK = 1 << 14
CACHED_BYTES = 16 << 20

_BYTE_VALUES = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the chunks of texts start that lie end to end in ``data``; no chunk spans two texts."""
    rolling = _BYTE_VALUES[data]
    width = 1
    while width < HASHED_BYTES:
        # each hash of `width` bytes takes in the one before it
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    ends = np.flatnonzero(rolling >> np.uint32(22) == 0) + 1
    text_starts = text_starts[text_starts < len(data)]
    # near the start of a text the hash still holds bytes of the text before
    inside = ends - text_starts[np.searchsorted(text_starts, ends, side="right") - 1]
    starts = np.unique(np.concatenate([text_starts, ends[(inside >= HASHED_BYTES) & (ends < len(data))]]))
    sizes = np.diff(np.append(starts, len(data)))
    parts = -(-sizes // LONGEST_CHUNK)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + step * LONGEST_CHUNK


class CodePoints:
    """Positions of code points in texts, with the counts of the chunks met so far."""

    def __init__(self):
        self.counts: dict[bytes, int] = {}
        self.held = 0

    def count(self, chunk: bytes) -> int:
        """How many code points start in the chunk."""
        known = self.counts.get(chunk)
        if known is None:
            if self.held + len(chunk) > CACHED_BYTES:
                self.counts.clear()
                self.held = 0
            known = self.counts[chunk] = len(self._starts(chunk))
            self.held += len(chunk)
        return known

    @staticmethod
    def _starts(chunk: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)

    def index(self, data: bytes, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all chunks, and the code points before each one and in all."""
        starts = chunk_starts(np.frombuffer(data, np.uint8), text_starts)
        ends = [*starts[1:].tolist(), len(data)]
        sizes = [self.count(data[a:b]) for a, b in zip(starts.tolist(), ends)]
        return starts, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def locate(self, data: bytes, starts: np.ndarray, before: np.ndarray, place: int) -> int:
        """The byte where code point number ``place`` starts."""
        chunk = int(np.searchsorted(before, place, side="right")) - 1
        if chunk == len(starts):
            return len(data)
        start = int(starts[chunk])
        end = int(starts[chunk + 1]) if chunk + 1 < len(starts) else len(data)
        return start + int(self._starts(data[start:end])[place - before[chunk]])


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts by four drawn numbers, from rows ``(id, text, draws)``."""
    points = CodePoints()
    for part in text_slices(batches, 1):
        texts = part.column(1).cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = held[int(bounds[0]) : int(bounds[-1])].to_pybytes() if held is not None else b""
        bounds = bounds - bounds[0]
        starts, before = points.index(data, bounds[:-1])
        first = before[np.searchsorted(starts, bounds)].tolist()
        rows = []
        for row, (h1, h2, h3, h4) in enumerate(part.column(2).to_pylist()):
            start, end, n = int(bounds[row]), int(bounds[row + 1]), first[row + 1] - first[row]
            text = data[start:end]
            if not n or h3 % 100 >= 90 or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, "plain", None, None, text))
                continue
            cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
            a, b = (points.locate(data, starts, before, first[row] + cut) - start for cut in cuts)
            if h4 % 100 < 20:
                form, parts = "spm", (SUFFIX, text[b:], PREFIX, text[:a])
            else:
                form, parts = "psm", (PREFIX, text[:a], SUFFIX, text[b:])
            rows.append((n, form, cuts[0], cuts[1] - cuts[0], b"".join((*parts, MIDDLE, text[a:b]))))
        n, form, prefix, middle, output = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
            ["id", "n_chars", "form", "prefix_chars", "middle_chars", "output"],
        )


def rearrange_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1"
) -> DataFrame:
    """One row ``(id, n_chars, form, prefix_chars, middle_chars, output)`` per document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    for the text as it is: one in ten, empty texts, and those that hold one of the marks
    themselves. Cuts and forms follow from the seed and the id alone, so a rerun draws the same
    ones and repeated rows get equal results. A null text counts as empty, a null id as ''.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.sha2(key, 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.array(*draws).alias("draws"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _rearrange, f"id {kind}, n_chars long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    # texts with marks stay plain, so these are the only three
    parts = F.split(output, "<[PSM]>")
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    psm, spm = (F.concat(*[F.get(parts, i) for i in order[name]]) for name in ("psm", "spm"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
