"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finishing step of common 64-bit hashes)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_BASE), of(_BASE_INVERSE)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, whatever stands around it."""
    up, down = _powers(1 << max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a batch of texts, laid end to end.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i are those from
    ``bounds[i]`` to ``bounds[i + 1]``. A null text has none.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
        self.data = data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if lower:
            self.data = data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        inside = ~separators[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = _span_hashes(_BYTE_VALUES[data], self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``starts`` up to ``ends``."""
        return _span_hashes(self.hashes, starts, ends)

    def sequence(self, start: int, end: int) -> list[bytes]:
        """The words themselves."""
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end])]


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table
