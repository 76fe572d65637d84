"""The distinct space-separated words of a batch of texts, and where they stand."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Two white-space characters in a row, by any definition that a split pattern may use.
_SPACES = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\p{Z}]{2}"
_WORD_START = re.compile(r" (?=\S)")


class DistinctWords:
    """Texts cut before every space that a visible character follows, without that space.

    No piece of the byte-level split pattern reaches over such a cut. ``words`` are the distinct
    words after a space and ``openings`` the first word of each text. ``codes`` refers to both,
    end to end, and text i has the codes from ``bounds[i]``; it has at least one.
    """

    def __init__(self, texts: pa.Array):
        if pc.any(pc.match_substring_regex(texts, _SPACES)).as_py():
            cut = pa.array([_WORD_START.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            cut = pc.split_pattern(texts, " ")
        self.bounds = np.asarray(cut.offsets)[:-1] - cut.offsets[0].as_py()
        flat = cut.flatten()
        coded = flat.dictionary_encode()
        self.words: list[str] = coded.dictionary.to_pylist()
        self.openings: list[str] = flat.take(pa.array(self.bounds)).to_pylist()
        self.codes = np.array(coded.indices, dtype=np.int64)
        self.codes[self.bounds] = len(self.words) + np.arange(len(texts))
