"""Secret scanning with a trigram index.

Each rule's regular expression is read for the strings every match must hold, which gives a
Boolean query over trigrams. A slice of texts is indexed by the trigrams that any query names;
intersecting and uniting their postings leaves the few texts that can match, and only those are
searched. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import text_slices

_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    # starts only where a run of its characters does, so that long runs are read once
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """What a text must hold to match: all clauses, of each one alternative, of it all trigrams.

    Trigrams are in lower case. An empty query says nothing about the text.
    """
    clauses: list[list[set[bytes]]] = []

    def close(strings: set[str]) -> set[str]:
        raw = [s.lower().encode() for s in strings]
        if all(len(s) >= 3 for s in raw):
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(raw)])
        return {""}

    def strings_of(parsed) -> set[str] | None:
        """All strings the expression can match, if they are few."""
        found = {""}
        for op, value in parsed:
            if op is kinds.LITERAL:
                following = {chr(value)}
            elif op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
                following = {chr(v) for _, v in value}
            elif op is kinds.SUBPATTERN:
                following = strings_of(value[-1])
            elif op is kinds.BRANCH:
                branches = [strings_of(branch) for branch in value[1]]
                following = None if None in branches else set().union(*branches)
            elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[:2] == (0, 1):
                inner = strings_of(value[2])
                following = None if inner is None else inner | {""}
            else:
                return None
            if following is None or len(found) * len(following) > _MOST_STRINGS:
                return None
            found = {a + b for a in found for b in following}
        return found

    run = {""}
    for part in parser.parse(pattern):
        following = strings_of([part])
        if following is None or len(run) * len(following) > _MOST_STRINGS:
            run = close(run)
            if following is not None:
                run = following
        else:
            run = {a + b for a in run for b in following}
    close(run)
    return clauses


class TrigramIndex:
    """Which texts hold which of the trigrams that some rule asks for."""

    def __init__(self, queries: list[list[list[set[bytes]]]]):
        wanted = sorted({t for query in queries for clause in query for option in clause for t in option})
        self.column = {trigram: i for i, trigram in enumerate(wanted)}
        self.slots = np.full(1 << 24, -1, dtype=np.int16)
        for trigram, i in self.column.items():
            self.slots[int.from_bytes(trigram, "big")] = i

    def postings(self, texts: pa.Array) -> np.ndarray:
        raw = texts.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        held = np.zeros((len(self.column), len(texts)), dtype=bool)
        if len(data) < 3:
            return held
        codes = (data + np.uint8(32) * ((data >= 65) & (data <= 90))).astype(np.int32)
        slots = self.slots[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        places = np.flatnonzero(slots >= 0)
        # a trigram over the end of a text only adds a candidate
        owner = np.searchsorted(offsets - offsets[0], places, side="right") - 1
        held[slots[places], owner] = True
        return held

    def candidates(self, query: list[list[set[bytes]]], held: np.ndarray) -> np.ndarray:
        found = np.ones(held.shape[1], dtype=bool)
        for clause in query:
            options = [held[[self.column[t] for t in option]].all(axis=0) for option in clause]
            found &= np.logical_or.reduce(options)
        return np.flatnonzero(found)


def find_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row ``(id, secrets)`` per document: spans ``(kind, start, end)`` in code points.

    Spans are ordered by start and then by rule. Rules are searched separately, so spans of
    different kinds may overlap. Null and empty texts hold none; repeated rows are repeated.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [re.compile(rule.pattern) for rule in rules]
        index = TrigramIndex(queries)
        for part in text_slices(batches, 1):
            texts = part.column(1).to_pylist()
            held = index.postings(part.column(1))
            found: list[list] = [[] for _ in texts]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for text in index.candidates(query, held).tolist():
                    found[text] += [
                        (match.start(), order, match.end())
                        for match in pattern.finditer(texts[text])
                        if match.end(rule.group) - match.start(rule.group) >= rule.least
                    ]
            spans = [
                [{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)]
                for spans in found
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], ["id", "secrets"])

    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, secrets array<struct<kind:string,start:int,end:int>>")
