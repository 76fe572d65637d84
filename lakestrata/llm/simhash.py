"""SimHash near-duplicates: fingerprints of word shingles, linked by multi-index hashing.

Distinct fingerprints are cut into segments. Two fingerprints within the maximum distance agree
in some segment up to a few bits, so each one enumerates the small Hamming ball around its
segments, fetches the fingerprints stored under those values and keeps those whose complete
distance is small enough. Links are closed into components by repeatedly pointing every
fingerprint at the smallest one it is linked to.

Copies share a fingerprint and are merged before any join, and the partners of a fingerprint are
limited by the size of its Hamming ball, so large groups of copies make no large groups of pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root
from lakestrata.llm.expressions import free_name

BITS = 64
SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words.

    A-Z is lower-cased and words are separated by ASCII white space. A bit is set if it is set
    in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(BITS, dtype=np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for start in range(0, len(shingles), _HASHES_AT_ONCE):
        part = shingles[start : start + _HASHES_AT_ONCE]
        hashes = np.fromiter(map(digest, part), dtype=">u8", count=len(part))
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text, as a column."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = []
        for start in range(0, len(texts), 1000):
            part = texts.slice(start, 1000).to_pylist()
            values += [fingerprint(value, shingle_words) for value in part]
        return pa.array(values, pa.int64())

    return compute(text)


def _ball(width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``width`` bits."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]


def linked_fingerprints(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``(left, right)`` of distinct fingerprints that differ in 1 to ``distance`` bits.

    ``fingerprints`` has one row per distinct value. With s segments and distance s * r + a, one
    of the first a + 1 segments differs in r bits at most or one of the others in r - 1.
    """
    segments = max(2, distance // 2 + 1)
    radius, rest = divmod(distance, segments)
    width = BITS // segments

    def keys(segment: int) -> tuple[Column, Column]:
        """Where a fingerprint is stored, and the values it looks up, for one segment."""
        taken = width if segment < segments - 1 else BITS - width * segment
        reach = radius if segment <= rest else radius - 1
        own = F.shiftrightunsigned("fingerprint", width * segment).bitwiseAND(F.lit((1 << taken) - 1))

        def key(value: Column) -> Column:
            return F.struct(F.lit(segment).alias("segment"), value.alias("value"))

        masks = F.array(*[F.lit(mask).cast("long") for mask in _ball(taken, reach)])
        return key(own), F.transform(masks, lambda mask: key(own.bitwiseXOR(mask)))

    used = range(segments if radius else rest + 1)
    stored, probes = zip(*map(keys, used))
    index = fingerprints.select(
        F.explode(F.array(*stored)).alias("key"), F.col("fingerprint").alias("right")
    ).select("key.*", "right")
    lookups = fingerprints.select(
        F.explode(F.concat(*probes)).alias("key"), F.col("fingerprint").alias("left")
    ).select("key.*", "left")
    apart = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return (
        lookups.join(index, ["segment", "value"])
        .where((F.col("left") != F.col("right")) & (apart <= distance))
        .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
        .distinct()
    )


def connected_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(left, right)``: the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. The number of rounds grows with the logarithm of
    the longest chain, and each round's links are checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = edges.unionByName(edges.select(F.col("right").alias("left"), F.col("left").alias("right")))
        else:
            pairs = edges.select(F.greatest("left", "right").alias("left"), F.least("left", "right").alias("right"))
        smallest = pairs.groupBy("left").agg(F.min("right").alias("least"))
        smallest = smallest.select("left", F.least("left", "least").alias("least"))
        joined = pairs.join(smallest, "left")
        if larger:
            moved = joined.where(F.col("right") > F.col("left")).select("right", "least")
        else:
            own = smallest.select(F.col("left").alias("right"), "least")
            moved = joined.select("right", "least").unionByName(own)
        return (
            moved.where(F.col("right") != F.col("least"))
            .select(F.col("least").alias("left"), "right")
            .distinct()
        )

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()

    edges = links.checkpoint()
    before, now = None, state(edges)
    while now != before and now[0]:
        edges = towards_smallest(towards_smallest(edges, True), False).checkpoint()
        before, now = now, state(edges)
    roots = edges.select(F.col("right").alias("node"), F.col("left").alias("root"))
    return roots.unionByName(edges.select(F.col("left").alias("node"), F.col("left").alias("root"))).distinct()


def _grouped(marked: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id`` and ``root`` to rows ``(id, fingerprint, ...)``, which are read twice."""
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_roots(linked_fingerprints(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, distance: int = 2,
) -> DataFrame:
    """One row ``(id, fingerprint, component_id, root)`` per document.

    ``component_id`` is the smallest id in the group of documents that links lead to, and
    ``root`` the group's smallest fingerprint, which tells groups apart even where ids repeat.
    Texts without words, null ones included, share fingerprint zero and are linked like others.
    Repeated rows appear as often as they do in the input; a null id joins a group but never
    names one, unless the group has no other.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select(
        F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    return _grouped(marked, distance).select("id", "fingerprint", "component_id", "root")


def keep_one_per_group(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, distance: int = 2,
) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Columns are those of the input. Among rows with equal id and text any one stays.
    """
    checkpoint_root(documents.sparkSession)
    mark = free_name(documents.columns, "text_hash")
    hashed = documents.withColumn(mark, F.xxhash64(F.col(text_column)))
    marked = hashed.select(
        F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fingerprint"),
        F.col(mark).alias("text_hash"),
    ).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "text_hash"))
    kept = _grouped(marked, distance).groupBy("root").agg(first.alias("first")).select(
        F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")
    )
    same = hashed[id_column].eqNullSafe(kept["kept_id"]) & (hashed[mark] == kept["kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_column, mark]).drop(mark)
