"""Corpus operators against brute-force versions, on rows that the tests make up.

All personal data, account numbers and credentials below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from lakestrata.llm import (
    byte_bpe,
    decontamination,
    hot_keys,
    personal_data,
    quality_rules,
    repeated_spans,
    secret_scan,
    simhash,
    site_quality,
    unigram_counts,
    warc_archive,
)
from lakestrata.llm.jobs import read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "   ", "one", "a  b \n c\t\td", "é ß 日本 😀😀  x", "don't 12,5 !!", "z" * 3000, "\x1c \xa0b\x00c"]


def made_up_texts(seed: int, count: int = 60) -> list[str]:
    """Prose over a small vocabulary, with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=45))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(count)]
    texts += [texts[3], texts[3], texts[5] + " end", f"{texts[7]} {passage} tail", f"{passage} {texts[8]}\n{passage}"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return ODD + made_up_texts(1)


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows with a repeated row, a null id and columns whose names the operators also use."""
    rows = [(i, text) for i, text in enumerate(texts)] + [(4, texts[4]), (None, texts[20])]
    clash = {name: F.lit("kept") for name in ("id", "statistics", "fingerprint", "personal_data", "start")}
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns(clash)


def rows_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_token_ids_equal_the_tokenizer_library_and_decode_to_the_text(documents, empty):
    raw = read_vocabulary()
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(raw), special_tokens={}
    )
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(documents, raw), raw).collect()
    want = Counter((i, tuple(library.encode_ordinary(t)), t.encode()) for i, t in rows_of(documents))
    assert Counter((r.id, tuple(r.token_ids), bytes(r.decoded)) for r in found) == want
    assert byte_bpe.encode_texts(empty, raw).count() == 0


def test_unigram_counts_equal_a_search_over_all_segmentations(documents):
    scores = {bytes([b]): -6.0 for b in range(256)} | {b" w": -3.0, b"w1": -4.0, b"zz": -5.5, b"12": -7.0}
    counter = unigram_counts.UnigramCounter(scores)

    def best(piece: bytes) -> int:
        if not piece:
            return 0
        ways = [[]] + [None] * len(piece)
        ways[0] = (0.0, 0)
        for end in range(1, len(piece) + 1):
            ways[end] = max(
                (ways[start][0] + scores[piece[start:end]], ways[start][1] - 1)
                for start in range(max(0, end - 2), end)
                if piece[start:end] in scores
            )
        return -ways[-1][1]

    pieces = {p.encode() for _, t in rows_of(documents) for p in counter.pattern.findall(t)}
    assert dict(counter.piece_counts(pieces)) == {piece: best(piece) for piece in pieces}
    counted = unigram_counts.count_tokens(documents, read_vocabulary())
    assert counted.where("id is null or id > 3").count() == documents.where("doc_id is null or doc_id > 3").count()
    assert {r.n_tokens for r in counted.where("id < 2").collect()} == {0}


def test_quality_statistics_and_learned_rules(spark, documents):
    def statistics(text):
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    judged = quality_rules.judge_documents(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert judged.columns[: len(documents.columns)] == documents.columns and "_statistics" in judged.columns
    got = Counter((r.doc_id, tuple(r._statistics)[:5]) for r in judged.collect())
    assert got == Counter((i, statistics(t)) for i, t in rows_of(documents))

    good = [(i, "plain words in a row " * 2 + f"number {i} and more of them to pass the length", 1) for i in range(300)]
    poor = [(i, "buy## now$$ cheap%% offer&& here** " * 2 + f"number## {i} and** more$$ of them to pass it", 0) for i in range(300, 600)]
    labelled = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    verdicts = quality_rules.judge_documents(labelled.drop("quality"), labelled.where("doc_id % 2 = 0"))
    held_out = verdicts.join(labelled.select("doc_id", "quality"), "doc_id").where("doc_id % 2 = 1")
    assert held_out.where("kept = (quality = 1)").count() == 300


def test_a_rule_that_fails_its_check_does_not_end_learning(spark):
    # Long texts are poor only among the rows that rules grow on; the eight with symbols are all poor.
    grows = F.pmod(F.xxhash64("id"), F.lit(3)) > 0
    text = F.when(F.col("id") < 60, F.repeat(F.lit("word "), F.lit(60))).when(F.col("id") < 68, F.repeat(F.lit("wor# "), F.lit(25)))
    labelled = spark.range(400).select(
        "id",
        quality_rules.text_statistics(F.coalesce(text, F.repeat(F.lit("word "), F.lit(25)))).alias("statistics"),
        (((F.col("id") < 60) & grows) | F.col("id").between(60, 67)).alias("poor"),
    )
    (rule,) = quality_rules.learn_rules(labelled)
    assert [(c.feature, c.above) for c in rule.conditions] == [("symbols_per_word", True)]


def test_personal_data_spans_and_masking(spark):
    text = "😀 mail a@b.org or 10.0.0.1, not 999.1.1.1. Card 4111 1111 1111 1111, +1 (555) 010-9999\n4111 1111 1111 1112"
    more = "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, part 123-45-6780"
    runs = "1.2.3.4 " * 2000 + "x" * 20_000 + "a@b.c_d@e.f"
    docs = spark.createDataFrame([(text,), (more,), (runs,), (None,), ("",)], "text string")
    found = personal_data.find_personal_data(docs).withColumn("masked", personal_data.masked(F.col("text"), F.col("personal_data")))
    first, second, third, null, blank = found.collect()
    assert [(s.kind, text[s.start : s.end]) for s in first.personal_data] == [
        ("email", "a@b.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert "<email> or <ip>, not 999.1.1.1. Card <card>, <phone>\n" in first.masked
    assert [s.kind for s in second.personal_data] == ["iban", "national_id", "national_id"]
    assert len(third.personal_data) == 2002
    assert (null.personal_data, null.masked, blank.personal_data, blank.masked) == ([], None, [], "")


def test_secrets_equal_a_scan_of_every_text(spark, documents):
    held = ["API_KEY = 'abcdef123456789'", "ſecret: abcdefghijklmnop", "AKIA" + "Z" * 14, "AKIA" + "Z" * 13, "x" + "0f" * 8, "token:token=aaaaaaaaaaaaa"]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(held)], "doc_id long, text string"))

    def scan(text):
        found = [
            (m.start(), order, rule.kind, m.end())
            for order, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text)
            if len(m[rule.group]) >= rule.least
        ]
        return tuple((kind, start, end) for start, _, kind, end in sorted(found))

    got = Counter((r.id, tuple(tuple(s) for s in r.secrets)) for r in secret_scan.find_secrets(docs).collect())
    assert got == Counter((i, scan(t)) for i, t in rows_of(docs))
    assert sum(len(spans) for _, spans in got) == 4
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []


def test_long_runs_of_token_starts_are_read_once(spark):
    # a made-up token behind a megabyte of what looks like the start of one
    text = "eyJ" * 350_000 + " eyJabcdefgh.eyJabcdefgh.abc"
    (found,) = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.kind, text[s.start : s.end]) for s in found.secrets] == [("web_token", text[-27:])]


@pytest.mark.parametrize("share", [hot_keys.HOT_SHARE, 1.0])
def test_repeated_passages_equal_a_comparison_of_all_windows(documents, monkeypatch, share):
    # with the smaller share nearly every anchor of so few documents counts as common
    monkeypatch.setattr(hot_keys, "HOT_SHARE", share)
    monkeypatch.setattr(repeated_spans, "ANCHOR_SAMPLE", 1)
    named = sorted((i, WORD.findall(t)) for i, t in rows_of(documents) if i is not None)
    first = {}
    for i, words in named:
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            first[key] = min(first.get(key, (i, at)), (i, at))

    def cut(i, text):
        words = WORD.findall(text)
        gone = {
            at + k for at in range(len(words) - 19) if i is not None and first[tuple(words[at : at + 20])] < (i, at)
            for k in range(20)
        }
        return len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)

    found = repeated_spans.cut_repeated_passages(documents).collect()
    assert Counter(map(tuple, found)) == Counter((i, *cut(i, t)) for i, t in rows_of(documents))
    assert sum(r.n_removed for r in found) > 100


def test_a_repeat_is_cut_despite_an_earlier_window_of_similar_hash(spark):
    # The hashes of the two passages agree in their low 32 bits.
    first, second = (f"b53 one two three four five {last}" for last in ("n21378", "n35439"))
    docs = spark.createDataFrame([(0, first), (1, second), (2, second)], "doc_id long, text string")
    found = repeated_spans.cut_repeated_passages(docs, window=7).collect()
    assert {r.id: r.n_removed for r in found} == {0: 0, 1: 0, 2: 7}


def test_simhash_groups_equal_a_comparison_of_all_pairs(documents):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicate_groups(documents).collect()
    prints = {r.fingerprint % 2**64 for r in found}
    assert prints == {fingerprint(t) for _, t in rows_of(documents)}
    group = {p: p for p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    names = {}
    for r in found:
        if r.id is not None:
            names.setdefault(group[r.fingerprint % 2**64], set()).add(r.id)
    assert all(r.component_id == min(names[group[r.fingerprint % 2**64]]) for r in found)
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group.values()))


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 5])
def test_fingerprint_links_miss_no_pair(spark, distance):
    rng = random.Random(distance)
    values = {0, -1}
    for _ in range(20):
        value = rng.getrandbits(64)
        for flips in range(7):
            changed = value
            for bit in rng.sample(range(64), flips):
                changed ^= 1 << bit
            values.add(changed - (changed >> 63 << 64))
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {tuple(r) for r in links.collect()} == want


def test_test_items_equal_a_search_for_every_window(spark, documents, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = made_up_texts(1)
    items = [("a", texts[3]), ("b", "W5 w6"), ("c", None), (None, texts[10]), ("d", "ONE")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    patterns = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for at in range(len(words) - min(10, len(words)) + 1) if words else ():
            patterns.setdefault(tuple(words[at : at + 10]), set()).add(item or "")

    def search(text):
        words, hits, found = word.findall(text.lower()), set(), set()
        for at in range(len(words)):
            for size in {len(p) for p in patterns}:
                known = patterns.get(tuple(words[at : at + size]))
                if known and at + size <= len(words):
                    hits |= set(range(at, at + size))
                    found |= known
        return len(words), tuple(sorted(hits)), tuple(sorted(found))

    want = Counter((i, *search(t)) for i, t in rows_of(documents))
    for block_bytes in (1 << 20, 700):
        found = decontamination.find_test_items(documents, benchmark, block_bytes=block_bytes).collect()
        assert Counter((r.id, r.n_words, tuple(r.hits), tuple(r.items)) for r in found) == want
    assert decontamination.without_test_items(documents, benchmark).columns == documents.columns
    assert decontamination.find_test_items(documents, benchmark.where("false")).where(F.size("hits") > 0).count() == 0


def test_archives_hold_every_page_once(spark, texts):
    pages = [(i, f"http://h/{i}", t) for i, t in enumerate(texts)]
    pages += [(200, None, texts[-1]), (201, "http://h/a b\r\n", texts[-1]), (None, "u", texts[-1]), (3, "u", "one")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = warc_archive.new_archive_folder(table)
    archives = warc_archive.write_archives(table, folder, archive_size=4000)
    assert archives.count() > 3
    raw = [(i, (t or "").encode()) for i, _, t in pages]
    first = {}
    for i, payload in raw:
        if i is not None:
            first[payload] = min(first.get(payload, i), i)
    want = Counter()
    for i, payload in raw:
        revisit = len(payload) >= 100 and first[payload] != i
        kind = ("revisit", str(first[payload]), None) if revisit else ("response", None, payload)
        want[None if i is None else str(i), len(payload), hashlib.sha256(payload).hexdigest(), *kind] += 1
    found = warc_archive.read_archives(archives).collect()
    assert want == Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in found
    )


def test_site_quality_on_held_out_documents(spark, documents):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        host = rng.choice(["clean", "clean", "spam"])
        poor = rng.random() < (0.9 if host == "spam" else 0.05)
        text = " ".join(rng.choices(["BUY!!", "NOW##", "word"] if poor else ["some", "plain", "word", "more"], k=30))
        rows.append((i, text, host if i % 50 else None, "p", int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int")
    labels = docs.where("doc_id % 3 = 0").select("doc_id", "quality")
    scored = site_quality.score_documents(docs.drop("quality"), labels, "host", "path")
    right = scored.join(docs, scored["id"] == docs["doc_id"]).where("doc_id % 3 > 0 and kept = (quality = 1)").count()
    assert right > 570 and scored.count() == 900
    unlabelled = site_quality.score_documents(documents, labels.where("false"), "text", "start")
    assert unlabelled.count() == documents.count() and unlabelled.where("not kept").count() == 0
