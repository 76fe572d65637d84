"""Filter audits, languages and middle parts against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestrata.llm import fill_in_middle, filter_audit, hot_keys, language_id

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    """Texts that fail every mix of filters, with copies, odd rows and clashing column names."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "é 日本 😀😀 x", "A#B", "plain <P> mark", "ends in <S", "<", "z" * 40_000, "日本" * 9000]
    for i in range(150):
        words = [rng.choice("abcdefghij") + str(rng.randrange(rng.choice((30, 3000)))) for _ in range(rng.choice((3, 99, 130, 900)))]
        text = " ".join(words)
        texts.append(rng.choice((text, text.upper(), text + " $5", text + " é😀")))
    texts += [texts[20]] * 30 + [texts[9]] * 2
    rows = [(i, text, rng.choice(("en", "de", None, ""))) for i, text in enumerate(texts)]
    rows += [rows[12], (None, texts[20], "en"), (None, "no id", None)]
    clash = {name: F.lit("kept") for name in ("id", "part", "hash", "bits", "a.b")}
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).withColumns(clash)


def rows_of(documents):
    return [(r.doc_id, r.text or "", r.lang or "") for r in documents.collect()]


def brute_audit(rows, labels):
    def failed(i, text, _):
        words = WORD.findall(text)
        found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        return found + "E" * any(i is not None and j is not None and j < i and text == other for j, other, _ in rows)

    found = [(row, failed(*row)) for row in rows]
    result = {}
    for part in {row[2] for row in rows}:
        mine = [(labels.get(row[0], ()), fails) for row, fails in found if row[2] == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                total[name] += len(out)
                result[part, order, step] = [
                    len(left), len(out), sum(name in f for _, f in mine) - len(out), sum(f == name for _, f in mine),
                    sum("good" in l for l, _ in out), sum("toxic" in l for l, _ in out),
                ]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return result


@pytest.mark.parametrize("share", [hot_keys.HOT_SHARE, 0.1])
def test_audit_equals_applying_the_filters_in_every_order(spark, documents, monkeypatch, share):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", share)
    rows = rows_of(documents)
    labelled = [(i, i % 2, i % 3 == 0) for i in range(0, 190, 2)] + [(1, 1, None), (1, None, False), (None, 1, True)]
    labels = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labelled], "doc_id long, quality int, toxic int")
    known = {i: [name for name, held in (("good", q), ("toxic", t)) if held] for i, q, t in labelled[:-3]}
    known[1] = ["good"]
    found = filter_audit.audit_orders(filter_audit.failure_counts(documents, labels)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == brute_audit(rows, known)
    assert len(found) == 3 * 120 * 5


def test_audit_of_an_empty_table_has_no_parts(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(documents.where("false"), labels)).count() == 0


def test_cuts_and_restored_texts_equal_a_plain_version(documents):
    def cut(i, text, _):
        drawn = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
        n = len(text)
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            return i, n, "plain", None, None, text
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if h4 % 100 < 20:
            return i, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
        return i, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"

    moved = fill_in_middle.rearrange_texts(documents)
    found = moved.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    rows = rows_of(documents)
    assert Counter(tuple(r)[:6] for r in found) == Counter(cut(*row) for row in rows)
    assert Counter((r.id, r.text) for r in found) == Counter((i, text) for i, text, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange_texts(documents.where("false")).count() == 0


def test_equal_passages_share_chunks_and_small_caches_change_nothing(monkeypatch):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdé 日", k=20_000)).encode()
    texts = [b"other start " + passage, passage, passage + b"more"]
    starts = [0, len(texts[0]), len(texts[0] + texts[1])]
    points, data = fill_in_middle.CodePoints(), b"".join(texts)
    chunks, before = points.index(data, np.array(starts))
    assert len(points.counts) < 0.5 * len(chunks)
    monkeypatch.setattr(fill_in_middle, "CACHED_BYTES", 3000)
    again = fill_in_middle.CodePoints().index(data, np.array(starts))
    assert before.tolist() == again[1].tolist() and before[-1] == len(data.decode())


def test_languages_of_held_out_documents(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "un", "ter", "ei"], "cc": ["ção", "nh", "lh", "é"]}
    rows = []
    for i in range(600):
        lang = rng.choice([*syllables])
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 60))]
        rows.append((i, " ".join(words), lang if i % 20 else None, lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    languages, network = language_id.learn_languages(documents.where("doc_id % 3 > 0"))
    assert languages == [*syllables]
    found = language_id.identify_languages(documents, languages, network)
    right = found.join(documents, found["id"] == documents["doc_id"]).where("doc_id % 3 = 0 and language = truth")
    assert right.count() >= 195

    odd = [(1, None), (2, ""), (3, "12 ## 😀"), (4, "kalo" * 20_000), (4, "kalo" * 20_000), (None, "unter")]
    found = language_id.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), languages, network)
    assert [(r.id, r.language) for r in found.collect()] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (None, "bb")]
    assert found.where("score < 0 or score > 1 or (language = 'und') != (score = 0)").count() == 0
    unlabelled = language_id.learn_languages(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language for r in language_id.identify_languages(documents, *unlabelled).collect()} == {"und"}
    assert language_id.identify_languages(documents.where("false"), languages, network).count() == 0


def test_gradients_equal_small_changes_of_the_loss():
    rng = np.random.default_rng(1)
    network = language_id.ByteNetwork(3, units=4)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    sequences, labels = rng.integers(97, 101, (5, 6)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss():
        return -np.log(network.probabilities(sequences)[:, np.arange(5), labels]).mean()

    found = network.gradients(sequences, labels, np.ones(5))
    for name, weights in network.weights.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        losses = []
        for change in (1e-2, -2e-2):
            weights[place] += change
            losses.append(loss())
        weights[place] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(found[name][place], rel=2e-2)
