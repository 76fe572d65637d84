"""Quality of documents from their own evidence and that of their sites.

A naive Bayes classifier over a few text measures gives each document a probability of being
good. Labels, where there are any, and these probabilities elsewhere are averaged by host and by
path below it. Empirical Bayes shrinks a site with few documents towards what stands above it:
paths towards their host and hosts towards the whole corpus, by strengths estimated from how much
sites differ. The path's posterior then shifts the odds of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root
from lakestrata.llm.expressions import bound, word_array

MEASURES = ("word_length", "symbol_share", "capital_share", "distinct_share", "words")
BINS = 10


def text_measures(text: Column) -> Column:
    """A struct of ratios; zeros for a text without words."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(whole), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))) / chars

    def measures(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1))
        return F.struct(
            (F.length(F.array_join(words, "")) / count).alias("word_length"),
            share("[^\\p{L}\\p{N}\\s.,;:'\"()-]").alias("symbol_share"),
            share("\\p{Lu}").alias("capital_share"),
            (F.size(F.array_distinct(words)) / count).alias("distinct_share"),
            F.size(words).cast("double").alias("words"),
        )

    return bound(word_array(text), measures)


def _logit(share: Column) -> Column:
    inside = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def fit_classifier(labelled: DataFrame) -> tuple[float, dict[str, tuple[list[float], list[float]]]]:
    """Prior log odds and, for each measure, thresholds and the log odds of each interval.

    ``labelled`` has rows ``(measures, good)`` and should be bounded by the caller. Counts start
    at one half, so empty intervals and missing classes say little.
    """
    rows = labelled.select("good", *[f"measures.{name}" for name in MEASURES]).cache()
    shares = [i / BINS for i in range(1, BINS)]
    cuts = rows.agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in MEASURES]).first()
    thresholds = {name: sorted(set(cuts[name] or [])) for name in MEASURES}
    good = F.col("good").cast("int")
    counts = [F.count("*").alias("n"), F.sum(good).alias("good")]
    for name, values in thresholds.items():
        for i in range(len(values) + 1):
            here = (_interval(F.col(name), values) == i).cast("int")
            counts += [F.sum(here).alias(f"{name}_{i}"), F.sum(here * good).alias(f"{name}_{i}_good")]
    found = {name: value or 0 for name, value in rows.agg(*counts).first().asDict().items()}
    rows.unpersist()

    def log_odds(good_here: float, bad_here: float) -> float:
        from math import log

        return log((good_here + 0.5) / (bad_here + 0.5))

    prior = log_odds(found["good"], found["n"] - found["good"])
    weights = {}
    for name, values in thresholds.items():
        here = [(found[f"{name}_{i}_good"], found[f"{name}_{i}"]) for i in range(len(values) + 1)]
        weights[name] = (values, [log_odds(g, n - g) - prior for g, n in here])
    return prior, weights


def _interval(value: Column, thresholds: list[float]) -> Column:
    return sum(((value >= cut).cast("int") for cut in thresholds), F.lit(0))


def classifier_odds(measures: Column, model: tuple[float, dict]) -> Column:
    """Log odds that a text is good."""
    prior, weights = model
    odds = F.lit(prior)
    for name, (values, each) in weights.items():
        odds = odds + F.get(F.array(*map(F.lit, each)), _interval(measures[name], values))
    return odds


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the level above counts for: large if its groups hardly differ."""
    row = groups.agg(
        F.sum(F.col("n") * (F.col("share") - F.lit(mean)) ** 2).alias("spread"),
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares"),
    ).first()
    within = mean * (1 - mean)
    room = (row["n"] or 0) - (row["squares"] or 0) / max(row["n"] or 1, 1)
    between = ((row["spread"] or 0) - (row["groups"] - 1) * within) / room if room > 0 else 0
    return min(1e6, max(1.0, within / between - 1)) if between > 0 else 1e6


def score_documents(
    documents: DataFrame, labels: DataFrame, host_column: str, path_column: str,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    threshold: float = 0.5, training_rows: int = 20_000,
) -> DataFrame:
    """One row ``(id, text_probability, site_probability, probability, kept)`` per document.

    The classifier is fitted on at most ``training_rows`` labelled documents chosen by a hash of
    their ids; site averages use all documents. Documents without a host or path form sites of
    their own. A document labelled several times counts as poor if any label says so. Without
    labels every probability is one half and every document is kept.
    """
    checkpoint_root(documents.sparkSession)
    known = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg((F.min(label_column) > 0).alias("good"))
    )
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.struct(F.col(host_column).alias("host")).alias("host"),
        F.struct(F.col(host_column).alias("host"), F.col(path_column).alias("path")).alias("path"),
    )
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(training_rows))
    model = fit_classifier(rows.join(sample, "id").select("good", text_measures(F.col("text")).alias("measures")))
    odds = classifier_odds(text_measures(F.col("text")), model)
    scored = rows.select("id", "host", "path", odds.alias("odds")).checkpoint()
    probability = 1 / (1 + F.exp(-F.col("odds")))
    evidence = scored.join(known, "id", "left").select(
        "host", "path", F.coalesce(F.col("good").cast("double"), probability).alias("good")
    )
    paths = evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = (total["good"] / total["n"]) if total["n"] else 0.5
    share = F.col("good") / F.col("n")
    host_strength = _strength(hosts.withColumn("share", share), mean)
    path_strength = _strength(paths.withColumn("share", share), mean)
    host_posterior = hosts.select(
        "host", ((F.col("good") + host_strength * mean) / (F.col("n") + host_strength)).alias("above")
    )
    sites = paths.join(host_posterior, "host").select(
        "path", ((F.col("good") + path_strength * F.col("above")) / (F.col("n") + path_strength)).alias("site")
    )
    combined = F.col("odds") + _logit(F.col("site")) - _logit(F.lit(mean))
    return scored.join(sites, "path").select(
        "id", probability.alias("text_probability"), F.col("site").alias("site_probability"),
        (1 / (1 + F.exp(-combined))).alias("probability"),
    ).withColumn("kept", F.col("probability") >= threshold)
