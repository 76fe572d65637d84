"""Quality rules: text statistics, a fixed base check and a learned decision list.

The list is learned by sequential covering. Labelled documents are counted in Spark by the
threshold intervals their statistics fall into. From those counts a conjunction of thresholds
is grown greedily on one part of the labelled rows, pruned on the other and kept if it is
precise enough there; the cells it covers are removed and the next rule is learned. A rule that
is not precise enough is set aside for the next best one. The result
is an ordered Spark conditional expression, so applying it reads each text once, without
shuffles and without leaving the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.expressions import bound, free_name, word_array

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

#: Ratios the rules may test, from the statistics of a text.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "words": "double(n_words)",
}


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight that occur more than once in the text."""
    last = F.size(words) - REPEAT_WINDOW

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def covered(windows: Column) -> Column:
        def repeated(entry: Column, at: Column) -> Column:
            same = [F.get(windows, at + step)["window"] == entry["window"] for step in (-1, 1)]
            alike = F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))
            return F.when(alike, entry["start"])

        starts = F.array_sort(F.array_compact(F.transform(windows, repeated)))
        state = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            state,
            lambda done, start: F.struct(
                (done["total"] + start + REPEAT_WINDOW - F.greatest(start, done["end"])).alias("total"),
                (start + REPEAT_WINDOW).alias("end"),
            ),
            lambda done: done["total"],
        )

    def joined(hashes: Column, step: int) -> Column:
        """Each hash combined with the one ``step`` places on: windows of twice the length."""
        return bound(
            hashes,
            lambda h: F.zip_with(
                h,
                F.slice(h, F.lit(step + 1), F.greatest(F.size(h) - step, F.lit(0))),
                lambda left, right: F.xxhash64(left, right),
            ),
        )

    # Hashes tell cheaply whether any window repeats; the few texts where one does are
    # then counted from the windows themselves.
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = joined(hashes, step)
    repeats = bound(
        F.slice(hashes, F.lit(1), last + 1), lambda h: F.size(F.array_distinct(h)) < F.size(h)
    )
    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), last),
            lambda start: F.struct(
                F.array_join(window(start), " ").alias("window"), start.alias("start")
            ),
        )
    )
    return F.when((last > 0) & repeats, bound(windows, covered)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts; all are zero for a null, empty or blank text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bound(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            (F.length(whole) - F.length(F.regexp_replace(whole, "\\p{Lu}", ""))).cast("long").alias("n_capitals"),
        )

    return bound(word_array(text), counts)


def base_failed(statistics: Column) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (statistics["n_words"] < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * statistics["n_words"]
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, interval: int, thresholds: list[float]) -> bool:
        at_least = interval > thresholds.index(self.threshold)
        return at_least == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def column(self, statistics: Column) -> Column:
        tests = F.lit(True)
        for condition in self.conditions:
            value = _feature(statistics, condition.feature)
            test = value >= condition.threshold if condition.above else value < condition.threshold
            tests = tests & test
        return tests


def _feature(statistics: Column, name: str) -> Column:
    """A ratio of the statistics; zero where its divisor is."""
    over, _, under = FEATURES[name].partition(" / ")
    if not under:
        return statistics["n_words"].cast("double")
    return F.coalesce(F.try_divide(statistics[over].cast("double"), statistics[under]), F.lit(0.0))


def _best_condition(cells: list, thresholds: dict[str, list[float]], aside: set = frozenset()) -> Condition | None:
    """The condition of highest information gain whose ``(feature, above)`` is not in ``aside``."""
    poor, good = sum(c["grow_poor"] for c in cells), sum(c["grow_good"] for c in cells)
    if not poor or not good:
        return None
    before, best = math.log2(poor / (poor + good)), (0.0, None)
    for feature, cuts in thresholds.items():
        by_interval = [[0, 0] for _ in range(len(cuts) + 1)]
        for cell in cells:
            by_interval[cell[feature]][0] += cell["grow_poor"]
            by_interval[cell[feature]][1] += cell["grow_good"]
        below_poor = below_good = 0
        for cut, (p, g) in zip(cuts, by_interval):
            below_poor, below_good = below_poor + p, below_good + g
            for above, p1, g1 in (
                (False, below_poor, below_good),
                (True, poor - below_poor, good - below_good),
            ):
                if p1 and (feature, above) not in aside:
                    gain = p1 * (math.log2(p1 / (p1 + g1)) - before)
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(feature, above, cut))
    return best[1]


def _grow(cells: list, thresholds: dict[str, list[float]], most: int, first: Condition) -> list[Condition]:
    """Add the best condition to ``first`` until only poor documents are covered."""
    conditions: list[Condition] = []
    new = first
    while new is not None:
        # a tighter threshold replaces the looser one it implies
        conditions = [c for c in conditions if (c.feature, c.above) != (new.feature, new.above)]
        conditions.append(new)
        cells = _covered(cells, [new], thresholds)
        new = _best_condition(cells, thresholds) if len(conditions) < most else None
    return conditions


def _covered(cells: list, conditions: list[Condition], thresholds: dict) -> list:
    return [
        cell
        for cell in cells
        if all(c.covers(cell[c.feature], thresholds[c.feature]) for c in conditions)
    ]


def _worth(cells: list) -> float:
    poor, good = sum(c["prune_poor"] for c in cells), sum(c["prune_good"] for c in cells)
    return (poor - good) / (poor + good) if poor + good else -1.0


def _cover(
    cells: list, thresholds: dict[str, list[float]], most_rules: int, most_conditions: int, precision: float,
    min_support: float,
) -> list[Rule]:
    """Grow, prune and check one rule after another, each on the cells that the ones before leave.

    A rule that fails its check is set aside: the next one starts from the best condition on
    another feature or side. Covering ends when every start has failed.
    """
    needed = min_support * sum(c["prune_poor"] for c in cells)
    rules: list[Rule] = []
    aside: set[tuple[str, bool]] = set()
    while len(rules) < most_rules and (first := _best_condition(cells, thresholds, aside)):
        conditions = _grow(cells, thresholds, most_conditions, first)
        while len(conditions) > 1 and _worth(_covered(cells, conditions[:-1], thresholds)) >= _worth(
            _covered(cells, conditions, thresholds)
        ):
            conditions.pop()
        covered = _covered(cells, conditions, thresholds)
        held_out = sum(c["prune_poor"] for c in covered)
        if not held_out or held_out < needed or (1 + _worth(covered)) / 2 < precision:
            aside.add((first.feature, first.above))
            continue
        rules.append(Rule(tuple(conditions)))
        aside.clear()
        gone = set(map(id, covered))
        cells = [cell for cell in cells if id(cell) not in gone]
    return rules


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.98,
    min_support: float = 0.005,
) -> list[Rule]:
    """Learn a decision list from rows ``(id, statistics, poor)``.

    ``labelled`` should be bounded by the caller: the driver gets one row per distinct
    combination of threshold intervals among its rows. Without rows of both kinds the list is
    empty. A rule must cover the share ``min_support`` of the poor rows held out for its check.
    """
    rows = labelled.select(
        "id", "poor", *[_feature(F.col("statistics"), name).alias(name) for name in FEATURES]
    ).cache()
    shares = [i / 20 for i in range(1, 20)]
    # The least value above zero tells texts that have any of a thing from those that have none.
    least = [F.array(F.min(F.when(F.col(name) > 0, F.col(name)))) for name in FEATURES]
    cuts = rows.groupBy("poor").agg(
        *[
            F.array_compact(F.concat(F.percentile_approx(name, shares, 1000), above_zero)).alias(name)
            for name, above_zero in zip(FEATURES, least)
        ]
    ).collect()
    if len(cuts) < 2:
        rows.unpersist()
        return []
    thresholds = {name: sorted({v for row in cuts for v in row[name]}) for name in FEATURES}
    intervals = [
        sum((F.col(name) >= cut).cast("int") for cut in thresholds[name]).alias(name)
        for name in FEATURES
    ]
    grows = F.pmod(F.xxhash64("id"), F.lit(3)) > 0
    parts = {"grow_poor": grows & F.col("poor"), "grow_good": grows & ~F.col("poor"),
             "prune_poor": ~grows & F.col("poor"), "prune_good": ~grows & ~F.col("poor")}
    cells = (
        rows.select(*intervals, *[part.cast("int").alias(name) for name, part in parts.items()])
        .groupBy(*FEATURES)
        .agg(*[F.sum(name).alias(name) for name in parts])
        .orderBy(*FEATURES)
        .collect()
    )
    rows.unpersist()
    return _cover(cells, thresholds, most_rules, most_conditions, precision, min_support)


def decision_list(rules: list[Rule], statistics: Column) -> Column:
    """The first rule that a text meets, as readable text; null if it meets none."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.column(statistics), F.lit(str(rule))).otherwise(found)
    return found


def judge_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", training_rows: int = 20_000,
) -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``rule`` and ``kept`` to every document.

    The rules are learned from at most ``training_rows`` labelled documents, chosen by a hash
    of their ids; a document labelled several times counts as poor if any label says so, and
    null ids and labels are left out. Where ``documents`` already has a column of one of the
    new names, the new one gets underscores before it. Rows are neither dropped nor merged,
    so repeated documents get equal verdicts.
    """
    sample = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg((F.min(label_column) == 0).alias("poor"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = texts.join(F.broadcast(sample), "id").select(
        "id", "poor", text_statistics(F.col("text")).alias("statistics")
    )
    rules = learn_rules(labelled)
    names = [free_name(documents.columns, n) for n in ("statistics", "base_failed", "rule", "kept")]
    counted = documents.withColumn(names[0], text_statistics(F.col(text_column)))
    statistics = F.col(names[0])
    judged = counted.withColumns(
        {names[1]: base_failed(statistics), names[2]: decision_list(rules, statistics)}
    )
    return judged.withColumn(names[3], ~F.col(names[1]) & F.col(names[2]).isNull())
