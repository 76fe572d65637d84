"""Personal data: regular expressions propose spans, checksums confirm them and nearby
context words adjust their scores.

Everything is a column expression over one text, so a pass over the documents shuffles nothing
and stays inside the JVM. Spans are counted in code points, with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.expressions import bound, free_name

CONTEXT_CHARS = 40
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Whether an account number, letters counted as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        letter = code >= 65
        number = F.when(letter, code - 55).otherwise(code - 48)
        return (rest * F.when(letter, 100).otherwise(10) + number) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("[A-Z0-9]"), F.lit(0)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Detector:
    """``pattern`` proposes, ``confirm`` checks one match; ``likely`` tells cheaply whether a
    text can hold any match. A span needs a score of ``least``: ``score``, plus ``context`` if
    a word of ``near`` stands close to it."""

    kind: str
    likely: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str
    context: float = 0.1
    least: float = 0.0


# Repetitions are possessive and matches start where a run of their characters starts (or where
# the last match ended): the same matches, found in linear time on any text.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "mail|contact|write|kontakt|correo|courriel",
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}"),
        0.6,
        r"\bip\b|address|host|server|login|adresse",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){12}",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value)),
        0.8,
        "card|visa|master|credit|karte|carte|tarjeta",
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        0.7,
        "phone|call|tel|mobile|fax|anruf",
    ),
    Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        _mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Three groups of digits mean little by themselves, so a word nearby has to say what they are.
    Detector(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        0.3,
        r"\bssn\b|social security|tax id|passport",
        context=0.5,
        least=0.6,
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, detector: Detector) -> Column:
    """The confirmed matches of one detector in order of their starts."""
    empty = F.array().cast(SPAN_TYPE)

    def located(matches: Column, gaps: Column) -> Column:
        # gaps[i] is the text between match i - 1 and match i
        def place(done: Column, at: Column) -> Column:
            start = done["end"] + F.length(F.get(gaps, at))
            end = start + F.length(F.get(matches, at))
            here = F.struct(F.get(matches, at).alias("value"), start.alias("start"), end.alias("end"))
            return F.struct(
                end.alias("end"),
                F.when(detector.confirm(F.get(matches, at)), F.concat(done["found"], F.array(here)))
                .otherwise(done["found"])
                .alias("found"),
            )

        nothing = F.struct(
            F.lit(0).alias("end"),
            F.array().cast("array<struct<value:string,start:int,end:int>>").alias("found"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(matches) - 1), nothing, place, lambda done: done["found"]
        )

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.substr(text, before + 1, span["end"] - before + CONTEXT_CHARS)
        near = F.replace(around, span["value"], F.lit(" ")).rlike(f"(?i){detector.near}")
        score = F.when(near, detector.score + detector.context).otherwise(detector.score)
        return F.struct(
            F.lit(detector.kind).alias("kind"), span["start"].alias("start"),
            span["end"].alias("end"), score.alias("score"),
        )

    pattern = F.lit(detector.pattern)
    found = bound(
        F.struct(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
            F.split(text, detector.pattern, -1).alias("gaps"),
        ),
        lambda parts: F.when(
            F.size(parts["matches"]) > 0, located(parts["matches"], parts["gaps"])
        ),
    )
    spans = F.filter(F.transform(found, scored), lambda span: span["score"] >= detector.least)
    return F.when(text.rlike(detector.likely), F.coalesce(spans.cast(SPAN_TYPE), empty)).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All spans of a text, by kind in the order of ``DETECTORS`` and then by start.

    Kinds are searched separately, so their spans may overlap. A null text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(whole, detector) for detector in DETECTORS])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``<kind>``."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        clean = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        label = F.concat(F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["parts"], F.array(clean, label))).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(
        ordered, start, cut,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_data``, the spans found in each text.

    Every row is kept as it is. A column of that name that exists already stays, and the new
    one gets an underscore before its name.
    """
    name = free_name(documents.columns, "personal_data")
    return documents.withColumn(name, personal_spans(F.col(text_column)))
