"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return: what separates words.
WORD_SEPARATORS = " \t\n\x0b\x0c\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_array(text: Column) -> Column:
    """The words of a text in order; none for a null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(WORD_SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores put before it until no column is called that."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name
