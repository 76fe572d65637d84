"""Column expressions for parsing CSV text lines with built-in Spark functions.

Rules: fields split on commas outside double quotes; a quoted field loses its quotes and
doubled inner quotes become one; an odd number of quote characters is an unclosed
quote. Typed fields are validated after trimming spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode byte-order mark, as it appears at the start of a UTF-8 file.
BOM = "\ufeff"

# A field with the comma before it: plain characters and quoted parts, taken without
# backtracking, so that long lines need neither deep recursion nor repeated scans.
FIELD = r',(?:[^",]++|"[^"]*+(?:"|\z))*+'


def strip_line_end(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(
        no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


def is_blank(text: Column) -> Column:
    """Empty or white-space-only text."""
    return F.regexp_like(text, F.lit(r"^\s*$"))


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def split_fields(text: Column) -> Column:
    """Fields of a line, quotes not yet removed; trailing empty fields are kept."""
    led = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(0))
    return F.transform(led, lambda field: F.substring(field, 2, 1 << 30))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes of a quoted field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def empty_to_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None)).otherwise(field)


def parse_long(field: Column) -> Column:
    """Signed 64-bit decimal integer after trimming spaces; NULL if not one (or empty)."""
    t = F.trim(field)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?[0-9]+\z")), t.try_cast("bigint"))


def parse_date(field: Column) -> Column:
    """A real calendar date in ``yyyy-MM-dd`` form after trimming spaces; NULL otherwise."""
    t = F.trim(field)
    return F.when(
        F.regexp_like(t, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")),
        F.try_to_date(t, "yyyy-MM-dd"),
    )
