"""Date columns derived from timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp as written (no zone shift for TIMESTAMP_NTZ); NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def derive_dates(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add one date column per timestamp column: ``{new_name: timestamp_column}``."""
    return df.withColumns({name: calendar_date(src) for name, src in mapping.items()})
