"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from lakestrata.functions.dates import calendar_date, derive_dates
from lakestrata.functions.money import (
    cents_to_units,
    conditional_amount,
    exact_money_sum,
    money_total,
    units_from_total,
)

__all__ = [
    "calendar_date",
    "cents_to_units",
    "conditional_amount",
    "derive_dates",
    "exact_money_sum",
    "money_total",
    "units_from_total",
]
