"""Money columns.

Payments arrive as integral cents. Staging turns them into currency units by a true
division by 100 without rounding. Totals are summed as ``DECIMAL(38, scale)`` (the
units value cast to decimal recovers its cents exactly) and turned into double only at
the end, so a total is the exact decimal sum rounded once, independent of summation
order. Plain double sums differ in their last bits with the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(cents: Column | str, per_unit: int = 100) -> Column:
    """Cents as currency units: true division, no rounding; NULL stays NULL."""
    return _col(cents).cast("double") / F.lit(float(per_unit))


def money_total(units: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact decimal sum of an amount with ``scale`` decimals; NULL when nothing is summed.

    Partial totals are decimals and can be summed again exactly.
    """
    return F.sum(_col(units).cast(f"decimal(38,{scale})"))


def units_from_total(total: Column | str) -> Column:
    """An exact decimal total as double, rounded once."""
    return _col(total).cast("double")


def exact_money_sum(units: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact sum of an amount, given as double."""
    return units_from_total(money_total(units, scale))


def conditional_amount(method: Column | str, amount: Column | str, literal: str) -> Column:
    """``amount`` when ``method`` equals ``literal`` exactly (case and spaces count), else 0.

    A NULL method is not equal to anything and gives 0; a matching NULL amount stays NULL,
    so a sum over only such rows is NULL.
    """
    return F.when(_col(method) == F.lit(literal), _col(amount)).otherwise(F.lit(0))
