"""Scalar column helpers shared by facts, metrics and reports.

All are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def pct(a: str | Column, b: str | Column) -> Column:
    """100 × a / b as a double, NULL when b is 0 or NULL."""
    return F.try_divide(col(a).cast("double") * F.lit(100.0), col(b).cast("double"))


def decimal_pct(a: str | Column, b: str | Column) -> Column:
    """100 × a / b rounded half up to 2 places as decimal(18,2); NULL when b is 0.

    Computed in decimals, so a value like 89.375 rounds to 89.38 rather than
    to whatever its nearest double happens to round to.
    """
    num = col(a).cast("decimal(30,2)") * F.lit(100)
    return F.round(F.try_divide(num, col(b).cast("decimal(30,2)")), 2).cast(MONEY)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def count_if(cond: Column) -> Column:
    """Rows where the condition is true (NULL does not count)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def text_struct(columns: list[str]) -> Column:
    """Columns cast to text in order, for deterministic 'greatest row' choices."""
    return F.struct(*[F.col(c).cast("string").alias(c) for c in columns])


def first_date_in(c: str | Column) -> Column:
    """The first yyyy-MM-dd found in a string that is a real calendar date, else NULL."""
    return F.regexp_extract(col(c), r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
