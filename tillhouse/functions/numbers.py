"""Expressions for money, sums and ratios, with consistent handling of nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
SCORE_DECIMALS = 6


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Return ``sum_or_zero`` as an exact decimal wide enough for table-level totals."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_score(score: Column | str) -> Column:
    """Round a score so that floating-point error does not affect threshold checks or rankings."""
    return F.round(score, SCORE_DECIMALS)
