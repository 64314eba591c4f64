"""Exact division and rounding.

Published metrics are rounded from their exact value. Floating-point division would push values
such as -4.945 to the wrong side of a rounding tie, with results varying between runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    pmod,
    try_divide,
    when,
)

# Dividing these types keeps 17 decimal places, enough to distinguish any ratio from a rounding tie.
_DIVIDEND = "decimal(21,0)"
_DIVISOR = "decimal(16,0)"


def truncated_div(value: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return truncated_div(value - pmod(value, lit(divisor)), divisor)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(value) < float("inf"), value)


def coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, or return 0 if none match."""
    return coalesce_zero(F.sum(when(condition, value)))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Aggregate several integer columns into a single sum, treating nulls as 0."""
    return F.sum(sum(coalesce_zero(column).cast("long") for column in columns))


def round_ratio(
    dividend: Column, divisor: Column, scale: int, half_even: bool = False
) -> Column:
    """Round the exact quotient of integers, ties away from zero or to even; null on divisor 0."""
    round_fn = bround if half_even else F.round
    quotient = try_divide(dividend.cast(_DIVIDEND), divisor.cast(_DIVISOR))
    return round_fn(quotient, scale).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return a percentage from 0 to 100 to one decimal place, or null if `total` is 0."""
    return round_ratio(part * 100, total, 1)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
