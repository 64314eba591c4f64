"""On-time rules and delay classification. Delays are in seconds, negative when early.

There are two on-time rules, which give different results. The dashboard's lenient rule treats null
delays and all early arrivals as on time. The snapshot explorer's strict rule excludes null delays
and allows one minute early or late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit

from railpulse.functions.numbers import coalesce_zero, round_ratio, truncated_div

ON_TIME_SEC = 60
MAJOR_DELAY_SEC = 300

# Dashboard delay categories in ascending severity, with their inclusive upper bounds in seconds.
DELAY_CATEGORIES = {
    "Early/On-Time": 0,
    "0-1 min": 60,
    "1-3 min": 180,
    "3-5 min": 300,
    "5-10 min": 600,
    "10+ min": None,
}


def is_on_time(delay: Column) -> Column:
    """Apply the lenient on-time rule. Never returns null."""
    return coalesce_zero(delay) <= ON_TIME_SEC


def is_punctual(delay: Column) -> Column:
    """Apply the strict on-time rule. Returns null for a null delay."""
    return delay.between(-ON_TIME_SEC, ON_TIME_SEC)


def is_early(delay: Column) -> Column:
    return delay < -ON_TIME_SEC


def is_delayed(delay: Column) -> Column:
    return delay > ON_TIME_SEC


def is_major_delay(delay: Column) -> Column:
    return delay > MAJOR_DELAY_SEC


def punctuality_conditions(delay: Column) -> dict[str, Column]:
    """Return the explorer's four bands in display order. A non-null delay matches exactly one."""
    return {
        "on_time": is_punctual(delay),
        "minor_delay": is_delayed(delay) & ~is_major_delay(delay),
        "major_delay": is_major_delay(delay),
        "early": is_early(delay),
    }


def delay_severity(delay: Column) -> Column:
    """Return the 1-based index of a delay's category. Null delays map to 1."""
    bounds = [bound for bound in DELAY_CATEGORIES.values() if bound is not None]
    return sum(((coalesce_zero(delay) > bound).cast("int") for bound in bounds), lit(1))


def delay_category(severity: Column) -> Column:
    """Return the category label for a severity."""
    return element_at(lit(list(DELAY_CATEGORIES)), severity)


def mean_minutes(total_sec: Column, count: Column) -> Column:
    """Return the mean delay in minutes to two decimal places, or null if `count` is 0."""
    return round_ratio(total_sec, count * 60, 2)


def whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, truncating toward zero: 119 gives 1.0 and -119 gives -1.0."""
    return truncated_div(seconds, 60).cast("double")
