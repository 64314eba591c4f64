"""String helpers for alert text and the comma-separated id lists in alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    split,
    substring,
    transform,
    when,
)

# Every character with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip whitespace from both ends. Spark's `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text to `max_length` code points for display, or return null if it is empty."""
    return substring(null_if_empty(text), 1, max_length)


def split_list(ids: Column) -> Column:
    """Split a comma-separated list and strip each item, keeping empty items and duplicates."""
    return transform(split(ids, ","), strip)


def parse_distinct_ids(ids: Column) -> Column:
    """Return the distinct non-empty ids in a comma-separated list."""
    return array_remove(array_distinct(split_list(ids)), "")
