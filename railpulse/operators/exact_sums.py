"""Sum doubles without precision loss so that their mean can be rounded exactly.

Each double is read from its decimal string as an integer times a power of ten. No decimal type
covers the full exponent range, so a sum is stored as a map from exponent to integer coefficient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform_values,
    try_add,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

_BIG_INTEGER_TYPE = "decimal(38,0)"


def exact_sums(df: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Return `count`, exact `total`, `least` and `greatest` per key. Expects finite doubles."""
    exponent, digits = _split_exponent_and_digits(col("value"))
    values_df = df.select(*keys, value.alias("value")).filter("value IS NOT NULL")
    partial_sums_df = values_df.groupBy(*keys, exponent.alias("power")).agg(
        count("*").alias("count"),
        F.sum(digits).alias("digits"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return partial_sums_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        map_from_entries(collect_list(struct("power", "digits"))).alias("total"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )


def to_exact_total(value: Column) -> Column:
    """Convert a double to the map representation used for exact totals."""
    return when(value.isNotNull(), create_map(*_split_exponent_and_digits(value)))


def rounded_quotient(
    total: Column, divisor: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide an exact total by a positive integer, rounding ties away from zero or to even.

    A quotient of over 30 digits has no decimal places left to round and is returned as a plain double.
    """
    half_unit_factor = 2 * 10**scale

    def get_scaled_digits(exponent: Column) -> Column:
        return zeroifnull(total[exponent]) * half_unit_factor

    def propagate_carry(acc: Column, exponent: Column) -> Column:
        position_sum = acc["carry"] + get_scaled_digits(exponent)
        digit = pmod(position_sum, lit(10))
        return _carry_struct(
            (position_sum - digit) / 10, acc["has_rest"] | (digit != 0)
        )

    def append_digits(acc: Column, exponent: Column) -> Column:
        return try_add(try_multiply(acc, lit(10)), get_scaled_digits(exponent))

    def divide_and_round(fraction: Column) -> Column:
        integer_exponents = sequence(
            greatest(array_max(map_keys(total)), lit(0)), lit(0)
        )
        integer_part = aggregate(
            integer_exponents, lit(0).cast(_BIG_INTEGER_TYPE), append_digits
        )
        numerator = try_add(integer_part, fraction["carry"] + divisor)
        remainder = pmod(numerator, 2 * divisor)
        half_up = try_divide(numerator - remainder, 2 * divisor).cast(_BIG_INTEGER_TYPE)
        tie_rounds_down = half_up % 2 != 0 if half_even else half_up <= 0
        unscaled_value = half_up - (
            tie_rounds_down & (remainder == 0) & ~fraction["has_rest"]
        ).cast("int")
        return _to_double(unscaled_value, lit(-scale))

    fraction_exponents = sequence(least(array_min(map_keys(total)), lit(-1)), lit(-1))
    rounded = aggregate(
        fraction_exponents,
        _carry_struct(lit(0), lit(False)),
        propagate_carry,
        divide_and_round,
    )
    terms = transform_values(
        total, lambda exponent, digits: _to_double(digits, exponent) / divisor
    )
    return coalesce(
        rounded, aggregate(map_values(terms), lit(0.0), lambda acc, x: acc + x)
    )


def _to_double(digits: Column, exponent: Column) -> Column:
    return concat(digits.cast("string"), lit("E"), exponent.cast("string")).cast(
        "double"
    )


def _carry_struct(carry: Column, has_remainder: Column) -> Column:
    return struct(
        carry.cast(_BIG_INTEGER_TYPE).alias("carry"), has_remainder.alias("has_rest")
    )


def _split_exponent_and_digits(value: Column) -> tuple[Column, Column]:
    parts = split(value.cast("string"), "E")
    decimal_places = length(substring_index(parts[0], ".", -1))
    exponent = zeroifnull(get(parts, 1).cast("int")) - decimal_places
    return exponent, replace(parts[0], lit("."), lit("")).cast(_BIG_INTEGER_TYPE)
