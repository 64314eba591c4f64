import random
import sys
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, explode, lit, when

from railpulse.functions import delays, numbers, text, times
from railpulse.operators.exact_sums import exact_sums, rounded_quotient
from tests.building import rows


def evaluate(spark, *columns):
    return rows(
        spark.range(1).select([c.alias(f"c{i}") for i, c in enumerate(columns)])
    )[0]


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_round_ratio_matches_exact_decimal_rounding(spark, mode):
    pairs_df = spark.range(-3000, 3000).withColumn(
        "divisor", explode(lit([7, 8, 200, 600]))
    )
    ratio = numbers.round_ratio(col("id"), col("divisor"), 2, mode == ROUND_HALF_EVEN)
    for dividend, divisor, result in rows(pairs_df.withColumn("ratio", ratio)):
        assert result == float(
            (Decimal(dividend) / divisor).quantize(Decimal("0.01"), mode)
        )


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, numbers.percent(lit(0), lit(0))) == (None,)


@pytest.mark.parametrize(
    ("values", "mean"), [([0.1, 0.2, 0.15], 0.2), ([1e300, 1.0], 5e299), ([None], None)]
)
def test_mean_of_doubles(spark, values, mean):
    df = spark.range(1).select(explode(lit(values).cast("array<double>")).alias("x"))
    rounded = when(col("count") > 0, rounded_quotient(col("total"), col("count"), 1))
    assert rows(exact_sums(df, col("x")).select(rounded)) == [(mean,)]


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_mean_of_doubles_uses_full_precision(spark, mode):
    rng = random.Random(5)
    pool = [
        0.0,
        0.005,
        0.015,
        0.25,
        10.125,
        10.1250000001,
        20.25,
        1e-300,
        5e-324,
        7e9 + 0.01,
        1e22,
    ]
    groups = [
        [x * rng.choice([1, -1]) for x in rng.choices(pool, k=n)]
        for n in [1, 2, 3] * 60
    ]
    groups.append([1e300, 0.375, -1e300])
    values = [(n, x) for n, group in enumerate(groups) for x in group]
    df = spark.createDataFrame(values, "n int, x double")
    mean = rounded_quotient(col("total"), col("count"), 2, mode == ROUND_HALF_EVEN)
    with localcontext(prec=800):
        for n, result in rows(exact_sums(df, col("x"), "n").select("n", mean)):
            exact = sum(Decimal(repr(x)) for x in groups[n]) / len(groups[n])
            assert result == float(exact.quantize(Decimal("0.01"), mode)), groups[n]


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [-1, -1000, 999, 2**62 - 1, 1 - 2**62]
    results = evaluate(spark, *(numbers.floor_div(lit(v), 1000) for v in values))
    assert results == tuple(value // 1000 for value in values)


def test_whole_minutes_truncates_toward_zero(spark):
    assert evaluate(spark, *(delays.whole_minutes(lit(s)) for s in (119, -119))) == (
        1.0,
        -1.0,
    )


def test_date_parts_use_utc_for_pre_epoch_timestamps(spark):
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc))
    extractors = (
        times.utc_date,
        times.utc_hour,
        times.utc_weekday,
        times.format_minute,
    )
    results = evaluate(spark, *(extract(timestamp) for extract in extractors))
    assert results == (date(1969, 12, 31), 23, 3, "1969-12-31 23:59")


def test_local_time_skips_an_hour_at_dst_start(spark):
    dst_start = datetime(2026, 3, 29, 1, tzinfo=timezone.utc)
    timestamps = [lit(dst_start - timedelta(microseconds=1)), lit(dst_start)]
    hours = [
        times.utc_hour(times.to_local_time(ts, "Europe/Berlin")) for ts in timestamps
    ]
    assert evaluate(spark, *hours) == (1, 3)


def test_naive_datetime_is_treated_as_utc():
    assert times.as_utc(datetime(2026, 1, 1)) == datetime(
        2026, 1, 1, tzinfo=timezone.utc
    )


def test_whitespace_matches_unicode_definition():
    spaces = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()}
    assert set(text.WHITESPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_splits_lists_into_trimmed_items_or_distinct_ids(spark):
    ids = lit("\t01\xa0,, 0 2\n,01,")
    assert evaluate(spark, text.split_list(ids), text.parse_distinct_ids(ids)) == (
        ["01", "", "0 2", "01", ""],
        ["01", "0 2"],
    )
