"""Tests for approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from railpulse.jobs.summaries import trip_sketches
from railpulse.plans import history
from railpulse.reports import estimates
from tests.building import NOW, rows
from tests.comparing import query_ground_truth


def assert_close(estimated, exact):
    assert estimated == (pytest.approx(exact, rel=0.05, abs=2) if exact else 0)


def test_daily_overview(spark, data_dir):
    exact = query_ground_truth("daily_distinct_ids", data_dir)
    estimated = sorted(rows(history.approx_daily_overview(spark, data_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        for pair in zip(actual[2:], expected[2:]):
            assert_close(*pair)


def test_rolling_trips(spark, data_dir):
    exact = query_ground_truth("rolling_distinct_trips", data_dir)
    estimated = sorted(rows(history.approx_rolling_trips(spark, data_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        for pair in zip(actual[3:], expected[3:]):
            assert_close(*pair)


def test_stop_percentiles(spark, data_dir):
    exact = query_ground_truth("sorted_stop_delays", data_dir)
    estimated = sorted(rows(history.approx_stop_percentiles(spark, data_dir)))
    for (stop, n, *values), (expected_stop, delays) in zip(
        estimated, exact, strict=True
    ):
        assert (stop, n) == (expected_stop, len(delays))
        for value, quantile in zip(values, (0.5, 0.9, 0.99)):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_high_cardinality_sketches_stay_small_and_merge_across_batches(spark, folder):
    def make_updates_df(start, end):
        return spark.range(start, end).select(
            lit(NOW).alias("ingestion_ts"),
            lit("01").alias("route_id"),
            col("id").cast("string").alias("trip_id"),
        )

    sketches = trip_sketches(folder)
    sketches.merge(make_updates_df(0, 300_000), "first")
    sketches.merge(make_updates_df(200_000, 500_000), "second")
    [(records, trips_7d)] = rows(
        estimates.approx_rolling_trips(sketches.read()), "records", "trips_7d"
    )
    assert records == 600_000
    assert_close(trips_7d, 500_000)
    assert len(rows(sketches.read(), "trip_sketch")[0][0]) < 17_000
