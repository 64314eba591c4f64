"""Test generic operators against brute-force results, using broadcast and sort-merge joins."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from railpulse.functions.times import MICROS_PER_MINUTE
from railpulse.operators import crowded, graph, joins
from railpulse.operators.ordered import (
    with_running_max,
    sessionize,
    cumulative_counts,
    number_rows,
    percentile,
    time_block,
    with_next_value,
)
from railpulse.operators.periods import join_periods, merge_intervals
from tests.building import at, collect_multiset, rows


@pytest.fixture
def large_lookups(monkeypatch):
    """Treat every lookup as too large to broadcast and lower the skew threshold to 40 rows."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(graph, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(crowded, "CROWDED_FROM_ROWS", 40)


@pytest.fixture(params=["broadcast", "merge"])
def either_join(request):
    if request.param == "merge":
        request.getfixturevalue("large_lookups")


@pytest.fixture(params=["blocks", "whole keys"])
def block_of(request):
    return time_block if request.param == "blocks" else lambda time_col: None


def make_df(spark, column_names: str, data):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*data))), names=column_names.split())
    )


def test_broadcasts_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        spark.range(100).join(
            joins.with_join_hint(spark.range(row_count)), "id"
        ).explain()
        assert strategy in capsys.readouterr().out


@pytest.mark.parametrize(
    "shape", ["{}", "binary({})", "struct(id, {})", "array(null, {})"]
)
def test_broadcasts_only_within_byte_limit(spark, monkeypatch, shape):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for width, should_fit in ((10, True), (400, False)):
        value_expr = shape.format(f"if(id > 0, repeat('x', {width}), null)")
        assert (
            joins.fits_broadcast(spark.range(4).selectExpr(f"{value_expr} AS value"))
            == should_fit
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_plain_join(spark, large_lookups, how):
    key_expr = "int(CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN null ELSE id END) AS key"
    left_df = spark.range(600).selectExpr(key_expr, "id")
    lookup_df = spark.range(300).selectExpr("nullif(id div 2, 7) AS key", "id AS value")
    joined_df = crowded.SkewAwareLookup(lookup_df, ["key"], left_df).join(
        left_df, "id", how
    )
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "null"])
def test_lookup_spreads_hot_key_across_partitions(
    spark, large_lookups, many_tasks, hot
):
    left_df = spark.range(60_000).selectExpr(f"if(id % 2 = 0, {hot}, id) AS key", "id")
    lookup_df = spark.range(60_000).toDF("key")
    joined_df = crowded.SkewAwareLookup(lookup_df, ["key"], left_df).join(
        left_df, "id", "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 3


def test_row_numbers_are_contiguous_across_partitions(spark, many_tasks):
    keys_df = spark.range(5000).select(xxhash64("id").alias("key"))
    numbered_rows = sorted(rows(number_rows(keys_df, "key", "position", "total")))
    assert [row[1:] for row in numbered_rows] == [(n + 1, 5000) for n in range(5000)]


def test_group_max_uses_broadcast_join_for_skewed_keys(spark, monkeypatch, capsys):
    monkeypatch.setattr(crowded, "CROWDED_FROM_ROWS", 100)
    data = [("crowded", n % 7) for n in range(300)] + [("a", 1), ("a", 9), ("b", None)]
    result_df = crowded.with_group_max(
        make_df(spark, "key x", data), ["key"], col("x"), "top"
    )
    max_by_key = {"crowded": 6, "a": 9, "b": None}
    assert collect_multiset(result_df) == Counter(
        (key, x, max_by_key[key]) for key, x in data
    )
    result_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_running_max_propagates_across_blocks_and_gaps(spark, block_of):
    rng = random.Random(1)
    minutes = sorted(rng.sample(range(3000), 400))
    values = [m + rng.randrange(300) if rng.random() < 0.05 else None for m in minutes]
    points = [("k", at(minutes=m), value) for m, value in zip(minutes, values)]
    series_df = make_df(spark, "key time value", points)
    expected = accumulate(
        values, lambda acc, x: max(acc, x, key=lambda v: -1 if v is None else v)
    )
    actual = sorted(
        rows(with_running_max(series_df, ["key"], "time", "value", block_of("time")))
    )
    assert [row[2] for row in actual] == list(expected)


def test_sessions_span_blocks_and_end_on_state_change_or_gap(spark, block_of):
    rng = random.Random(4)
    polls = [
        (m, rng.choice("aaaab")) for m in sorted(rng.sample(range(0, 9000, 5), 700))
    ]
    expected = []
    for minute, state in polls:
        if (
            expected
            and expected[-1][0] == state
            and at(minutes=minute - 30) <= expected[-1][2]
        ):
            expected[-1] = (
                state,
                expected[-1][1],
                at(minutes=minute),
                expected[-1][3] + 1,
            )
        else:
            expected.append((state, at(minutes=minute), at(minutes=minute), 1))
    series_df = make_df(
        spark, "key start state n", [("k", at(minutes=m), s, 1) for m, s in polls]
    )
    series_df = series_df.withColumn("end", col("start"))
    sessions_df = sessionize(
        series_df,
        ["key"],
        "start",
        "end",
        block_of("start"),
        {"n": F.sum},
        "state",
        30 * MICROS_PER_MINUTE,
    )
    assert rows(sessions_df.orderBy("start"), "state", "start", "end", "n") == expected


def test_next_value_spans_multi_row_single_row_and_empty_blocks(spark):
    positions = [1, 2, 3, 4, 9, 10, 35, 70, 71]
    series_df = make_df(spark, "key place", [("k", position) for position in positions])
    result_df = with_next_value(
        series_df, ["key"], "place", "place", block=floor(col("place") / 10)
    )
    assert sorted(rows(result_df, "place", "next")) == list(
        zip(positions, [*positions[1:], None])
    )


def test_percentiles_are_exact_over_wide_value_range(spark):
    rng = random.Random(5)
    values = sorted(
        rng.choices([rng.randrange(-400_000, 400_000) for _ in range(300)], k=1001)
    )
    counts_df = cumulative_counts(
        make_df(spark, "key x", [("k", x) for x in values]), ["key"], "x"
    )
    percentiles_df = counts_df.agg(
        *(percentile("x", p).alias(f"p{p}") for p in (1, 50, 99, 100))
    )
    assert rows(percentiles_df) == [
        (values[10], values[500], values[990], values[1000])
    ]


def test_merges_overlapping_and_adjacent_intervals(spark, block_of):
    rng = random.Random(2)
    spans = [
        (s, s + rng.choice([1, 1, 2, 5, 70])) for s in rng.choices(range(1500), k=120)
    ]
    covered_hours = {hour for start, end in spans for hour in range(start, end)}
    starts = [at(hours=h) for h in sorted(covered_hours) if h - 1 not in covered_hours]
    ends = [
        at(hours=h + 1) for h in sorted(covered_hours) if h + 1 not in covered_hours
    ]
    intervals_df = make_df(
        spark, "key start end", [("k", at(hours=s), at(hours=e)) for s, e in spans]
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], "start", "end", block_of("start")
    )
    assert sorted(rows(merged_df, "start", "end")) == list(zip(starts, ends))


def test_range_join_matches_periods_of_any_length(spark, either_join):
    far_past, far_future = (
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1900, 9999)
    )
    periods = [("a", at(hours=h), at(hours=h, minutes=90)) for h in range(0, 300, 3)]
    periods += [("a", at(days=20), far_future), ("b", far_past, far_future)]
    events = [(key, at(minutes=m)) for key in "abc" for m in range(-90, 40_000, 90)]
    joined_df = join_periods(
        make_df(spark, "key time", events),
        make_df(spark, "key period_start period_end", periods),
        "key",
        "time",
        "left",
    )
    assert sorted(rows(joined_df, "key", "time", "period_start")) == [
        (
            key,
            time,
            next((s for k, s, e in periods if k == key and s <= time < e), None),
        )
        for key, time in events
    ]


def test_connected_components_of_chain_star_and_isolated_nodes(spark, either_join):
    chain, star = range(300), range(300, 400)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(n, 350) for n in star]
        + [(400, 400), (5, 4)]
    )
    nodes_df = spark.range(402).toDF("node")
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        graph.connected_components(nodes_df, make_df(spark, "a b", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {400},
        {401},
    ]


def test_shortest_paths_minimize_cost_then_hops(spark, either_join):
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(12)]
    edges += [("n0", "n12", 13), ("n0", "n3", 3)]
    edges += [("n5", "n0", 1), ("n5", "n5", 1), ("far", "n0", 1)]
    paths_df = graph.find_shortest_paths(
        make_df(spark, "source target link_cost", edges), "n0"
    )
    assert set(rows(paths_df)) == {
        (f"n{n}", n, n if n < 3 else n - 2) for n in range(13)
    }
