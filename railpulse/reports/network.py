"""Graph reports on the observed network: connectivity, travel times and disruption clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from railpulse.functions.delays import is_major_delay
from railpulse.functions.times import (
    MICROS_PER_MINUTE,
    ingestion_date,
    micros_between,
    seconds_between,
    time_bucket,
)
from railpulse.operators.crowded import SkewAwareLookup
from railpulse.operators.filters import filter_not_null
from railpulse.operators.graph import find_shortest_paths, connected_components
from railpulse.operators.ordered import cumulative_counts, percentile
from railpulse.reports.running import build_segments
from railpulse.scratch import materialize

DISRUPTION_WINDOW = 10 * MICROS_PER_MINUTE


def stop_network_components(trips: DataFrame) -> DataFrame:
    """Find the connected components of stops, allowing transfers between routes.

    Linking each stop to one anchor stop per route gives the same components as linking all pairs.
    """
    route_stops = materialize(
        filter_not_null(trips, "stop_id").select("route_id", "stop_id").distinct(),
        "served",
    )
    anchors = (
        filter_not_null(route_stops, "route_id")
        .groupBy("route_id")
        .agg(F.min("stop_id").alias("anchor"))
    )
    edges = SkewAwareLookup(anchors, ["route_id"], route_stops).join(
        route_stops, "stop_id", "left"
    )
    # Count each route only at its anchor stop, so it is counted exactly once in its component.
    nodes = edges.groupBy(col("stop_id").alias("node")).agg(
        count_if(col("stop_id") == col("anchor")).alias("routes")
    )
    node_components = connected_components(
        nodes, edges.select("stop_id", "anchor").toDF("a", "b")
    )
    return _with_component_metrics(
        node_components,
        F.min("node").alias("network"),
        count("*").alias("network_stops"),
        F.sum("routes").alias("network_routes"),
    ).select(col("node").alias("stop_id"), "network", "network_stops", "network_routes")


def fastest_travel_times(trips: DataFrame, origin: str) -> DataFrame:
    """Find the shortest time from `origin` to each reachable stop, using median segment times."""
    segments = build_segments(trips, "arrival_time").select(
        col("from_stop").alias("source"),
        col("to_stop").alias("target"),
        seconds_between("before", "after").alias("ride_sec"),
    )
    edges = (
        cumulative_counts(
            segments.filter(col("ride_sec") >= 1), ["source", "target"], "ride_sec"
        )
        .groupBy("source", "target")
        .agg(percentile("ride_sec", 50).alias("link_cost"))
    )
    return find_shortest_paths(edges, origin).toDF("stop_id", "travel_sec", "hops")


def disruption_clusters(trips: DataFrame) -> DataFrame:
    """Transitively cluster runs that had major delays at the same stop within ten minutes."""
    bucket = time_bucket("arrival_time", DISRUPTION_WINDOW).alias("slot")
    run_node = struct("ingestion_date", "trip_id").alias("node")
    delayed_visits = (
        filter_not_null(trips, "trip_id", "stop_id", "arrival_time")
        .filter(is_major_delay(col("arrival_delay")))
        .groupBy("stop_id", bucket, ingestion_date(), "trip_id")
        .agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"))
        .select("stop_id", "slot", run_node, "first", "last")
    )
    delayed_visits = materialize(delayed_visits, "calls")
    node_components = connected_components(
        delayed_visits.select("node").distinct(),
        _build_disruption_edges(delayed_visits),
    )
    return _with_component_metrics(
        node_components, F.min("node").alias("least"), count("*").alias("cluster_runs")
    ).select(
        "node.*",
        col("least.ingestion_date").alias("cluster_date"),
        col("least.trip_id").alias("cluster_trip"),
        "cluster_runs",
    )


def _build_disruption_edges(visits: DataFrame) -> DataFrame:
    """Build about one edge per stop visit, giving the same components as all pairs in the window.

    Each time bucket spans `DISRUPTION_WINDOW`, so all runs in a stop's bucket can link to one
    anchor run. Adjacent buckets need a single edge if their closest visits are within the window.
    """
    buckets = visits.groupBy("stop_id", "slot").agg(
        F.min("node").alias("anchor"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    buckets = materialize(buckets, "slots")
    next_buckets = buckets.select(
        "stop_id",
        (col("slot") - 1).alias("slot"),
        col("anchor").alias("next_anchor"),
        col("first").alias("next_first"),
    )
    intra_bucket_edges = (
        SkewAwareLookup(buckets, ["stop_id", "slot"], visits)
        .join(visits, "node")
        .select("node", "anchor")
    )
    cross_bucket_edges = (
        buckets.join(next_buckets, ["stop_id", "slot"])
        .filter(micros_between("last", "next_first") <= DISRUPTION_WINDOW)
        .select("anchor", "next_anchor")
    )
    return intra_bucket_edges.union(cross_bucket_edges).toDF("a", "b")


def _with_component_metrics(nodes: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add per-component aggregates to each node.

    Uses a skew-aware join instead of a window, because one component may hold most of the nodes.
    """
    component_metrics = materialize(
        nodes.groupBy("component").agg(*agg_exprs), "figures"
    )
    return SkewAwareLookup(component_metrics, ["component"], nodes).join(
        nodes, spread_by="node"
    )
