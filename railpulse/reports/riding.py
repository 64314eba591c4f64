"""Passenger experience reports: stopping patterns, ride times and transfers between routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from railpulse.functions.delays import is_delayed
from railpulse.functions.numbers import floor_div, sum_where
from railpulse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    ingestion_date,
    seconds_between,
)
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import (
    cumulative_counts,
    max_row_per_key,
    percentile,
    running_count,
)
from railpulse.operators.sizing import estimate_num_partitions, num_partitions_for_bytes
from railpulse.reports.running import RUN_KEY, filter_valid_stop_sequence
from railpulse.scratch import materialize

SHORTEST_CHANGE = 2 * MICROS_PER_MINUTE
LONGEST_CHANGE = 30 * MICROS_PER_MINUTE
# Partition each stop's timetable into time buckets of this size to spread hubs over many tasks.
TIMETABLE_BUCKET_SIZE = 2 * MICROS_PER_HOUR
# Join origins to destinations in stop_sequence blocks of this size to split very long runs.
DESTINATIONS_PER_BLOCK = 2048
# Approximate in-memory size of two stop ids, a ride time and its count.
BYTES_PER_RIDE = 80


def missed_connections(trips: DataFrame) -> DataFrame:
    """Count planned `connections` and how many were `missed`, per stop and route pair.

    An arrival's connection is the first departure on another route planned 2 to 30 minutes
    later. Scanning a stop's timetable in reverse only requires tracking the next departure and
    the first later one on a different route from it, which avoids a self-join.
    """
    bucket_window = Window.partitionBy("stop_id", "slot")
    reverse_window = bucket_window.orderBy(
        desc("planned"), isnull("departure"), desc("route_id")
    )
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_other_route = col("next.route_id") != col("route_id")
    other_route_departure = when(isnotnull("departure") & is_other_route, col("next"))
    connection = when(is_other_route, col("next")).otherwise(
        last(other_route_departure, True).over(lookahead_window)
    )
    planned_wait = col("connection.planned") - col("planned")
    return (
        _build_timetable(trips)
        .withColumn("next", last("departure", ignorenulls=True).over(lookahead_window))
        .withColumn("connection", connection)
        .filter(
            isnull("departure") & (planned_wait <= LONGEST_CHANGE - SHORTEST_CHANGE)
        )
        .groupBy(
            "stop_id",
            col("route_id").alias("from_route"),
            col("connection.route_id").alias("to_route"),
        )
        .agg(
            F.sum("trains").alias("connections"),
            sum_where(col("connection.time") < col("ready"), col("trains")).alias(
                "missed"
            ),
        )
    )


def _build_timetable(trips: DataFrame) -> DataFrame:
    """Return the earliest `departure` and arriving `trains` per stop, route and `planned` time.

    For arrivals, both the `planned` and the actual (`ready`) time include the minimum transfer time.
    A departure is replicated to the previous time bucket if an arrival there could connect to it.
    """

    def get_latest_update(event_type: str, offset_micros: int) -> Column:
        event_time = unix_micros(f"{event_type}_time") + offset_micros
        delay = col(f"{event_type}_delay").cast("long")
        update = struct("ingestion_ts", event_time.alias("time"), delay.alias("delay"))
        return F.max(when(event_time.isNotNull() & delay.isNotNull(), update))

    by_visit = filter_not_null(trips, "trip_id", "route_id", "stop_id").groupBy(
        "trip_id", "stop_id", "route_id", ingestion_date()
    )
    latest_updates = array(
        get_latest_update("arrival", SHORTEST_CHANGE), get_latest_update("departure", 0)
    )
    events = by_visit.agg(latest_updates.alias("both")).select(
        "*", posexplode("both").alias("kind", "event")
    )
    event_time = col("event.time")
    is_departure = col("kind") == 1
    planned_time = event_time - col("event.delay") * MICROS_PER_SECOND
    lookback = when(is_departure, LONGEST_CHANGE - SHORTEST_CHANGE).otherwise(0)
    buckets = sequence(
        *(
            floor_div(bound, TIMETABLE_BUCKET_SIZE)
            for bound in (planned_time - lookback, planned_time)
        )
    )
    timetable = (
        filter_not_null(events, "event")
        .withColumns(
            {
                "planned": planned_time,
                "ready": when(~is_departure, event_time),
                "slot": explode(buckets),
            }
        )
        .groupBy("stop_id", "slot", "planned", "route_id", "ready")
        .agg(count("*").alias("trains"), F.min(event_time).alias("time"))
    )
    departure = when(isnull("ready"), struct("planned", "route_id", "time"))
    return timetable.withColumn("departure", departure)


def ride_time_reliability(trips: DataFrame) -> DataFrame:
    """Compute p50, p95 and buffer time (p95 - p50) of direct rides per origin-destination pair."""
    visit_key = ["trip_id", "stop_sequence", "ingestion_date"]
    order_columns = ["ingestion_ts", "arrival_time", "departure_time", "stop_id"]
    updates = filter_valid_stop_sequence(filter_not_null(trips, "trip_id", "stop_id"))
    updates = updates.select(
        "trip_id", "stop_sequence", ingestion_date(), *order_columns
    )
    # Repartition first; otherwise each task would sort all the rows of its input files.
    updates = updates.repartition(estimate_num_partitions(updates), *visit_key)
    visits = materialize(max_row_per_key(updates, visit_key, order_columns), "calls")
    num_partitions = num_partitions_for_bytes(
        _estimate_max_rides(visits) * BYTES_PER_RIDE
    )
    rides = _build_origin_destination_pairs(visits, num_partitions)
    ride_sec = seconds_between("departure_time", "arrival_time")
    rides = rides.withColumn("seconds", ride_sec).filter(
        "boarding < stop_sequence AND seconds >= 1"
    )
    return (
        cumulative_counts(
            rides, ["from_stop", "to_stop"], "seconds", tasks=num_partitions
        )
        .groupBy("from_stop", "to_stop")
        .agg(
            F.sum("count").alias("rides"),
            percentile("seconds", 50).alias("p50_sec"),
            percentile("seconds", 95).alias("p95_sec"),
        )
        .withColumn("buffer_sec", col("p95_sec") - col("p50_sec"))
    )


def _estimate_max_rides(visits: DataFrame) -> int:
    """Return an upper bound on the number of rides, for sizing partitions.

    Spark sizes join partitions by input, but rides grow quadratically with a run's stop visits.
    """
    visit_counts = visits.groupBy(*RUN_KEY).agg(count("*").alias("calls"))
    return visit_counts.selectExpr("sum(calls * (calls + 1) div 2)").first()[0] or 0


def _build_origin_destination_pairs(visits: DataFrame, tasks: int) -> DataFrame:
    """Pair each stop visit with all later visits in its run. Callers must filter out extra pairs."""
    origins = visits.selectExpr(
        *RUN_KEY, "stop_sequence AS boarding", "stop_id AS from_stop", "departure_time"
    ).repartition(tasks, *RUN_KEY)
    destinations = visits.selectExpr(
        *RUN_KEY, "stop_sequence", "stop_id AS to_stop", "arrival_time"
    )
    if visits.filter(col("stop_sequence") >= DESTINATIONS_PER_BLOCK).isEmpty():
        return origins.join(destinations.repartition(tasks, *RUN_KEY), RUN_KEY)
    join_keys = [*RUN_KEY, "block"]
    block = floor_div(col("stop_sequence"), DESTINATIONS_PER_BLOCK)
    destinations = destinations.withColumn("block", block).repartition(
        tasks, *join_keys
    )
    block_ends = destinations.groupBy(join_keys).agg(
        F.max("stop_sequence").alias("end")
    )
    origins = origins.join(block_ends, RUN_KEY).filter("boarding < end")
    return origins.repartition(tasks, *join_keys).join(destinations, join_keys)


def route_line_profile(trips: DataFrame) -> DataFrame:
    """Rank each route's stopping patterns by frequency, with delay metrics per stop position."""
    visits = max_row_per_key(
        filter_valid_stop_sequence(
            filter_not_null(trips, "trip_id", "route_id", "stop_id")
        ),
        ["trip_id", "stop_sequence", "route_id", ingestion_date()],
        ["ingestion_ts", "arrival_delay", "stop_id"],
    )
    sorted_visits = sort_array(
        collect_list(struct("stop_sequence", "stop_id", "arrival_delay"))
    )
    runs = visits.groupBy(*RUN_KEY, "route_id").agg(sorted_visits.alias("calls"))
    # Use a hash of the stop list as the pattern key to avoid repeating the list for each position.
    runs = runs.withColumn("pattern", sha2(to_json("calls.stop_id"), 256))

    pattern_counts = runs.groupBy(
        "route_id", "pattern", col("calls.stop_id").alias("stops")
    ).count()
    negated_count = (-col("count")).alias("fewer_runs")
    pattern_ranks = running_count(
        pattern_counts.withColumn("order", struct(negated_count, "stops")).drop(
            "stops"
        ),
        ["route_id"],
        "order",
        block=struct(negated_count, F.slice("order.stops", 1, 2).alias("start")),
    ).selectExpr(
        "route_id", "pattern", "int(count_up_to) AS pattern_rank", "count AS runs"
    )

    delay = col("call.arrival_delay")
    position_metrics = (
        runs.select("route_id", "pattern", posexplode("calls").alias("place", "call"))
        .groupBy(
            "route_id", "pattern", (col("place") + 1).alias("position"), "call.stop_id"
        )
        .agg(
            avg(delay).alias("avg_delay_sec"),
            count_if(is_delayed(delay)).alias("delayed_arrivals"),
        )
    )
    metric_columns = "runs", "avg_delay_sec", "delayed_arrivals"
    return position_metrics.join(pattern_ranks, ["route_id", "pattern"]).select(
        "route_id", "pattern_rank", "position", "stop_id", *metric_columns
    )
