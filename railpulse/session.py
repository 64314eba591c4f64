"""Spark session helpers: session creation, temporary config overrides and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default, INT96, has no Parquet statistics, which prevents data skipping on timestamps.
MICROSECOND_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SESSION_DEFAULTS = {
    **MICROSECOND_TIMESTAMP_CONF,
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Results do not depend on them."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(options or {})}.items()))
    return SparkSession.builder.appName("railpulse").config(conf=conf).getOrCreate()


# Stack of values to restore per (session, option), one for each active `session_options` block.
_previous_conf_values: dict[tuple[int, str], list[str | None]] = {}
_options_lock = Lock()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options and restore the previous values on exit.

    Concurrent threads may set an option to the same value; the last to exit restores the original.
    """
    with _options_lock:
        for key, value in options.items():
            _previous_conf_values.setdefault((id(spark), key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _options_lock:
            for key in options:
                previous_value = _previous_conf_values[id(spark), key].pop()
                if not _previous_conf_values[id(spark), key]:
                    del _previous_conf_values[id(spark), key]
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
