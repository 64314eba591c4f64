"""Jobs that compute a set of reports and publish each as a Parquet table named after it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from railpulse.feeds import FEEDS
from railpulse.folders import Folder, Journal, ManagedFolder
from railpulse.operators.filters import LOOKBACK_DAYS, validate_lookback
from railpulse.operators.frames import with_label_columns, union_all
from railpulse.reports import snapshot
from railpulse.reports.dashboard import build_panels
from railpulse.scratch import scratch_scope
from railpulse.session import run_in_parallel
from railpulse.sources.raw import RawSource, Snapshot, run_snapshot_report

log = logging.getLogger(__name__)

VERSION_LOG_DIR = "_switches"

# Maps each panel to its source report and the expressions for item, row count and mean delay.
PANEL_ITEMS = {
    "overview": ("system_overview", ["'all'", "total_records", "avg_delay_minutes"]),
    "routes": ("route_on_time", ["route_id", "total_trips", "avg_delay_minutes"]),
    "hours": ("hourly_arrivals", ["string(hour)", "trip_count", "avg_delay"]),
    "categories": ("category_delays", ["delay_category", "count", "avg_delay"]),
    "stops": ("route_stop_detail", ["stop_id", "visits", "avg_delay"]),
    "route_list": ("route_list", ["route_id", "bigint(NULL)", "double(NULL)"]),
}


def publish_reports(
    folder: Folder, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically publish a new version of the reports and return the written tables.

    Each version is written to a new folder and then committed, so `get_published_folder` always
    returns a complete set. Old versions remain available to readers until manually removed.
    """
    version = ManagedFolder(folder.claim(), "reports")
    try:
        version.claim()
        tables = run_in_parallel(
            folder.spark, lambda n: (version / n).write(reports[n]), reports
        )
    except Exception:
        version.remove()
        raise
    Journal(folder / VERSION_LOG_DIR).append({"folder": version.name})
    log.info("published in %s", version)
    return dict(zip(reports, tables))


def get_published_folder(folder: Folder) -> Folder:
    """Return the latest published version's folder, with a Parquet table named for each report."""
    latest_entry = Journal(folder / VERSION_LOG_DIR).last()
    if latest_entry is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return folder / latest_entry["folder"]


def refresh_dashboard(
    history: DataFrame,
    folder: Folder,
    route_id: str,
    as_of: datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish every dashboard panel and return `records` and `avg_delay` for each panel item.

    All panels use the same cutoff and table state: the files already listed by `history`.
    """
    validate_lookback(days)
    with scratch_scope():
        panels = publish_reports(folder, build_panels(history, as_of, days, route_id))
    return union_all(
        with_label_columns(
            panels[report].selectExpr(exprs).toDF("item", "records", "avg_delay"),
            panel=panel,
        )
        for panel, (report, exprs) in PANEL_ITEMS.items()
    )


def publish_snapshot_reports(source: RawSource, folder: Folder) -> DataFrame:
    """Publish reports for each feed's latest file and return their counts by section and item.

    Reports that depend on a missing feed are published empty to avoid serving stale results.
    """
    latest_snapshots = run_in_parallel(source.spark, source.newest, FEEDS)
    for feed, feed_snapshot in zip(FEEDS, latest_snapshots):
        if not feed_snapshot.exists:
            log.warning("there is no %s file to explore", feed.name)
    reports = publish_reports(folder, _build_explorer_reports(*latest_snapshots))

    def unpivot_metrics(report: str, *columns: str) -> DataFrame:
        return reports[report].unpivot([], list(columns), "item", "amount")

    sections = {
        "profile": unpivot_metrics(
            "snapshot_profile", "total_updates", "unique_trips", "unique_routes"
        ),
        "active_trips": reports["active_trips_by_route"],
        "bands": reports["punctuality_bands"].select("band", "count"),
        "alerts": unpivot_metrics("alert_total", "total_alerts"),
        "alert_routes": reports["alerts_by_route"],
        "quality": unpivot_metrics(
            "data_completeness", "with_delay", "with_arrival_time"
        ),
    }
    return union_all(
        with_label_columns(df.toDF("item", "amount"), section=name)
        for name, df in sections.items()
    )


def _build_explorer_reports(trips: Snapshot, alerts: Snapshot) -> dict[str, DataFrame]:
    completeness = run_snapshot_report(snapshot.data_completeness, trips)
    return {
        "snapshot_profile": run_snapshot_report(snapshot.snapshot_profile, trips),
        "active_trips_by_route": run_snapshot_report(
            snapshot.active_trips_by_route, trips
        ),
        "delay_stats": run_snapshot_report(snapshot.delay_stats, trips),
        "punctuality_bands": run_snapshot_report(snapshot.punctuality_bands, trips),
        "snapshot_worst_routes": run_snapshot_report(
            snapshot.snapshot_worst_routes, trips
        ),
        "alert_total": run_snapshot_report(snapshot.alert_total, alerts),
        "alert_digest": run_snapshot_report(snapshot.alert_digest, alerts),
        "alerts_by_route": run_snapshot_report(snapshot.alerts_by_route, alerts),
        "system_summary": run_snapshot_report(snapshot.system_summary, trips, alerts),
        "data_completeness": completeness if alerts.exists else completeness.limit(0),
    }
