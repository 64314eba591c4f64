"""The end-to-end daily warehouse maintenance job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from railpulse.feeds import TRIP_UPDATES
from railpulse.folders import Folder
from railpulse.functions.times import as_utc
from railpulse.jobs import maintenance
from railpulse.jobs.load import validate_feed_files
from railpulse.jobs.publish import refresh_dashboard
from railpulse.jobs.summaries import get_warehouse_rollup
from railpulse.operators.filters import LOOKBACK_DAYS, validate_lookback
from railpulse.operators.polls import Polls, collect_ingestion_dates
from railpulse.reports.raw_files import reconcile_snapshots
from railpulse.scratch import materialize, scratch_scope
from railpulse.sources.raw import RawSource
from railpulse.sources.warehouse import Warehouse


def run_daily_maintenance(
    source: RawSource,
    warehouse: Warehouse,
    dashboard_folder: Folder,
    route_id: str,
    as_of: datetime | None = None,
    load_ts: datetime | None = None,
    retention_days: int = maintenance.RETENTION_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Merge the raw trip snapshots, expire old rows, update the rollup and publish the dashboard.

    Each step derives its remaining work from persisted state, so an interrupted run can simply be
    restarted, and unchanged snapshots are not rewritten. Returns the rollup.
    """
    as_of = as_utc(as_of)
    table = warehouse.table(TRIP_UPDATES)
    cutoff = maintenance.retention_cutoff(as_of, retention_days)
    validate_lookback(lookback_days)
    table.recover()
    with scratch_scope():
        validated = validate_feed_files(
            warehouse, source, TRIP_UPDATES, load_ts, strict
        )
        unexpired_df = validated.accepted.filter(col("ingestion_ts") >= lit(cutoff))
        incoming_df = materialize(unexpired_df, "delivered")
        changed = Polls(
            reconcile_snapshots(incoming_df, table.read()).filter("status != 'equal'")
        )
        # Purge leftover copies first: once the table changes, a rerun can't tell what was replaced.
        for table_copy in warehouse.leftovers(TRIP_UPDATES):
            table_copy.recover()
            if stale_days := collect_ingestion_dates(
                changed.rows_in(table_copy.read(changed.days))
            ):
                table_copy.rewrite(stale_days, changed.other_rows_in)
        maintenance.replace_snapshots(
            table, changed.rows_in(incoming_df), changed, validated.load_id
        )
        maintenance.expire(warehouse, TRIP_UPDATES, cutoff)
        rollup = get_warehouse_rollup(warehouse)
        rollup.catch_up(table)
    refresh_dashboard(table.read(), dashboard_folder, route_id, as_of, lookback_days)
    return rollup.read()
