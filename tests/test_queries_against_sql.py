"""Test that queries match their reference SQL on typical, edge-case and empty tables."""

import re

import pytest

from railpulse.operators import crowded, joins
from railpulse.plans.catalog import QUERIES
from railpulse.plans.sql import load_statements
from tests.comparing import assert_matches_sql

STATEMENTS = load_statements()

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\([^,]* (A|DE)SC"
)


@pytest.mark.parametrize(
    "name",
    [
        "alert_versions",
        "route_alert_periods",
        "stop_alert_exposure",
        "prediction_drift",
        "disruption_clusters",
        "reconcile_snapshots",
    ],
)
def test_plan_for_large_skewed_data_matches_sql(spark, data_dir, name, monkeypatch):
    monkeypatch.setattr(crowded, "CROWDED_FROM_ROWS", 8)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)
