"""Tests for output locations, overwrite protection and atomic publishing."""

import pytest
from pyspark.errors import PySparkException

from railpulse.folders import Folder, Journal
from railpulse.jobs.publish import publish_reports, get_published_folder
from railpulse.scratch import materialize, scratch_scope, get_shared_folder
from railpulse.session import run_in_parallel, session_options
from railpulse.sources.warehouse import Warehouse
from tests.stopping import stopped_at


def test_rejects_target_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish_reports(Folder(spark, tmp_path), {"report": spark.range(1)})
    with pytest.raises(FileExistsError):
        Warehouse(spark, tmp_path)
    assert (tmp_path / "report/notes.txt").read_text() == "keep me"


def test_materialized_results_remain_in_shared_folder_until_scope_exit(spark):
    with scratch_scope():
        file = Folder(spark, materialize(spark.range(3), "numbers").inputFiles()[0])
        assert file.exists() and file.uri.startswith(get_shared_folder(spark).uri)
    assert not file.exists()


def test_session_options_are_restored_on_error(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    with pytest.raises(KeyError), session_options(
        spark, {"spark.sql.session.timeZone": "UTC"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.session.timeZone") == original_timezone


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]


def test_failed_report_preserves_published_reports(spark, folder):
    publish_reports(folder, {"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(2).filter(
        "assert_true(id < 0, 'made up for the test') IS NULL"
    )
    with pytest.raises(PySparkException, match="made up for the test"):
        publish_reports(folder, {"first": spark.range(2), "second": failing_df})
    assert spark.read.parquet(f"{get_published_folder(folder)}/[fs]*").count() == 2


@pytest.mark.parametrize(
    ("step", "size"),
    [
        ((Folder, "write", 2), 1),
        ((Journal, "append"), 1),
        ((Journal, "append", 1, True), 5),
    ],
)
def test_publish_is_atomic_on_crash_at_any_step(spark, folder, step, size):
    publish_reports(folder, {"first": spark.range(1), "second": spark.range(1)})
    with stopped_at(*step):
        publish_reports(folder, {"first": spark.range(5), "second": spark.range(5)})
    for name in ("first", "second"):
        assert (
            spark.read.parquet(f"{get_published_folder(folder)}/{name}").count() == size
        )
