from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from railpulse.folders import Folder
from railpulse.session import build_session, session_options
from railpulse.sources.warehouse import Warehouse
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            # Two attempts per task, so that retries can be tested.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional-hour UTC offset exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample network data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, samples, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(samples / "sf0.001")
    folder = tmp_path_factory.mktemp(request.param)
    awkward.write_tables(folder, empty=request.param == "empty")
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "output")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs keep multiple partitions."""
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
