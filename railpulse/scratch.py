"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from railpulse.folders import Folder, ManagedFolder, read_parquet

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railpulse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders this thread creates in the block and remove them on exit."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared folder, removed when the `scratch_scope` (or else the application) exits."""
    folder = ManagedFolder(get_shared_folder(spark), label)
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    Unlike caching, this truncates the lineage, survives executor loss and gives Spark accurate
    size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(folder.uri)
    return read_parquet(df.sparkSession, df.schema, [folder])
