"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import cache, cached_property
from types import SimpleNamespace

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railpulse.operators.frames import create_empty_df
from railpulse.session import session_options

OWNERSHIP_MARKER = "_railpulse"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which file listing uses one task per core instead of one per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        # Checking a glob path for streaming sink metadata only logs a misleading stack trace.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }
    return session_options(spark, options)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Iterable[object], **options: object
) -> DataFrame:
    """Read Parquet paths without glob expansion. Return an empty DataFrame if none are given."""
    patterns = [escape_glob(str(path)) for path in paths]
    if not patterns:
        return create_empty_df(spark, schema)
    with batched_listing(spark):
        return spark.read.schema(schema).options(**options).parquet(*patterns)


@cache
def _get_jvm_helpers(jvm: JVMView) -> SimpleNamespace:
    """Return JVM helpers, cached across all folders because class lookups are slow."""
    return SimpleNamespace(
        path=getattr(jvm, "org.apache.hadoop.fs.Path"),
        paths_of=getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths,
        as_sequence=getattr(jvm, "scala.Predef").genericWrapArray,
    )


class Folder:
    """A path on any file system that Spark can write to. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._java = _get_jvm_helpers(spark._jvm)
        hadoop_path = self._java.path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Folder:
        return _ChildFolder(self, name)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def _path(self) -> JavaObject:
        return self._java.path(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM, because a Py4J call per entry costs more than listing it.
        paths = self._java.as_sequence(
            self._java.paths_of(self._fs.listStatus(self._path))
        )
        return sorted(
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite this Parquet table and read it back. The parent needs an ownership marker."""
        if not (self / "..").is_claimed():
            raise PermissionError(f"{self} is not inside a folder written by railpulse")
        df.write.mode("overwrite").parquet(self.uri)
        return read_parquet(self.spark, df.schema, [self])

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def settle(self, name: str, text: str) -> str:
        """Return a small file's contents, first creating it with `text` if it does not exist."""
        if not (self / name).exists():
            self.write_text(name, text)
        return self.read_text(name)

    def touch(self, name: str) -> None:
        self._fs.createNewFile((self / name)._path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def is_claimed(self) -> bool:
        return (self / OWNERSHIP_MARKER).exists()

    def claim(self) -> Folder:
        """Add the ownership marker, raising an error if the folder is unmarked and not empty.

        Every operation that overwrites data with Spark calls this first, so a mistyped target
        path cannot cause data loss.
        """
        if not self.is_claimed():
            if self.names():
                raise FileExistsError(
                    f"{self} is not empty and was not written by railpulse"
                )
            self.touch(OWNERSHIP_MARKER)
        return self


class _ChildFolder(Folder):
    def __init__(self, parent: Folder, name: str):
        self.spark = parent.spark
        self._java = parent._java
        self._fs = parent._fs
        self.uri = f"{parent.uri.removesuffix('/')}/{name}"


class ManagedFolder(_ChildFolder):
    """A new folder with a unique generated name. The library only deletes folders of this type."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class Journal:
    """An append-only log of small, atomic JSON entries numbered from 0. Never lists its folder."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def __len__(self) -> int:
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def append(self, entry: dict) -> None:
        self._folder.write_text(f"{len(self):09d}", json.dumps(entry))

    def since(self, start_index: int) -> list[dict]:
        return [self._read(index) for index in range(start_index, len(self))]

    def last(self) -> dict | None:
        length = len(self)
        return self._read(length - 1) if length else None

    def _lacks(self, index: int) -> bool:
        return not (self._folder / f"{index:09d}").exists()

    def _read(self, index: int) -> dict:
        return json.loads(self._folder.read_text(f"{index:09d}"))
