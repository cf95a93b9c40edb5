"""Hadoop file system utilities, and working folders shared by all executors."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from icelane.session import is_local_mode

Location = str | os.PathLike

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join_path(location: Location, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([os.fspath(location).rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI that Spark's readers and writers resolve `location` to."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: Location) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def count_files(spark: SparkSession, folder: Location) -> int:
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getFileCount()


def walk(
    spark: SparkSession, folder: Location
) -> Iterator[tuple[list[str], str, int, int]]:
    """Yield (relative path parts, full path, size, mtime in ms) for each file under `folder`."""
    fs, root = _resolve(spark, folder)
    stack = [([], root)]
    while stack:
        parent_parts, parent = stack.pop()
        for status in fs.listStatus(parent):
            path = status.getPath()
            parts = [*parent_parts, path.getName()]
            if status.isDirectory():
                stack.append((parts, path))
            else:
                yield parts, path.toString(), status.getLen(), status.getModificationTime()


def size_in_bytes(spark: SparkSession, location: Location) -> int:
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def require_safe_to_overwrite(
    spark: SparkSession, folder: Location, suffix: str
) -> str:
    """Return `folder`, raising if it contains anything but Spark output files with `suffix`.

    Overwriting deletes a folder's contents first, so this guards against a mistyped path.
    """
    for name in list_names(spark, folder):
        is_part_file = name.startswith("part-") and name.endswith(suffix)
        if not (is_part_file or name in ("_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{folder} holds {name}, so it is not an earlier export"
            )
    return os.fspath(folder)


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the session's shared checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temp folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = _process_temp_folder()
    return join_path(base_dir, f"icelane-{label}-{uuid.uuid4().hex}")


@cache
def _process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="icelane-")


class WorkingTable:
    """A DataFrame materialized as Parquet in a new shared working folder.

    `rows` has truncated lineage, survives executor loss, and gives Spark size statistics for
    choosing a join strategy. The folder is deleted by `release`, or when the application exits.
    """

    def __init__(
        self, df: DataFrame, label: str, options: Mapping[str, str] | None = None
    ):
        spark = df.sparkSession
        folder = new_working_folder(spark, label)
        df.write.options(**options or {}).parquet(folder)
        self._system, self._path = _resolve(spark, folder)
        self._system.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(folder)

    def release(self) -> None:
        """Delete the backing files. Call this only once nothing will read `rows` again."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Return `df` backed by a `WorkingTable` that is kept until the application exits."""
    return WorkingTable(df, label).rows
