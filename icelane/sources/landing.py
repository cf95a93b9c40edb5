"""Read raw ice files from the landing folder that a downloader writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.session import get_parallelism
from icelane.sources import filesystem, ice_feed
from icelane.sources.filesystem import Location

# Landed paths have the form `<region>/<file name>`. A downloader may prefix the file name with
# `<fetch id>__`, where the numeric id is unique across all regions.
_LANDED_PATH_PATTERN = r"([^/]*)/(?:(-?\d+)__)?([^/]*)\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _read_binary_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the non-empty files. Region folders that start with '_' need an explicit glob."""
    if not filesystem.exists(spark, folder):
        return create_seed_table(spark, [], _BINARY_FILE_SCHEMA)
    underscore_glob = filesystem.join_path(folder, "_*", "*")
    paths = [
        str(folder),
        *(
            [underscore_glob]
            if filesystem.has_glob_match(spark, underscore_glob)
            else []
        ),
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # Coalesce because the files are tiny, and Spark would launch a task for every few dozen.
    return reader.load(paths).coalesce(get_parallelism(spark))


def _is_hidden(path_parts: list[str]) -> bool:
    """Return whether `_read_binary_files` skips a file because of its name or a folder's name."""
    checked_parts = (
        path_parts[1:]
        if path_parts[0].startswith("_") and len(path_parts) > 1
        else path_parts
    )
    return any(
        part.startswith(("_", ".")) or part.endswith("._COPYING_")
        for part in checked_parts
    )


def _list_skipped_files(spark: SparkSession, folder: Location) -> DataFrame:
    """List the empty and hidden files that Spark skips. Non-empty hidden files get null content."""
    skipped_files = (
        {"path": path, "millis": mtime_ms, "length": size}
        for path_parts, path, size, mtime_ms in filesystem.walk(spark, folder)
        if not size or _is_hidden(path_parts)
    )
    return create_seed_table(
        spark, skipped_files, "path string, millis long, length long"
    ).selectExpr(
        "path",
        "timestamp_millis(millis) AS modificationTime",
        "length",
        "IF(length = 0, X'', NULL) AS content",
    )


def _to_feed_rows(files_df: DataFrame) -> DataFrame:
    region, fetch_id, file_name = (
        F.regexp_extract("path", _LANDED_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return files_df.select(
        F.coalesce(fetch_id.try_cast("long"), F.xxhash64("path")).alias("file_id"),
        region.alias("region"),
        file_name.alias("file_name"),
        F.expr("convert_timezone('UTC', modificationTime) AS fetched_at"),
        F.expr("string(content) AS body"),
    )


def read_landed_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Return one ice feed row per file under `folder`, or no rows if the folder does not exist.

    `fetched_at` is the file's modification time. `file_id` is its fetch id, or else a hash of its
    path. Empty and hidden files are included so that the load reports them.
    """
    files_df = _read_binary_files(spark, folder)
    if filesystem.exists(spark, folder) and files_df.count() < filesystem.count_files(
        spark, folder
    ):
        files_df = files_df.unionByName(_list_skipped_files(spark, folder))
    return _to_feed_rows(files_df)


def scan_landing_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Parse a folder of raw monthly files into typed records, using each file's own header.

    Unrecognized, empty and unusable files are skipped. Records are not deduplicated or rounded.
    """
    lines_df = ice_feed.parse_lines(_to_feed_rows(_read_binary_files(spark, folder)))
    return ice_feed.filter_valid_records(lines_df).selectExpr(
        "file_id", "year", "month", "extent AS extent_mkm2"
    )
