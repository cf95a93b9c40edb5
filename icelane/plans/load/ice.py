"""Load the ice feed and produce its related reports and exports."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.csv_text import normalize_column_name
from icelane.method import EDITION_TIMESTAMP
from icelane.operators.constraints import split_valid
from icelane.operators.keyed import union_all
from icelane.session import run_concurrently
from icelane.sources import ice_feed
from icelane.sources.catalog import (
    BIGINT,
    ICE_EXTENT,
    ICE_FILES,
    ICE_SOURCE,
    INT,
    STRING,
)
from icelane.sources.csv_files import read_csv, write_csv
from icelane.sources.filesystem import Location, materialize, new_working_folder
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import Source, read_table
from icelane.sources.writers import upsert_rows

log = logging.getLogger(__name__)

# Rejected input with the rejection reason. A null line number means the whole file was skipped.
ICE_REJECTS = TableSpec(
    "ice_rejects",
    (
        Field("file_id", BIGINT),
        Field("line_no", INT),
        Field("reason", STRING),
        Field("line", STRING),
    ),
)
ICE_LINE_REJECTS = TableSpec("ice_line_rejects", ICE_REJECTS.fields)

EXPORT_FOLDER = "ice_export"
MEASURE_COLUMNS = ("extent_mkm2", "anomaly_mkm2")


class UnreadableFeedError(OSError):
    """Raised when the ice files table itself is corrupt, rather than individual files in it."""


def _read_feed_lines(spark: SparkSession, source: Source) -> DataFrame:
    return ice_feed.parse_lines(read_table(spark, source, ICE_FILES))


def _to_export_rows(lines: DataFrame) -> DataFrame:
    return ice_feed.filter_valid_records(lines).selectExpr(
        "year",
        "month",
        "region",
        "extent AS extent_mkm2",
        f"'{ICE_SOURCE}' AS source",
        "anomaly AS anomaly_mkm2",
    )


def split_valid_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into those that pass and those that fail the ice table's constraints."""
    records = ice_feed.filter_valid_records(lines).select(
        *ICE_EXTENT.key, *MEASURE_COLUMNS, *ice_feed.PRECEDENCE_COLUMNS
    )
    return split_valid(records, ICE_EXTENT)


def _quarantine_rejects(store: Store, lines: DataFrame, rejected: DataFrame) -> None:
    skipped_files = ice_feed.summarize_files(lines).filter("status != 'ok'")
    null_line_sql = "string(NULL) AS line"
    reject_dfs = [
        ice_feed.filter_rejected_lines(lines),
        skipped_files.selectExpr(
            "file_id", "int(NULL) AS line_no", "status AS reason", null_line_sql
        ),
        rejected.selectExpr("file_id", "line_no", "rule AS reason", null_line_sql),
    ]
    table = store.table(ICE_REJECTS)
    table.replace(union_all(reject_dfs))
    for reason, file_count in (
        table.read().filter("line_no IS NULL").groupBy("reason").count().collect()
    ):
        log.warning(
            "skipped %d ice files (%s); see %s", file_count, reason, table.location
        )


def _parse_and_materialize(files: DataFrame) -> DataFrame:
    try:
        return materialize(
            ice_feed.with_anomalies(ice_feed.parse_lines(files)), "ice-lines"
        )
    except Py4JJavaError as error:
        if "[FAILED_READ_FILE" in str(error):
            raise UnreadableFeedError("the ice feed cannot be read") from error
        raise


def load_ice_files(store: Store, files: DataFrame, run_time: datetime) -> int:
    """Parse the files once, then upsert, export and quarantine. Return the merged row count.

    Existing rows get the new extent, anomaly and load time but keep their source. If there are no
    valid records, the ice table and the previous export are left unchanged.
    """
    lines = _parse_and_materialize(files)
    valid, rejected = split_valid_records(lines)

    def upsert_records() -> int:
        batch = ice_feed.newest_records(valid).drop(*ice_feed.PRECEDENCE_COLUMNS)
        return upsert_rows(store.table(ICE_EXTENT), batch, run_time)

    def export_records() -> None:
        if valid.isEmpty():
            log.error("the ice feed holds no usable record; nothing is loaded")
        else:
            write_csv(_to_export_rows(lines), store.path(EXPORT_FOLDER))

    return run_concurrently(
        store.spark,
        [
            upsert_records,
            export_records,
            lambda: _quarantine_rejects(store, lines, rejected),
        ],
    )[0]


def ice_load(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Parse the raw monthly ice files, add anomalies, and upsert them into the ice table.

    Records are deduplicated by region, year and month, keeping the latest fetch. Cleaned records
    are also exported as CSV, and rejected input goes to `ice_rejects`. Returns the full table.
    """
    store = Store(spark, store_root, source)
    load_ice_files(store, read_table(spark, source, ICE_FILES), run_time)
    return store.table(ICE_EXTENT).read()


def ice_csv_export(
    spark: SparkSession, source: Source, folder: Location | None = None
) -> DataFrame:
    """Export all cleaned records with unrounded anomalies as CSV, then read the export back."""
    folder = folder or new_working_folder(spark, EXPORT_FOLDER)
    export_rows = _to_export_rows(
        ice_feed.with_anomalies(_read_feed_lines(spark, source))
    )
    write_csv(export_rows, folder)
    return read_csv(spark, folder, export_rows.schema)


def ice_line_rejects(
    spark: SparkSession, source: Source, store_root: Location | None = None
) -> DataFrame:
    """Quarantine every invalid data line with its file, line number and rejection reason."""
    quarantine = Store(spark, store_root).table(ICE_LINE_REJECTS)
    quarantine.replace(ice_feed.filter_rejected_lines(_read_feed_lines(spark, source)))
    return quarantine.read()


def ice_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each file's parse status, detected columns, and data line and valid record counts."""
    return ice_feed.summarize_files(_read_feed_lines(spark, source)).select(
        "file_id",
        "status",
        normalize_column_name(F.col("year_header")).alias("year_column"),
        normalize_column_name(F.col("extent_header")).alias("extent_column"),
        "data_lines",
        "records",
    )


def ice_revision_report(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the load and count the new, unchanged and revised extents for each region."""
    records = ice_feed.filter_valid_records(
        ice_feed.with_anomalies(_read_feed_lines(spark, source))
    )
    incoming = records.selectExpr(
        *ICE_EXTENT.key, *ice_feed.PRECEDENCE_COLUMNS, "extent_mkm2 AS fed"
    )
    stored = read_table(spark, source, ICE_EXTENT).selectExpr(
        *ICE_EXTENT.key, "extent_mkm2 AS stored", "true AS known"
    )
    return (
        ice_feed.newest_records(incoming)
        .join(stored, list(ICE_EXTENT.key), "left")
        .groupBy("region")
        .agg(
            F.expr("count_if(known IS NULL) AS n_new"),
            F.expr("count_if(fed = stored) AS n_same"),
            F.expr("count_if(known AND fed IS DISTINCT FROM stored) AS n_revised"),
            F.expr("max(abs(fed - stored)) AS largest_change"),
        )
    )
