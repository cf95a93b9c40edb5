"""End-to-end load: prepare the tables, then load the ice, cargo and route feeds in order."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from icelane.method import EDITION_TIMESTAMP
from icelane.operators.keyed import union_all
from icelane.plans.load.cargo import load_cargo_reports
from icelane.plans.load.ice import UnreadableFeedError, load_ice_files
from icelane.plans.load.routes import load_route_quotes
from icelane.plans.load.schema import prepare_tables
from icelane.sources.catalog import (
    CARGO_REPORTS,
    ICE_EXTENT,
    ICE_FILES,
    ROUTE_ECONOMICS,
    ROUTE_QUOTES,
    SHIPPING_STATS,
)
from icelane.sources.filesystem import Location
from icelane.sources.store import Store
from icelane.sources.tables import Source, has_table, read_table

log = logging.getLogger(__name__)

LOADED_TABLES = (ICE_EXTENT, SHIPPING_STATS, ROUTE_ECONOMICS)


def _load_ice_if_readable(store: Store, feeds: Source, run_time: datetime) -> int:
    if not has_table(store.spark, feeds, ICE_FILES):
        log.error("no ice feed was delivered; going on with the other feeds")
        return 0
    try:
        return load_ice_files(
            store, read_table(store.spark, feeds, ICE_FILES), run_time
        )
    except UnreadableFeedError:
        log.exception("the ice feed cannot be read; going on with the other feeds")
        return 0


def load_feeds(store: Store, feeds: Source, run_time: datetime) -> dict[str, int]:
    """Load the three feeds into prepared tables and return the loaded row count per table.

    Each load is atomic and idempotent, so an interrupted run can safely be
    restarted.
    """
    reports = read_table(store.spark, feeds, CARGO_REPORTS)
    quotes = read_table(store.spark, feeds, ROUTE_QUOTES)
    return {
        ICE_EXTENT.name: _load_ice_if_readable(store, feeds, run_time),
        SHIPPING_STATS.name: load_cargo_reports(store, reports, run_time),
        ROUTE_ECONOMICS.name: load_route_quotes(store, quotes, run_time),
    }


def _reconcile_row_counts(
    table_name: str, before: DataFrame, after: DataFrame, loaded_count: int
) -> DataFrame:
    """Reconcile a table's row counts. Loaded rows that were not inserted count as matched."""
    row_counts = (
        before.selectExpr("true AS old")
        .unionByName(after.selectExpr("false AS old"))
        .selectExpr("count_if(old) AS rows_before", "count_if(NOT old) AS rows_after")
    )
    deleted_sql = "rows_before" if table_name == ROUTE_ECONOMICS.name else "0L"
    inserted_sql = f"(rows_after - rows_before + {deleted_sql})"
    return row_counts.selectExpr(
        f"'{table_name}' AS table_name",
        "rows_before",
        f"{inserted_sql} AS rows_inserted",
        f"{loaded_count} - {inserted_sql} AS rows_matched",
        f"{deleted_sql} AS rows_deleted",
        "rows_after",
    )


def load_all(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Load all feeds and return the inserted, matched and deleted row counts for each table."""
    store = Store(spark, store_root, source)
    prepare_tables(store, run_time)
    before = store.snapshot(LOADED_TABLES)
    loaded_counts = load_feeds(store, source, run_time)
    after = store.snapshot(LOADED_TABLES)
    return union_all(
        _reconcile_row_counts(name, before[name], after[name], loaded_counts[name])
        for name in loaded_counts
    )
