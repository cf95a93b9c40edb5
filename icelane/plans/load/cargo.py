"""Load reported annual cargo totals into the shipping table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.method import EDITION_TIMESTAMP, POLAR, TOTAL
from icelane.operators.constraints import split_valid
from icelane.operators.keyed import get_latest_records
from icelane.operators.layout import conform
from icelane.operators.skew import lookup_join
from icelane.plans.datasets import is_scored_cargo
from icelane.session import run_concurrently
from icelane.sources.catalog import CARGO_REPORTS, SHIPPING_STATS, STRING
from icelane.sources.filesystem import Location
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import Source, read_table
from icelane.sources.writers import upsert_rows

CARGO_REJECTS = TableSpec(
    "cargo_rejects", (*CARGO_REPORTS.fields, Field("rule", STRING))
)

REPORT_KEY = ("corridor_id", "year")
PRECEDENCE_COLUMNS = tuple(field.name for field in SHIPPING_STATS.precedence)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each corridor and year, breaking ties by highest id."""
    return get_latest_records(reports, REPORT_KEY, PRECEDENCE_COLUMNS)


def to_shipping_rows(reports: DataFrame, run_time: datetime) -> DataFrame:
    """Label valid reports as total polar cargo and conform them to the shipping table schema."""
    labelled = reports.withColumns({"cargo_type": F.lit(TOTAL), "route": F.lit(POLAR)})
    return conform(labelled, SHIPPING_STATS, run_time)


def drop_stale_reports(store: Store, reports: DataFrame) -> DataFrame:
    """Drop reports that are older than the report already stored for the same key."""
    batch_keys = reports.select(*REPORT_KEY).distinct()
    stored = (
        store.table(SHIPPING_STATS)
        .read_with_precedence(batch_keys)
        .filter(is_scored_cargo())
    )
    stored_versions = stored.select(
        *REPORT_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("winner")
    )
    is_current = F.isnull("winner") | (F.struct(*PRECEDENCE_COLUMNS) >= F.col("winner"))
    return (
        lookup_join(reports, stored_versions, REPORT_KEY)
        .filter(is_current)
        .drop("winner")
    )


def load_cargo_reports(store: Store, reports: DataFrame, run_time: datetime) -> int:
    """Quarantine invalid reports, upsert the latest valid ones and return the merged row count."""
    valid, rejected = split_valid(reports, SHIPPING_STATS)
    batch = to_shipping_rows(get_latest_reports(valid), run_time)
    table = store.table(SHIPPING_STATS)
    merged_count, _ = run_concurrently(
        store.spark,
        [
            lambda: upsert_rows(table, batch, run_time),
            lambda: store.table(CARGO_REJECTS).replace(rejected),
        ],
    )
    return merged_count


def cargo_load(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Validate the cargo reports and upsert them into the shipping table.

    Reports with no corridor or year, or with a volume too large to store, are quarantined. The
    latest valid report per corridor and year sets the volume and source, even if they are null.
    An existing row keeps its vessel count and first load time, and is never overwritten by a
    report older than the one it was loaded or streamed from. Returns the full table.
    """
    store = Store(spark, store_root, source)
    load_cargo_reports(store, read_table(spark, source, CARGO_REPORTS), run_time)
    return store.table(SHIPPING_STATS).read()
