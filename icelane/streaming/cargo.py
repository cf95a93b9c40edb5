"""Streaming jobs for the cargo feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from icelane.method import EDITION_TIMESTAMP, SCORED_YEARS, YearRange
from icelane.operators.constraints import split_valid
from icelane.plans.load.cargo import (
    CARGO_REJECTS,
    PRECEDENCE_COLUMNS,
    REPORT_KEY,
    to_shipping_rows,
    get_latest_reports,
)
from icelane.plans.scoring.components import trade_scores
from icelane.session import run_concurrently
from icelane.sources.catalog import (
    BIGINT,
    CARGO_REPORTS,
    DOUBLE,
    SHIPPING_STATS,
    VOLUME_TYPE,
)
from icelane.sources.filesystem import Location, WorkingTable
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_time_range_filter,
    read_feed_stream,
    run_stream,
)

# True if the volume's integer digits fit the shipping table's decimal type; false for NaN.
_IS_VOLUME_IN_RANGE = (
    f"abs(volume_mt) < {10 ** (VOLUME_TYPE.precision - VOLUME_TYPE.scale)}"
)

_DAILY_COUNT_COLUMNS = ("deliveries", "reports", "unusable")


def _sum_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
    )


LIVE_TRADE_INDEX = TableSpec(
    "live_trade_index",
    (
        *CARGO_REPORTS.pick(*REPORT_KEY, "volume_mt", *PRECEDENCE_COLUMNS),
        Field("trade_index", DOUBLE),
    ),
    key=REPORT_KEY,
)

SEEN_REPORTS = TableSpec(
    "seen_reports",
    CARGO_REPORTS.pick("report_id", "reported_at"),
    cluster_by=("reported_at", "report_id"),
)

FEED_HEALTH = TableSpec(
    "cargo_feed_health",
    (
        Field("report_date", DateType()),
        *(Field(name, BIGINT) for name in _DAILY_COUNT_COLUMNS),
    ),
    key=("report_date",),
    merge=_sum_by_day,
)


def stream_cargo_load(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Upsert incoming reports into the shipping table; older reports never overwrite newer ones.

    Micro-batches do not read existing rows. Each appends its latest reports with their timestamps,
    which the table uses to resolve conflicts on read.
    """
    store = Store(spark, store_root, folder)
    shipping = store.table(SHIPPING_STATS)
    rejects = store.table(CARGO_REJECTS)
    shipping.adopt()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid(batch_df, SHIPPING_STATS)
        latest_df = to_shipping_rows(get_latest_reports(valid_df), run_time)
        run_concurrently(
            spark,
            [
                lambda: shipping.add(latest_df, batch_id),
                lambda: rejects.add(rejected_df, batch_id),
            ],
        )

    feed_df = read_feed_stream(spark, folder, CARGO_REPORTS, pace)
    run_stream(feed_df, store, SHIPPING_STATS.name, upsert_batch, pace)
    return shipping.read_or_empty()


def stream_trade_index(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
    years: YearRange = SCORED_YEARS,
) -> DataFrame:
    """Update the trade index incrementally: a report recomputes all years of its corridor only.

    Spark's state store holds the latest report for each corridor and year, so micro-batches do not
    read existing rows.
    """
    store = Store(spark, store_root)
    table = store.table(LIVE_TRADE_INDEX)
    valid_df = (
        read_feed_stream(spark, folder, CARGO_REPORTS, pace)
        .filter(years.holds())
        .filter(f"corridor_id IS NOT NULL AND {_IS_VOLUME_IN_RANGE}")
    )

    def latest_report(year: int) -> Column:
        return F.max(
            F.when(
                F.col("year") == year,
                F.struct(*PRECEDENCE_COLUMNS, "year", "volume_mt"),
            )
        )

    yearly_reports = F.array(*map(latest_report, range(years.first, years.last + 1)))
    latest_df = valid_df.groupBy("corridor_id").agg(
        F.array_compact(yearly_reports).alias("reports")
    )

    def update_trade_index(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already written batch: state only advances if the batch is computed.
        staged = WorkingTable(batch_df, "changed-corridors")
        scores = trade_scores(F.map_from_arrays("reports.year", "reports.volume_mt"))
        yearly_df = staged.rows.withColumn("scores", scores).select(
            "*", F.inline("reports")
        )
        table.add(yearly_df.withColumn("trade_index", F.expr("scores[year]")), batch_id)
        staged.release()

    run_stream(
        latest_df,
        store,
        LIVE_TRADE_INDEX.name,
        update_trade_index,
        pace,
        output_mode="update",
    )
    return table.read_or_empty().drop(*PRECEDENCE_COLUMNS)


def stream_feed_health(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deliveries, distinct reports and unusable reports by report date."""
    store = Store(spark, store_root)
    health = store.table(FEED_HEALTH)
    seen = store.table(SEEN_REPORTS)
    deliveries_df = read_feed_stream(spark, folder, CARGO_REPORTS, pace).selectExpr(
        *SEEN_REPORTS.columns,
        f"corridor_id IS NULL OR year IS NULL OR ({_IS_VOLUME_IN_RANGE}) IS NOT TRUE AS flawed",
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        time_filter = (
            batch_time_range_filter(batch_df, "reported_at")
            if seen.exists()
            else F.lit(True)
        )
        seen_df = (
            seen.read_or_empty()
            .filter(time_filter)
            .selectExpr("report_id", "true AS repeat")
        )
        reports_df = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .join(seen_df, "report_id", "left")
        )
        counts = reports_df.selectExpr(
            "date(reported_at) AS report_date",
            "count AS deliveries",
            "int(repeat IS NULL) AS reports",
            "int(repeat IS NULL AND flawed) AS unusable",
        )
        # Write the counts first, so that a replay cannot count its own reports as duplicates.
        health.add(_sum_by_day(counts), batch_id)
        seen.add(reports_df.filter("repeat IS NULL"), batch_id)

    run_stream(deliveries_df, store, FEED_HEALTH.name, update_counts, pace)
    return health.read_or_empty()
