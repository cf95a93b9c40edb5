"""Structured Streaming jobs for the ice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.method import YearRange
from icelane.operators.skew import salted_lookup_join
from icelane.plans.datasets import read_ice_observations, mean_extent
from icelane.plans.load.ice import MEASURE_COLUMNS, split_valid_records
from icelane.sources import ice_feed
from icelane.sources.catalog import DOUBLE, ICE_EXTENT, ICE_FILES, INT
from icelane.sources.filesystem import Location, materialize
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.streaming.runner import AVAILABLE_NOW, Pace, read_feed_stream, run_stream

# Each row stores its source metadata, so a late-arriving older fetch cannot overwrite it.
LIVE_ICE = TableSpec(
    "live_ice",
    (
        *ICE_EXTENT.pick(*ICE_EXTENT.key, *MEASURE_COLUMNS),
        *ICE_FILES.pick("file_id", "fetched_at"),
        Field("line_no", INT),
    ),
    key=ICE_EXTENT.key,
    merge=ice_feed.newest_records,
)

ICE_ALERTS = TableSpec(
    "ice_alerts",
    (
        *ICE_FILES.pick("file_id", "region"),
        *ICE_EXTENT.pick("year", "month"),
        Field("extent_mkm2", DOUBLE),
        Field("z_score", DOUBLE),
    ),
)

RECENT_YEARS = YearRange(2014, 2023)


def stream_ice_load(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming files into the monthly ice table, including late and revised files."""
    store = Store(spark, store_root)
    table = store.table(LIVE_ICE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, _ = split_valid_records(
            ice_feed.with_anomalies(ice_feed.parse_lines(batch_df))
        )
        table.add(ice_feed.newest_records(valid_df), batch_id)

    run_stream(
        read_feed_stream(spark, folder, ICE_FILES, pace),
        store,
        LIVE_ICE.name,
        upsert_batch,
        pace,
    )
    return table.read_or_empty().drop("fetched_at", "line_no")


def stream_ice_alerts(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
    recent: YearRange = RECENT_YEARS,
    min_values: int = 8,
    max_z: float = 2.0,
) -> DataFrame:
    """Flag incoming readings after the `recent` baseline years whose absolute z-score exceeds `max_z`.

    The baseline for a region and month requires at least `min_values` stored extents with nonzero
    variance.
    """
    store = Store(spark, store_root, folder)
    baseline_df = materialize(
        read_ice_observations(spark, store.snapshot([ICE_EXTENT]))
        .filter(recent.holds())
        .groupBy("region", "month")
        .agg(
            mean_extent(),
            F.expr("stddev_samp(extent_mkm2) AS deviation"),
            F.expr(
                f"count(*) >= {min_values} AND min(extent_mkm2) < max(extent_mkm2) AS usable"
            ),
        )
        .filter("usable"),
        "ice-normals",
    )
    table = store.table(ICE_ALERTS)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_df = ice_feed.filter_valid_records(ice_feed.parse_lines(batch_df)).filter(
            F.col("year") > recent.last
        )
        joined_df = salted_lookup_join(
            new_df, baseline_df, ["region", "month"], ["file_id"], "inner", batch_df
        )
        scored_df = joined_df.selectExpr(
            "*",
            "extent AS extent_mkm2",
            "(extent - mean_extent) / deviation AS z_score",
        )
        table.add(scored_df.filter(F.abs("z_score") > max_z), batch_id)

    run_stream(
        read_feed_stream(spark, folder, ICE_FILES, pace),
        store,
        ICE_ALERTS.name,
        write_alerts,
        pace,
    )
    return table.read_or_empty()
