"""Growth and target attainment of each corridor's total polar cargo."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import explode_records
from icelane.functions.numeric import compound_growth_pct, growth_pct
from icelane.method import CARGO_TARGETS
from icelane.operators.timeseries import summarize_series, with_previous
from icelane.plans.datasets import read_scored_cargo
from icelane.sources.tables import Source


def cargo_growth_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each corridor's growth between successive reported years, regardless of gaps.

    A year is omitted if its volume is null, or if the previous volume is null or zero.
    """
    growth = growth_pct(F.col("volume_mt"), F.col("previous_volume_mt"))
    return (
        with_previous(
            read_scored_cargo(spark, source), ["corridor_id"], "year", "volume_mt"
        )
        .select(
            "corridor_id",
            "year",
            "previous_year",
            "volume_mt",
            growth.alias("growth_pct"),
        )
        .filter("growth_pct IS NOT NULL")
        .selectExpr("*", "growth_pct >= 0 AS is_growing")
    )


def cargo_cagr(spark: SparkSession, source: Source) -> DataFrame:
    """Return each corridor's first and last volume and the compound annual growth rate (CAGR)."""
    elapsed_years = F.expr("bigint(last_year) - first_year")
    cagr = compound_growth_pct(
        F.col("first_volume"), F.col("last_volume"), elapsed_years
    )
    return (
        summarize_series(
            read_scored_cargo(spark, source), ["corridor_id"], "year", "volume_mt"
        )
        .selectExpr(
            "corridor_id",
            "first_period AS first_year",
            "last_period AS last_year",
            "first_value AS first_volume",
            "last_value AS last_volume",
        )
        .withColumn("cagr_pct", cagr)
    )


def cargo_setbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the depth and duration of each drawdown, a period with cargo below an earlier peak.

    This measures a corridor's resilience to shocks. `recovered_year` is the first year that reaches
    the peak again, or null if the drawdown is ongoing. Years with a null volume are skipped.
    """
    window_sql = "OVER (PARTITION BY corridor_id ORDER BY year)"
    return (
        read_scored_cargo(spark, source)
        .filter("volume_mt IS NOT NULL")
        .selectExpr(
            "*",
            f"max(volume_mt) {window_sql} AS peak_mt",
            f"lead(year) {window_sql} AS next",
        )
        .selectExpr(
            "*", f"max(IF(volume_mt = peak_mt, year, NULL)) {window_sql} AS peak_year"
        )
        .filter("volume_mt < peak_mt AND peak_mt > 0")
        .groupBy("corridor_id", "peak_year", "peak_mt")
        .agg(
            F.expr("min_by(year, struct(volume_mt, year)) AS trough_year"),
            growth_pct(F.min("volume_mt"), F.col("peak_mt")).alias("depth_pct"),
            F.expr("max_by(next, year) AS recovered_year"),
        )
    )


def target_attainment(
    spark: SparkSession, source: Source, targets: Mapping[int, int] = CARGO_TARGETS
) -> DataFrame:
    """Compare each year's cargo volume with every target, as a ratio and as a difference."""
    exploded_targets = explode_records(
        (
            {"target_year": year, "target_mt": volume}
            for year, volume in targets.items()
        ),
        "target_year int, target_mt int",
    )
    return (
        read_scored_cargo(spark, source)
        .select("corridor_id", "year", exploded_targets, "volume_mt")
        .selectExpr(
            "*",
            "try_divide(double(volume_mt), target_mt) AS attainment",
            "CAST(target_mt - volume_mt AS DECIMAL(11, 3)) AS gap_mt",
            "volume_mt >= target_mt AS reached",
        )
    )
