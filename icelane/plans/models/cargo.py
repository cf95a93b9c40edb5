"""Cargo volume models, fitted to log volume because growth is multiplicative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.regression import LinearFit, co_moment, solve_least_squares
from icelane.method import CARGO_TARGETS, SCORED_YEARS, YearRange
from icelane.plans.datasets import (
    aggregate_complete_years,
    read_corridor_regions,
    read_ice_observations,
    join_by_region,
    mean_extent,
    read_scored_cargo,
)
from icelane.sources.catalog import SANCTION_COUNTS, VOLUME_TYPE
from icelane.sources.tables import Source, read_table

FEATURES = ("year", "log_ice", "packages")


def _read_log_volumes(spark: SparkSession, source: Source) -> DataFrame:
    cargo = read_scored_cargo(spark, source).filter("volume_mt > 0")
    return cargo.selectExpr("corridor_id", "year", "ln(volume_mt) AS log_volume")


def cargo_driver_model(spark: SparkSession, source: Source) -> DataFrame:
    """Regress log cargo volume on year, log ice extent and sanctions across all corridors.

    Each corridor has its own intercept (fixed effects). This is equivalent to centring all values
    on their corridor means, so the fit only needs the summed within-corridor co-moments.
    """
    ice = aggregate_complete_years(
        read_ice_observations(spark, source), mean_extent()
    ).filter("mean_extent > 0")
    sanctions = read_table(spark, source, SANCTION_COUNTS).filter(
        "packages IS NOT NULL"
    )
    corridors = read_corridor_regions(spark, source)
    cargo = (
        _read_log_volumes(spark, source)
        .join(sanctions, ["corridor_id", "year"])
        .join(corridors, "corridor_id")
    )
    log_ice = ice.selectExpr("region", "year", "ln(mean_extent) AS log_ice")
    samples = join_by_region(cargo, log_ice, corridors, "inner")

    def moment_name(a: str, b: str) -> str:
        return "_by_".join(sorted((a, b)))

    column_pairs = {
        moment_name(a, b): (a, b) for a in FEATURES for b in (*FEATURES, "log_volume")
    }
    pooled_moments = (
        samples.groupBy("corridor_id")
        .agg(
            F.expr("count(*) AS n"),
            *(co_moment(*pair).alias(name) for name, pair in column_pairs.items()),
        )
        .selectExpr(
            "coalesce(sum(n), 0) AS n_samples",
            *(f"sum({name}) AS {name}" for name in column_pairs),
        )
    )
    coefficients = solve_least_squares(
        [[F.col(moment_name(a, b)) for b in FEATURES] for a in FEATURES],
        [F.col(moment_name(a, "log_volume")) for a in FEATURES],
    )
    coefficient_map = F.map_from_arrays(F.lit(list(FEATURES)), F.array(*coefficients))
    return pooled_moments.select(
        F.explode(coefficient_map).alias("feature", "coefficient"), "n_samples"
    )


def cargo_target_outlook(
    spark: SparkSession,
    source: Source,
    target_year: int = max(CARGO_TARGETS),
    years: YearRange = SCORED_YEARS,
    min_years: int = 5,
) -> DataFrame:
    """Return each corridor's growth rate, target-year forecast and whether it meets the target."""
    fit = LinearFit("year", "log_volume")
    forecast_column = f"forecast_{target_year}_mt"
    return (
        _read_log_volumes(spark, source)
        .filter(years.holds())
        .groupBy("corridor_id")
        .agg(
            fit.n.alias("n_years"),
            (F.expm1(fit.slope) * 100).alias("growth_pct"),
            F.exp(fit.at(target_year)).alias(forecast_column),
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn(
            "on_track",
            F.round(forecast_column, VOLUME_TYPE.scale) >= CARGO_TARGETS[target_year],
        )
    )
