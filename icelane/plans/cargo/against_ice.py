"""Cargo volume versus ice extent: scatter plot data, correlation and regression line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from icelane.functions.regression import LinearFit
from icelane.operators.statistics import sample_regression_line
from icelane.plans.datasets import (
    read_annual_scores,
    aggregate_complete_years,
    read_corridor_regions,
    join_by_region,
    mean_extent,
    read_scored_cargo,
)
from icelane.sources.catalog import ICE_EXTENT
from icelane.sources.tables import Source, read_table


def ice_cargo_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean ice extent and cargo volume for each scored year with complete ice data."""
    join_keys = ["corridor_id", "year"]
    annual_ice = aggregate_complete_years(
        read_table(spark, source, ICE_EXTENT), mean_extent()
    )
    corridors = read_corridor_regions(spark, source)
    cargo = (
        read_scored_cargo(spark, source)
        .filter("volume_mt IS NOT NULL")
        .select(*join_keys, "volume_mt")
        .join(
            read_annual_scores(spark, source).select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .join(corridors, "corridor_id")
    )
    points = join_by_region(
        cargo, annual_ice.filter("mean_extent IS NOT NULL"), corridors, "inner"
    )
    return points.select(*join_keys, "mean_extent", "volume_mt")


def ice_cargo_relation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation and linear regression of cargo volume on ice extent per corridor."""
    fit = LinearFit("mean_extent", "volume_mt")
    return (
        ice_cargo_points(spark, source)
        .groupBy("corridor_id")
        .agg(
            fit.n.alias("n_years"),
            fit.r.alias("r"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
        )
    )


def regression_line(spark: SparkSession, source: Source, points: int = 50) -> DataFrame:
    """Sample each corridor's regression line at evenly spaced ice extents for charting."""
    line_points = sample_regression_line(
        ice_cargo_points(spark, source),
        "mean_extent",
        "volume_mt",
        ["corridor_id"],
        points,
    )
    return line_points.withColumnsRenamed(
        {"mean_extent": "ice_extent", "volume_mt": "fitted_volume"}
    )
