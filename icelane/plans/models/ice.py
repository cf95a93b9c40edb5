"""Trend, imputation, forecasting and clustering models for sea ice extent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions import solvers
from icelane.functions.numeric import clip
from icelane.functions.regression import LinearFit
from icelane.method import MAX_EXTENT, MIN_EXTENT, MONTHS, YearRange
from icelane.operators.clustering import k_means
from icelane.operators.skew import lookup_join
from icelane.plans.datasets import (
    collect_by_month,
    aggregate_complete_years,
    read_ice_observations,
    mean_extent,
    month_bitmask,
)
from icelane.sources.catalog import ICE_EXTENT
from icelane.sources.tables import Source

FORECAST_YEARS = YearRange(2020, 2024)


def robust_ice_trend(
    spark: SparkSession, source: Source, min_years: int = 10, width: float = 2.0
) -> DataFrame:
    """Return the OLS and Huber trends for each region.

    Both are fitted to the annual means of fully observed calendar years. The Huber trend is
    robust to outliers such as badly calibrated years.
    """
    region_trends = (
        aggregate_complete_years(read_ice_observations(spark, source), mean_extent())
        .groupBy("region")
        .agg(
            F.expr("count(*) AS n_years"),
            (LinearFit("year", "mean_extent").slope * 10).alias("plain_per_decade"),
            F.expr("sort_array(collect_list(struct(year, mean_extent))) AS means"),
        )
        .filter(F.col("n_years") >= max(min_years, 2))
    )
    slope = solvers.huber_slope(F.col("means.year"), F.col("means.mean_extent"), width)
    return region_trends.withColumn("robust_per_decade", slope * 10).drop("means")


def ice_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing months from a per-region least-squares fit of `extent = year + month`.

    Years with the same set of observed months are pre-aggregated, so the solver receives at most
    4095 rows per region. An estimate is null if its year and month are not connected through any
    chain of observations.
    """
    yearly_extents = (
        read_ice_observations(spark, source)
        .selectExpr("region", "year", "month", "double(extent_mkm2) AS extent")
        .groupBy("region", "year")
        .agg(
            month_bitmask(),
            F.expr("avg(extent) AS level"),
            collect_by_month("extent").alias("extents"),
        )
    )
    deviation_sums = ", ".join(
        f"sum(coalesce(extents[{month - 1}] - level, 0))" for month in MONTHS
    )
    seasonal_fits = (
        yearly_extents.groupBy("region", "seen")
        .agg(
            F.expr("count(*) AS periods"), F.expr(f"array({deviation_sums}) AS excess")
        )
        .groupBy("region")
        .agg(F.expr("collect_list(struct(seen, periods, excess)) AS patterns"))
        .filter("size(patterns) > 1")
        .select(
            "region",
            solvers.fit_seasonal_effects(F.col("patterns"), len(MONTHS)).alias("fit"),
        )
    )
    observed_effects = " + ".join(
        f"getbit(seen, {m - 1}) * fit.effect[{m - 1}]" for m in MONTHS
    )
    return (
        lookup_join(
            yearly_extents.filter(f"bit_count(seen) < {len(MONTHS)}"),
            seasonal_fits,
            ["region"],
            "inner",
        )
        .selectExpr(
            "*", f"level - ({observed_effects}) / bit_count(seen) AS year_effect"
        )
        .selectExpr("*", "posexplode_outer(fit.linked) AS (index, linked)")
        .filter("linked != 0 AND getbit(seen, index) = 0")
        .selectExpr(
            "region",
            "year",
            "index + 1 AS month",
            "IF(linked & seen != 0, year_effect + fit.effect[index], NULL) AS estimate_mkm2",
        )
    )


def ice_forecast(
    spark: SparkSession,
    source: Source,
    years: YearRange = FORECAST_YEARS,
    min_values: int = 10,
) -> DataFrame:
    """Forecast monthly extents for `years` from earlier years and join the actual values.

    Each calendar month has its own level. Its drift is the mean of its own slope and the slope
    pooled across the region's months, which stabilizes short and noisy series.
    """
    observations = read_ice_observations(spark, source)
    fit = LinearFit("year", "extent_mkm2")
    monthly_fits = (
        observations.filter(F.col("year") < years.first)
        .groupBy("region", "month")
        .agg(
            fit.n.alias("n"),
            fit.mean_x.alias("mean_year"),
            fit.mean_y.alias("level"),
            fit.slope.alias("slope"),
            (fit.variance_x * fit.n).alias("evidence"),
        )
    )
    region_window = Window.partitionBy("region")
    pooled_slope = F.try_divide(
        F.expr("sum(slope * evidence)").over(region_window),
        F.sum("evidence").over(region_window),
    )
    # Round to remove floating-point noise from Spark's nondeterministic summation order.
    forecast = F.expr(
        "round(level + (slope + shared_slope) / 2 * (year - mean_year), 6)"
    )
    actuals = observations.filter(years.holds()).selectExpr(
        *ICE_EXTENT.key, "extent_mkm2 AS actual_mkm2"
    )
    return (
        monthly_fits.withColumn("shared_slope", pooled_slope)
        .filter(F.col("n") >= max(min_values, 2))
        .withColumn("year", years.each())
        .select(
            *ICE_EXTENT.key,
            clip(forecast, MIN_EXTENT, MAX_EXTENT).alias("forecast_mkm2"),
        )
        .join(actuals, list(ICE_EXTENT.key), "left")
    )


def ice_season_clusters(spark: SparkSession, source: Source, k: int = 4) -> DataFrame:
    """Cluster regions with k-means by the shape of their seasonal cycle, independent of size.

    A region's profile is its twelve monthly means normalized by their average. `swing` is the
    range of the profile.
    """
    profiles = (
        read_ice_observations(spark, source)
        .groupBy("region", "month")
        .agg(mean_extent())
        .groupBy("region")
        .agg(collect_by_month("mean_extent").alias("means"))
        .selectExpr(
            "*", "aggregate(means, 0D, (total, mean) -> total + mean) / 12 AS level"
        )
        .filter("level > 0")
        .selectExpr(
            "region", "transform(means, mean -> round(mean / level, 13)) AS profile"
        )
    )
    return k_means(profiles, "region", "profile", k).selectExpr(
        "region",
        "array_max(profile) - array_min(profile) AS swing",
        "cluster",
        "distance",
    )
