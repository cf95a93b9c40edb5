"""Long-term changes in ice extent: linear trends, decade means and change points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions.numeric import to_unscaled
from icelane.functions.regression import LinearFit
from icelane.plans.datasets import (
    aggregate_complete_years,
    read_ice_observations,
    mean_anomaly,
    mean_extent,
)
from icelane.sources.catalog import EXTENT_TYPE, ICE_EXTENT
from icelane.sources.tables import Source, read_table


def ice_trend_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the means of each complete year, with the region's linear trend and fitted values."""
    yearly_means = aggregate_complete_years(
        read_table(spark, source, ICE_EXTENT), mean_extent(), mean_anomaly()
    )
    trend = LinearFit("year", "mean_extent", Window.partitionBy("region"))
    return yearly_means.select(
        "*",
        F.expr("mean_anomaly < 0 AS below_normal"),
        trend.at(F.col("year")).alias("fitted_extent"),
        trend.slope.alias("slope_per_year"),
    ).selectExpr("*", "slope_per_year * 10 AS slope_per_decade")


def compute_region_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the `ice_trend_report` slope per decade for each region with a complete year."""
    yearly_means = aggregate_complete_years(
        read_table(spark, source, ICE_EXTENT), mean_extent()
    )
    slope_per_decade = LinearFit("year", "mean_extent").slope * 10
    return yearly_means.groupBy("region").agg(
        slope_per_decade.alias("slope_per_decade")
    )


def decade_means(
    spark: SparkSession, source: Source, base_decade: int = 2000
) -> DataFrame:
    """Compute the mean stored anomaly by region and decade, and its ratio to `base_decade`'s."""
    decades = (
        read_table(spark, source, ICE_EXTENT)
        .groupBy("region", F.expr("try_subtract(year, pmod(year, 10)) AS decade"))
        .agg(F.expr("count(anomaly_mkm2) AS n_values"), mean_anomaly())
    )
    base_anomaly = F.expr(f"max(IF(decade = {base_decade}, mean_anomaly, NULL))")
    ratio = F.try_divide(
        "mean_anomaly", base_anomaly.over(Window.partitionBy("region"))
    )
    return decades.withColumn("ratio_to_base", ratio)


def ice_break_year(
    spark: SparkSession, source: Source, min_years: int = 5
) -> DataFrame:
    """Find the change point in each region's mean ice extent and the variance it explains.

    Fully observed years are split into an earlier and a later group of at least `min_years` each.
    Minimising within-group variance is equivalent to maximising between-group variance, which is
    computed from running totals. The totals are integers, so ties are detected exactly.
    """
    mean_divisor = 12 * 10**EXTENT_TYPE.scale
    annual_total = to_unscaled(F.sum("extent_mkm2"), EXTENT_TYPE.scale).alias("level")
    ordered_window = Window.partitionBy("region").orderBy("year")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = (
        aggregate_complete_years(read_ice_observations(spark, source), annual_total)
        .select(
            "region",
            "year",
            F.count("*").over(preceding_window).alias("n_before"),
            F.sum("level").over(preceding_window).alias("sum_before"),
            F.count("*").over(full_window).alias("n"),
            F.sum("level").over(full_window).alias("total"),
            F.var_pop("level").over(full_window).alias("variance"),
        )
        .filter(f"least(n_before, n - n_before) >= {min_years} AND variance > 0")
        .selectExpr(
            "*",
            "CAST(n * 1BD * sum_before - n_before * 1BD * total AS DEC(19)) AS lead",
        )
        .selectExpr("*", "lead * lead / (n_before * (n - n_before)) AS separation")
    )
    best_split = F.expr(f"""max_by(
            named_struct(
                'break_year', year,
                'mean_before', sum_before / n_before / {mean_divisor},
                'mean_after', (total - sum_before) / (n - n_before) / {mean_divisor},
                'explained', pow(double(lead) / n, 2) / (n_before * (n - n_before)) / variance),
            struct(separation, -n_before)) AS best""")
    return candidate_splits.groupBy("region").agg(best_split).select("region", "best.*")
