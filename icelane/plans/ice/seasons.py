"""Ice seasonality: baselines, anomalies, era comparisons and the sailing season."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions.numeric import to_unscaled
from icelane.functions.regression import LinearFit
from icelane.method import ERAS, MONTHS, BASELINE_YEARS, YearRange
from icelane.operators.skew import lookup_join
from icelane.operators.timeseries import compute_seasonal_baselines, with_anomaly
from icelane.plans.datasets import (
    collect_by_month,
    read_ice_observations,
    mean_extent,
    month_bitmask,
)
from icelane.sources.catalog import EXTENT_TYPE, ICE_EXTENT
from icelane.sources.tables import Source, read_table

SEASON_KEY = ("region", "month")


def seasonal_baseline(
    spark: SparkSession, source: Source, normal_years: YearRange = BASELINE_YEARS
) -> DataFrame:
    """Compute the baseline extent and number of years used, per region and calendar month."""
    ice = read_table(spark, source, ICE_EXTENT)
    baselines = compute_seasonal_baselines(
        ice, SEASON_KEY, "extent_mkm2", normal_years.holds()
    )
    return baselines.withColumnsRenamed({"n": "n_years", "baseline": "baseline_mkm2"})


def seasonal_anomaly(
    spark: SparkSession, source: Source, normal_years: YearRange = BASELINE_YEARS
) -> DataFrame:
    """Recompute each month's anomaly; `correction` is its difference from the stored value."""
    ice = read_table(spark, source, ICE_EXTENT)
    return with_anomaly(
        ice, SEASON_KEY, "extent_mkm2", normal_years.holds()
    ).selectExpr(
        *ICE_EXTENT.key, "anomaly", "anomaly - double(anomaly_mkm2) AS correction"
    )


def seasonality_by_era(
    spark: SparkSession, source: Source, eras: Sequence[YearRange] = ERAS
) -> DataFrame:
    """Compute the mean extent by region, era and calendar month. Eras may overlap."""
    era_labels = F.array(*(F.when(era.holds(), str(era)) for era in eras))
    return (
        read_table(spark, source, ICE_EXTENT)
        .withColumn("era", F.explode(era_labels))
        .filter("era IS NOT NULL")
        .groupBy("region", "era", "month")
        .agg(F.expr("count(extent_mkm2) AS n_values"), mean_extent())
    )


def navigation_window(
    spark: SparkSession,
    source: Source,
    open_share: float = 0.75,
    normal_years: YearRange = BASELINE_YEARS,
) -> DataFrame:
    """Count the open months in each fully observed year and find their longest consecutive run.

    A month is open if its extent is below `open_share` of the region's annual baseline. The
    comparison uses integers, so a month exactly at the threshold counts as closed.
    """
    open_fraction = Fraction(str(open_share))
    region_window = Window.partitionBy("region")
    in_baseline_period = normal_years.holds()
    complete_years = (
        read_ice_observations(spark, source)
        .withColumn("units", to_unscaled(F.col("extent_mkm2"), EXTENT_TYPE.scale))
        .groupBy("region", "year")
        .agg(
            collect_by_month("units").alias("extents"),
            F.expr("sum(units) AS total"),
            F.expr("count(*) AS n"),
        )
        .withColumns(
            {
                f"normal_{name}": F.sum(F.when(in_baseline_period, F.col(name))).over(
                    region_window
                )
                for name in ("total", "n")
            }
        )
        .filter("n = 12 AND normal_n IS NOT NULL")
    )
    threshold_sql = f"ceil(normal_total * {open_fraction.numerator}BD / (normal_n * {open_fraction.denominator}BD))"
    # Encode each year as a string, with 'o' for an open month and '-' for a closed one.
    month_flags_sql = ", ".join(
        f"IF(extents[{month - 1}] < least_closed, 'o', '-')" for month in MONTHS
    )
    return (
        complete_years.selectExpr("*", f"bigint({threshold_sql}) AS least_closed")
        .selectExpr("region", "year", f"concat({month_flags_sql}) AS calendar")
        .selectExpr("*", "array_max(split(calendar, '-')) AS longest")
        .selectExpr(
            "region",
            "year",
            "length(replace(calendar, '-')) AS open_months",
            "length(longest) AS window_months",
            "IF(longest = '', NULL, instr(calendar, longest)) AS window_start",
        )
    )


def sailing_season_risk(
    spark: SparkSession, source: Source, needed_months: int = 4
) -> DataFrame:
    """Measure how reliable each region's sailing season is for a scheduled service.

    Returns the mean, minimum and standard deviation of the season length in months, its trend,
    and the fraction of years in which it lasted at least `needed_months`.
    """
    trend = LinearFit("year", "window_months")
    return (
        navigation_window(spark, source)
        .groupBy("region")
        .agg(
            F.expr("count(*) AS n_years"),
            F.expr("avg(window_months) AS mean_months"),
            F.expr("min(window_months) AS shortest_months"),
            F.expr("stddev_samp(window_months) AS deviation_months"),
            (trend.slope * 10).alias("months_per_decade"),
            F.expr(f"avg(int(window_months >= {needed_months})) AS reliable_share"),
        )
    )


def incomplete_year_bias(
    spark: SparkSession, source: Source, normal_years: YearRange = BASELINE_YEARS
) -> DataFrame:
    """Estimate the bias that missing months introduce into the mean of each incomplete year.

    The ice component averages the available months, so missing summer data inflates the mean.
    `bias` is the mean baseline of the observed months minus the annual baseline, and
    `adjusted_extent` is the mean minus `bias`. Regions without all twelve baselines are excluded.
    """
    observations = read_ice_observations(spark, source)
    baselines = (
        compute_seasonal_baselines(
            observations, SEASON_KEY, "extent_mkm2", normal_years.holds()
        )
        .groupBy("region")
        .agg(
            collect_by_month("baseline").alias("normals"),
            F.expr("avg(baseline) AS yearly_normal"),
        )
        .filter("size(array_compact(normals)) = 12")
    )
    incomplete_years = (
        observations.groupBy("region", "year")
        .agg(F.expr("count(*) AS n_months"), mean_extent(), month_bitmask())
        .filter("n_months < 12")
    )
    baseline_sum_sql = " + ".join(
        f"getbit(seen, {month - 1}) * normals[{month - 1}]" for month in MONTHS
    )
    return (
        lookup_join(incomplete_years, baselines, ["region"], "inner")
        .withColumn("bias", F.expr(f"({baseline_sum_sql}) / n_months - yearly_normal"))
        .withColumn("adjusted_extent", F.expr("mean_extent - bias"))
        .select("region", "year", "n_months", "mean_extent", "bias", "adjusted_extent")
    )
