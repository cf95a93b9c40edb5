"""Data profiling for the ice time series: row counts, distributions and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.operators.keyed import top_k_per_group
from icelane.operators.quantiles import QUARTILES
from icelane.operators.statistics import describe
from icelane.operators.timeseries import find_monthly_gaps
from icelane.plans.datasets import read_ice_observations
from icelane.sources.catalog import ICE_EXTENT
from icelane.sources.tables import Source, read_table

NUMERIC_COLUMNS = ("year", "month", "extent_mkm2", "anomaly_mkm2")


def ice_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's row count, year range, null counts and number of complete years."""
    yearly_counts = (
        read_table(spark, source, ICE_EXTENT)
        .groupBy("region", "year")
        .agg(
            F.expr("count(*) AS months"),
            F.expr("count(extent_mkm2) AS extents"),
            F.expr("count(anomaly_mkm2) AS anomalies"),
        )
    )
    return yearly_counts.groupBy("region").agg(
        F.expr("sum(months) AS n_rows"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("sum(months - extents) AS null_extents"),
        F.expr("sum(months - anomalies) AS null_anomalies"),
        F.expr("count_if(months = 12) AS complete_years"),
    )


def ice_describe(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics for every numeric column, by region."""
    return describe(
        read_table(spark, source, ICE_EXTENT), NUMERIC_COLUMNS, by=["region"]
    )


def ice_first_rows(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Preview the `n` earliest observations for each region."""
    earliest = top_k_per_group(
        read_table(spark, source, ICE_EXTENT), ["region"], ["year", "month"], n
    )
    return earliest.select("region", "place", *NUMERIC_COLUMNS)


def ice_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of months with no extent. These gaps make years incomplete and bias means."""
    return find_monthly_gaps(read_ice_observations(spark, source), ["region"])


def approx_ice_quartiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Approximate extent quartiles across all regions, by month and overall (null month).

    The relative rank error is at most 1/`accuracy`. Only small mergeable sketches are shuffled.
    """
    quartiles = F.percentile_approx("extent", list(QUARTILES.values()), accuracy)
    return (
        read_ice_observations(spark, source)
        .selectExpr("month", "double(extent_mkm2) AS extent")
        .rollup("month")
        .agg(F.count("*").alias("n"), quartiles.alias("quartiles"))
        .selectExpr(
            "month",
            "n",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )
