"""Shared readers, joins and aggregates over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import exact_mean
from icelane.method import MONTHS, POLAR, TOTAL
from icelane.operators.keyed import get_latest_records
from icelane.operators.skew import salted_lookup_join
from icelane.sources.catalog import (
    CORRIDOR_METRICS,
    CORRIDORS,
    EXTENT_TYPE,
    ICE_EXTENT,
    SHIPPING_STATS,
)
from icelane.sources.tables import Source, read_table


def read_corridor_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the mapping from each corridor to its ice region."""
    return read_table(spark, source, CORRIDORS).select("corridor_id", "region")


def join_by_region(
    df: DataFrame, region_lookup: DataFrame, corridors: DataFrame, how: str = "left"
) -> DataFrame:
    """Join corridor-level rows to `region_lookup` on region, and on year if the lookup has one.

    Many corridors can share one region, so the join is salted to handle skew.
    """
    join_keys = ["region", "year"] if "year" in region_lookup.columns else ["region"]
    return salted_lookup_join(
        df, region_lookup, join_keys, ["corridor_id"], how, counted_in=corridors
    )


def read_ice_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Read the monthly ice records with a non-null extent."""
    return read_table(spark, source, ICE_EXTENT).filter("extent_mkm2 IS NOT NULL")


def mean_extent() -> Column:
    """Return an aggregate for the exact mean of `extent_mkm2`, aliased as `mean_extent`."""
    return exact_mean("extent_mkm2", EXTENT_TYPE.scale).alias("mean_extent")


def mean_anomaly() -> Column:
    """Return an aggregate for the exact mean of `anomaly_mkm2`, aliased as `mean_anomaly`."""
    return exact_mean("anomaly_mkm2", EXTENT_TYPE.scale).alias("mean_anomaly")


def collect_by_month(column: str) -> Column:
    """Aggregate `column` into a January-to-December array. Expects at most one row per month."""
    return F.expr(
        f"array({', '.join(f'max(IF(month = {m}, {column}, NULL))' for m in MONTHS)})"
    )


def month_bitmask() -> Column:
    """Aggregate the months present into a bitmask aliased as `seen`, with January in bit 0."""
    return F.expr("bit_or(shiftleft(1, month - 1)) AS seen")


def aggregate_complete_years(ice: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by region and year, keeping only years that have a row for every month.

    Ice is highly seasonal, so the mean of an incomplete year mostly reflects its missing months.
    """
    yearly = ice.groupBy("region", "year").agg(
        F.expr("count(*) AS n_months"), *agg_exprs
    )
    return yearly.filter(f"n_months = {len(MONTHS)}").drop("n_months")


def is_scored_cargo() -> Column:
    """Return a predicate matching the shipping rows for total cargo on the polar route."""
    return F.expr(f"cargo_type = '{TOTAL}' AND route = '{POLAR}'")


def read_scored_cargo(spark: SparkSession, source: Source) -> DataFrame:
    """Read annual polar cargo totals, with at most one row per corridor and year."""
    return read_table(spark, source, SHIPPING_STATS).filter(is_scored_cargo())


def read_annual_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read all annual scores, including duplicates written by reruns."""
    return read_table(spark, source, CORRIDOR_METRICS).filter("month IS NULL")


def read_latest_scores(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the given columns of the latest score for each corridor and year."""
    key = ("corridor_id", "year")
    versions = read_annual_scores(spark, source).select(*key, "metric_id", *columns)
    return get_latest_records(versions, key, ["metric_id"]).drop("metric_id")
