"""The two dashboard datasets, registered as temporary views for SQL users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.savings import rounded_saving_pct
from icelane.method import COMPONENT_COLUMNS, SEPTEMBER
from icelane.operators.ranking import rank_low_cardinality
from icelane.operators.skew import salted_lookup_join
from icelane.plans.datasets import (
    read_annual_scores,
    read_corridor_regions,
    read_scored_cargo,
)
from icelane.plans.routes.pairings import IS_POLAR, PORT_PAIR_KEY
from icelane.sources.catalog import (
    CORRIDORS,
    ICE_EXTENT,
    ROUTE_ECONOMICS,
    STORED_TABLES,
)
from icelane.sources.tables import Source, read_table

DASHBOARD_VIEW = "v_dashboard_main"
ROUTE_COMPARISON_VIEW = "v_route_comparison"
VIEW_INPUTS = (CORRIDORS, *STORED_TABLES)

CORRIDOR_SUMMARY_SQL = f"""
    WITH scores AS (
        SELECT corridor_id,
               count(*) AS score_rows,
               max(potential) AS best_potential,
               min(ice_extent_mkm2) AS least_september_ice,
               max(shipping_volume_mt) AS peak_volume_mt
        FROM {DASHBOARD_VIEW}
        GROUP BY corridor_id
    ), routes AS (
        SELECT corridor_id, count(*) AS port_pairs, count_if(saving_pct > 0) AS shorter_pairs
        FROM {ROUTE_COMPARISON_VIEW}
        GROUP BY corridor_id
    )
    SELECT corridor_id,
           coalesce(score_rows, 0) AS score_rows,
           best_potential,
           least_september_ice,
           peak_volume_mt,
           coalesce(port_pairs, 0) AS port_pairs,
           coalesce(shorter_pairs, 0) AS shorter_pairs
    FROM scores FULL JOIN routes USING (corridor_id)
"""


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def dashboard_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join annual scores to September ice extent, cargo volume and vessel counts.

    September is the annual ice minimum. Reruns can leave any number of scores for one corridor,
    so all three joins are salted to handle skew.
    """
    september_ice = (
        read_table(spark, source, ICE_EXTENT)
        .filter(F.col("month") == SEPTEMBER)
        .selectExpr(
            "region",
            "year",
            "extent_mkm2 AS ice_extent_mkm2",
            "anomaly_mkm2 AS ice_anomaly",
        )
    )
    cargo = read_scored_cargo(spark, source).selectExpr(
        "corridor_id", "year", "volume_mt AS shipping_volume_mt", "vessel_count"
    )
    scores = read_annual_scores(spark, source).select(
        "metric_id", "corridor_id", "year", *COMPONENT_COLUMNS, "potential"
    )
    salt_columns = ["metric_id"]
    with_region = salted_lookup_join(
        scores, read_corridor_regions(spark, source), ["corridor_id"], salt_columns
    )
    with_ice = salted_lookup_join(
        with_region, september_ice, ["region", "year"], salt_columns
    ).drop("region")
    return salted_lookup_join(
        with_ice, cargo, ["corridor_id", "year"], salt_columns, counted_in=scores
    )


def dashboard_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register `v_dashboard_main`: annual scores with September ice, cargo and vessel counts."""
    return _register_view(dashboard_rows(spark, source), DASHBOARD_VIEW)


def max_by_route_type(
    column: str, current_alias: str, polar_alias: str
) -> list[Column]:
    """Return aggregates for the maximum of `column` over non-polar legs and over polar legs."""
    return [
        F.expr(f"max(IF({IS_POLAR}, NULL, {column})) AS {current_alias}"),
        F.expr(f"max(IF({IS_POLAR}, {column}, NULL)) AS {polar_alias}"),
    ]


def with_comparison_saving_pct(port_pairs: DataFrame) -> DataFrame:
    saving = rounded_saving_pct(F.col("dist_current_nm"), F.col("dist_polar_nm"))
    return port_pairs.withColumn("saving_pct", saving)


def route_comparison_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Compare distance and transit days of the polar and current routes for every port pair.

    Unlike the savings report, this returns one row per port pair, compares the longest leg of each
    route type, and keeps pairs that lack one type. Rank 1 is the largest saving in its corridor.
    Savings have one decimal place, so ranks are derived from counts per distinct value, and
    registering the view scans no data.
    """
    routes = read_table(spark, source, ROUTE_ECONOMICS)
    comparison = with_comparison_saving_pct(
        routes.groupBy(*PORT_PAIR_KEY).agg(
            *max_by_route_type("distance_nm", "dist_current_nm", "dist_polar_nm"),
            *max_by_route_type("avg_transit_days", "days_current", "days_polar"),
        )
    )
    ranked = rank_low_cardinality(
        comparison,
        ["corridor_id"],
        "saving_pct",
        "saving_rank",
        "ranked",
        descending=True,
    )
    return ranked.drop("ranked")


def route_comparison_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register `v_route_comparison`: polar vs. current distance and transit days per port pair."""
    return _register_view(route_comparison_rows(spark, source), ROUTE_COMPARISON_VIEW)


def publish_views(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Register both temporary views in the session, replacing any existing definitions."""
    return {
        DASHBOARD_VIEW: dashboard_view(spark, source),
        ROUTE_COMPARISON_VIEW: route_comparison_view(spark, source),
    }


def published_views_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Register both views and summarise each corridor with a SQL query over them."""
    publish_views(spark, source)
    return spark.sql(CORRIDOR_SUMMARY_SQL)
