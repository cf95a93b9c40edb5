"""Reports relating sanctions to corridor scores and cargo volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import exact_mean
from icelane.operators.timeseries import with_previous
from icelane.plans.datasets import read_latest_scores, read_scored_cargo
from icelane.sources.catalog import SANCTION_COUNTS, SCORE_TYPE, VOLUME_TYPE
from icelane.sources.tables import Source, read_table


def risk_vs_score_report(
    spark: SparkSession, source: Source, calm_packages: int = 1
) -> DataFrame:
    """Join the latest scores and their risk component to each year's sanction package count."""
    return (
        read_latest_scores(spark, source, "geo_risk", "potential")
        .join(
            read_table(spark, source, SANCTION_COUNTS), ["corridor_id", "year"], "left"
        )
        .withColumn("escalated", F.col("packages") > calm_packages)
        .select("corridor_id", "year", "packages", "escalated", "geo_risk", "potential")
    )


def sanction_shock(spark: SparkSession, source: Source, span: int = 3) -> DataFrame:
    """Compare mean score and cargo volume in the `span` years before and after a sanction shock.

    The shock is a corridor's largest year-over-year increase in packages, with ties broken by
    earliest year. The "after" period includes the shock year.
    """
    counts = read_table(spark, source, SANCTION_COUNTS)
    shocks = (
        with_previous(counts, ["corridor_id"], "year", "packages", adjacent=True)
        .selectExpr(
            "corridor_id", "year", "bigint(packages) - previous_packages AS rise"
        )
        .filter("rise > 0")
        .groupBy("corridor_id")
        .agg(
            F.expr("min_by(year, struct(-rise, year)) AS shock_year"),
            F.expr("max(rise) AS packages_added"),
        )
    )
    measures = read_latest_scores(spark, source, "potential").unionByName(
        read_scored_cargo(spark, source).selectExpr(
            "corridor_id", "year", "volume_mt AS volume"
        ),
        allowMissingColumns=True,
    )
    periods = {
        "before": f"BETWEEN {-span} AND -1",
        "after": f"BETWEEN 0 AND {span - 1}",
    }
    means = [
        exact_mean(F.expr(f"IF(since {predicate}, {name}, NULL)"), scale).alias(
            f"{name}_{period}"
        )
        for name, scale in (
            ("potential", SCORE_TYPE.scale),
            ("volume", VOLUME_TYPE.scale),
        )
        for period, predicate in periods.items()
    ]
    return (
        shocks.join(measures, "corridor_id", "left")
        .selectExpr("*", "bigint(year) - shock_year AS since")
        .groupBy(*shocks.columns)
        .agg(*means)
    )
