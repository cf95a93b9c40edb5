"""Component breakdown, change attribution, audit and correlations for the stored scores."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import (
    sum_columns,
    bucketize,
    clip,
    from_unscaled,
    to_unscaled,
)
from icelane.method import (
    COMPONENT_COLUMNS,
    COMPONENTS,
    SCORE_BANDS,
    DEFAULT_METHOD,
    Method,
)
from icelane.operators.statistics import correlation_matrix
from icelane.operators.timeseries import with_previous
from icelane.plans.datasets import read_latest_scores
from icelane.sources.catalog import CORRIDOR_METRICS, SCORE_TYPE, WEIGHT_TYPE
from icelane.sources.tables import Source, read_table

MEASURE_COLUMNS = (*COMPONENT_COLUMNS, "potential")
CONTRIBUTION_TYPE = "decimal(9,6)"

# Maximum discrepancy caused by rounding the score and its components to four decimal places.
ROUNDING_TOLERANCE = Decimal("0.0001")


def _weighted_contribution(value: Column, component: str, method: Method) -> Column:
    return (value * method.weights[component]).cast(CONTRIBUTION_TYPE)


def score_structure_report(
    spark: SparkSession, source: Source, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Break down each latest score into its four weighted components and assign a score band."""
    contributions = F.map_from_arrays(
        F.lit(list(COMPONENT_COLUMNS)),
        F.array(
            *(
                _weighted_contribution(F.col(name), name, method)
                for name in COMPONENT_COLUMNS
            )
        ),
    )
    return read_latest_scores(spark, source, *MEASURE_COLUMNS).select(
        "corridor_id",
        "year",
        F.explode(contributions).alias("component", "contribution"),
        "potential",
        bucketize(F.col("potential"), SCORE_BANDS).alias("band"),
    )


def score_change_attribution(
    spark: SparkSession, source: Source, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Attribute each year-over-year score change to its components and identify the main driver."""
    scores = read_latest_scores(spark, source, *COMPONENT_COLUMNS)
    effects = {
        f"{component.name}_effect": _weighted_contribution(
            F.expr(f"{component.column} - previous_{component.column}"),
            component.column,
            method,
        )
        for component in COMPONENTS
    }
    max_abs_effect = (
        f"nullif(greatest({', '.join(f'abs({effect})' for effect in effects)}), 0)"
    )
    driver_cases = " ".join(
        f"WHEN abs({component.name}_effect) THEN '{component.name}'"
        for component in COMPONENTS
    )
    return (
        with_previous(
            scores, ["corridor_id"], "year", *COMPONENT_COLUMNS, adjacent=True
        )
        .dropna()
        .withColumns(effects)
        .withColumn("largest", F.expr(max_abs_effect))
        .select(
            "corridor_id",
            "year",
            *effects,
            sum_columns(map(F.col, effects))
            .cast(CONTRIBUTION_TYPE)
            .alias("total_effect"),
            F.expr(f"CASE largest {driver_cases} END AS driver"),
        )
    )


def score_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored rows whose score is inconsistent with their own components and weights.

    Superseded and monthly rows are checked too.
    """
    scale = SCORE_TYPE.scale + WEIGHT_TYPE.scale
    weighted_score = sum_columns(
        to_unscaled(F.col(component.column), SCORE_TYPE.scale)
        * to_unscaled(F.col(component.weight_column), WEIGHT_TYPE.scale)
        for component in COMPONENTS
    )
    stored = to_unscaled(F.col("potential"), scale)
    expected = F.col("expected")
    finding = (
        F.when(
            F.abs(stored - expected) > int(ROUNDING_TOLERANCE.scaleb(scale)), "mismatch"
        )
        .when(stored.isNotNull() & expected.isNull(), "unverifiable")
        .when(stored.isNull() & expected.isNotNull(), "missing_score")
    )
    # explode() blocks predicate pushdown, which would inline the sum expression a dozen times.
    return (
        read_table(spark, source, CORRIDOR_METRICS)
        .withColumn("expected", weighted_score)
        .withColumn("expected", clip(expected, 0, 10**scale))
        .withColumn("finding", F.explode(F.array(finding)))
        .filter("finding IS NOT NULL")
        .withColumn("expected", from_unscaled(expected, scale + 1, scale))
        .select("metric_id", "corridor_id", "year", "potential", "expected", "finding")
    )


def index_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each corridor's correlation matrix of the four components and the score across years."""
    # With only one row per corridor and year, it is cheaper to shuffle before expanding into pairs.
    scores = read_latest_scores(spark, source, *MEASURE_COLUMNS).repartition(
        "corridor_id"
    )
    return correlation_matrix(
        scores, MEASURE_COLUMNS, ["corridor_id"]
    ).withColumnRenamed("n", "n_years")
