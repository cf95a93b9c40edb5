"""Corridor rankings under the default weights and alternative weight scenarios."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import Record, explode_records
from icelane.functions.numeric import clip, from_unscaled, to_unscaled, weighted_sum
from icelane.method import COMPONENT_COLUMNS, COMPONENTS
from icelane.operators.keyed import union_all
from icelane.operators.ranking import rank_low_cardinality, rank_by_range_buckets
from icelane.operators.skew import get_skew_threshold
from icelane.operators.timeseries import with_previous
from icelane.plans.datasets import read_latest_scores
from icelane.sources.catalog import SCORE_TYPE, WEIGHT_TYPE, WEIGHT_SCENARIOS
from icelane.sources.filesystem import materialize
from icelane.sources.tables import Source, read_table

WEIGHT_COLUMNS = [component.weight_column for component in COMPONENTS]

# Scenarios are inlined in the query plan as literals, so larger sets are processed in batches.
SCENARIOS_PER_PASS = 256

# Target number of rows sorted per task, as a multiple of the skew threshold.
GROUPS_PER_TASK = 20

# Scores cluster, so use this many times the range buckets a uniform distribution would need.
PARTITION_COARSENING_FACTOR = 16


def corridor_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank corridors by score within each year, with the year-over-year change in rank."""
    scores = read_latest_scores(spark, source, "potential").filter(
        "potential IS NOT NULL"
    )
    ranked = rank_low_cardinality(
        scores, ["year"], "potential", "score_rank", "n_ranked", descending=True
    )
    return with_previous(
        ranked, ["corridor_id"], "year", "score_rank", adjacent=True
    ).selectExpr(*ranked.columns, "previous_score_rank - score_rank AS places_gained")


def _iter_scenario_batches(
    spark: SparkSession, source: Source, batch_size: int
) -> Iterator[list[Record]]:
    """Yield at least one (possibly empty) batch of distinct, complete weight sets, in thousandths."""
    weights = [
        to_unscaled(F.col(name), WEIGHT_TYPE.scale).alias(name)
        for name in WEIGHT_COLUMNS
    ]
    scenarios = (
        read_table(spark, source, WEIGHT_SCENARIOS).select(*weights).dropna().distinct()
    )
    records = (
        {"scenario": index, **row.asDict()}
        for index, row in enumerate(scenarios.toLocalIterator())
    )
    yield list(islice(records, batch_size))
    while batch := list(islice(records, batch_size)):
        yield batch


def _aggregate_min_max(df: DataFrame) -> DataFrame:
    return df.groupBy("corridor_id", "year").agg(
        *(F.min(name).alias(name) for name in ("min_score", "best_rank")),
        *(F.max(name).alias(name) for name in ("max_score", "worst_rank")),
    )


def _compute_scenario_min_max(
    scores: DataFrame, scenarios: list[Record], corridors_per_year: list[int]
) -> DataFrame:
    """Compute the min and max score and rank per corridor and year over a batch of scenarios.

    Partitions are sized by row count. These rows compress so well in a shuffle that adaptive
    execution, which sizes partitions by bytes, would give one task far too many to sort.
    """
    spark = scores.sparkSession
    max_score = 10 ** (SCORE_TYPE.scale + WEIGHT_TYPE.scale)
    skew_threshold = get_skew_threshold(spark)
    min_partitions = math.ceil(
        sum(corridors_per_year) * len(scenarios) / (skew_threshold * GROUPS_PER_TASK)
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    bucket_width = math.ceil(
        max_score
        * skew_threshold
        / (max(corridors_per_year, default=1) * PARTITION_COARSENING_FACTOR)
    )
    scenario_schema = ", ".join(f"{name} int" for name in ("scenario", *WEIGHT_COLUMNS))
    weighted_score = weighted_sum(
        {component.column: F.col(component.weight_column) for component in COMPONENTS}
    )
    rescored = (
        scores.repartition(num_partitions, "corridor_id", "year")
        .select("*", explode_records(scenarios, scenario_schema))
        .select(
            "corridor_id",
            "year",
            "scenario",
            clip(weighted_score, 0, max_score).alias("score"),
        )
    )
    ranked = rank_by_range_buckets(
        rescored,
        ["year", "scenario"],
        "score",
        "rank",
        bucket_width,
        num_partitions,
        descending=True,
    )
    return _aggregate_min_max(
        ranked.selectExpr(
            "*",
            "score AS min_score",
            "score AS max_score",
            "rank AS best_rank",
            "rank AS worst_rank",
        )
    )


def weight_sensitivity(
    spark: SparkSession, source: Source, scenarios_per_pass: int = SCENARIOS_PER_PASS
) -> DataFrame:
    """Return each corridor's yearly score and rank range across all complete weight scenarios."""
    complete_scores = (
        read_latest_scores(spark, source, *COMPONENT_COLUMNS)
        .dropna()
        .withColumns(
            {
                name: to_unscaled(F.col(name), SCORE_TYPE.scale)
                for name in COMPONENT_COLUMNS
            }
        )
    )
    scores = materialize(complete_scores, "scores")
    corridors_per_year = [
        count for _, count in scores.groupBy("year").count().collect()
    ]
    batch_results = (
        _compute_scenario_min_max(scores, batch, corridors_per_year)
        for batch in _iter_scenario_batches(spark, source, scenarios_per_pass)
    )
    first = next(batch_results)
    remaining = [materialize(result, "scenarios") for result in batch_results]
    min_max = _aggregate_min_max(union_all([first, *remaining])) if remaining else first
    scale = SCORE_TYPE.scale + WEIGHT_TYPE.scale
    return min_max.select(
        "corridor_id",
        "year",
        *(
            from_unscaled(F.col(name), scale + 1, scale).alias(name)
            for name in ("min_score", "max_score")
        ),
        "best_rank",
        "worst_rank",
    )
