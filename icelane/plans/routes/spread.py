"""Quartiles of each corridor's savings and confidence intervals for its route index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions import solvers
from icelane.functions.numeric import logistic_score
from icelane.functions.savings import saving_pct
from icelane.method import DEFAULT_METHOD, Method
from icelane.operators.quantiles import (
    QUARTILES,
    compress_weighted_values,
    weighted_quantiles,
)
from icelane.plans.routes.pairings import (
    PORT_PAIR_KEY,
    PORT_COLUMNS,
    filter_measurable_legs,
    pair_legs,
)
from icelane.session import get_parallelism
from icelane.sources.catalog import ROUTE_ECONOMICS
from icelane.sources.tables import Source, read_table

# Number of shards used to compress a corridor's savings, independent of cluster size.
NUM_SHARDS = 1024

# For resampling, values are binned on a log scale in steps of about 1%. Distances are 32-bit
# integers, which limits a corridor to a few thousand strata.
STRATA_PER_LOG_UNIT = 100
_MOMENT_COLUMNS = ("n", "total", "squares")


def approx_saving_quartiles(
    spark: SparkSession, source: Source, rank_error: float = 0.01
) -> DataFrame:
    """Return each corridor's exact count of savings and their quartiles, within `rank_error` in rank.

    Values are compressed first per side of a port pair (up to 40% of the error budget) and then
    per corridor shard (up to 10%). There is no sampling: every leg's weight is preserved, so the
    error bound holds for any input.
    """
    bins_per_side, bins_per_shard = (
        math.ceil(1 / (error_share * rank_error)) for error_share in (0.4, 0.1)
    )
    side_key = [*PORT_PAIR_KEY, "polar", "positive"]
    distance_counts = (
        filter_measurable_legs(read_table(spark, source, ROUTE_ECONOMICS))
        .withColumn("positive", F.col("distance_nm") > 0)
        .groupBy(*side_key, "distance_nm")
        .agg(F.expr("count(*) AS legs"))
    )
    compressed = compress_weighted_values(
        distance_counts, side_key, "distance_nm", "legs", bins_per_side
    )
    savings = pair_legs(compressed, "distance_nm", "legs").withColumns(
        {
            "saving": saving_pct(
                F.col("other_distance_nm"), F.col("polar_distance_nm")
            ),
            "pairings": F.expr("polar_legs * other_legs"),
        }
    )
    shard = F.pmod(F.xxhash64(*PORT_COLUMNS), NUM_SHARDS)
    group_by = ["corridor_id"]
    return weighted_quantiles(
        savings, group_by, "saving", "pairings", QUARTILES, shard, bins_per_shard
    )


def _aggregate_strata(df: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate the count, sum and sum of squares by sign and log-scale bin."""
    sign = F.expr("int(signum(total))")
    log_bin = F.expr(f"floor(ln(abs(total) / n) * {STRATA_PER_LOG_UNIT})")
    strata = df.groupBy(*group_by, sign, log_bin).agg(
        *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS)
    )
    return strata.select(*group_by, *_MOMENT_COLUMNS)


def route_index_interval(
    spark: SparkSession,
    source: Source,
    method: Method = DEFAULT_METHOD,
    min_savings: int = 30,
    confidence: float = 0.95,
    resamples: int = 999,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each corridor's route component.

    The component is estimated from a sample of routes, and the interval reflects its sampling
    error. Corridors with fewer than `min_savings` savings are excluded. Resampling is seeded per
    corridor, so results are reproducible.
    """
    legs = filter_measurable_legs(
        read_table(spark, source, ROUTE_ECONOMICS)
    ).selectExpr(
        *PORT_PAIR_KEY,
        "polar",
        "1L AS n",
        "factor AS total",
        "factor * factor AS squares",
    )
    factors = _aggregate_strata(legs, *PORT_PAIR_KEY, "polar")
    ratios = pair_legs(factors, *_MOMENT_COLUMNS).selectExpr(
        "corridor_id",
        *(f"polar_{name} * other_{name} AS {name}" for name in _MOMENT_COLUMNS),
    )
    stratum = "struct(total / n AS mean, n, squares / n AS mean_square)"
    corridors = (
        _aggregate_strata(ratios, "corridor_id")
        .repartition(get_parallelism(spark), "corridor_id")
        .groupBy("corridor_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) / sum(n) AS ratio"),
            F.expr(f"sort_array(collect_list({stratum})) AS strata"),
        )
        .filter(F.col("n") >= min_savings)
    )
    bounds = solvers.bootstrap_mean_interval(
        F.col("corridor_id"), F.col("strata"), confidence, resamples
    )

    def ratio_to_index(ratio_column: str, alias: str) -> Column:
        saving = F.expr(f"100 * (1 - {ratio_column})")
        return logistic_score(saving, method.saving_center, method.saving_scale).alias(
            alias
        )

    return corridors.withColumn("bounds", bounds).select(
        "corridor_id",
        "n",
        ratio_to_index("ratio", "route_index"),
        ratio_to_index("bounds.high", "low"),
        ratio_to_index("bounds.low", "high"),
    )
