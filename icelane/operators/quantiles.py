"""Approximate weighted quantiles with bounded rank error.

Spark's built-in quantile sketch does not support weights, so a value with a weight of one million
would have to be expanded into a million rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def with_cumulative_weight(
    df: DataFrame, group_by: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Add each group's inclusive cumulative weight (`_so_far`) and total weight (`_total`)."""
    ordered_window = Window.partitionBy(*group_by).orderBy(value_column, weight_column)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_so_far": F.sum(weight_column).over(cumulative_window),
            "_total": F.sum(weight_column).over(full_window),
        }
    )


def compress_weighted_values(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    weight_column: str,
    max_points: int,
) -> DataFrame:
    """Compress each group to at most `max_points` weighted values.

    A dropped value's weight is added to the next larger retained value. The total weight is
    preserved, and the cumulative weight at any value is off by less than 1/`max_points` of the total.
    """
    step = F.col("_total") / max_points
    cumulative_weight = F.col("_so_far")
    crosses_step = F.floor(cumulative_weight / step) > F.floor(
        (cumulative_weight - F.col(weight_column)) / step
    )
    retained_df = with_cumulative_weight(
        df, group_by, value_column, weight_column
    ).filter(crosses_step | (cumulative_weight == F.col("_total")))
    prev_cumulative_weight = F.lag("_so_far", 1, 0).over(
        Window.partitionBy(*group_by).orderBy("_so_far")
    )
    return retained_df.select(
        *group_by,
        value_column,
        (cumulative_weight - prev_cumulative_weight).alias(weight_column),
    )


def weighted_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    weight_column: str,
    probabilities: Mapping[str, float],
    shard_key: Column,
    max_points: int,
) -> DataFrame:
    """Return each group's total weight `n` and named quantiles, to within n/`max_points` ranks.

    Each group is first compressed separately per `shard_key` value, which should distribute its
    rows evenly. The final aggregation then processes at most `max_points` rows per shard.
    """
    compressed_df = compress_weighted_values(
        df.withColumn("_shard", shard_key),
        [*group_by, "_shard"],
        value_column,
        weight_column,
        max_points,
    )
    quantile_aggs = [
        F.min(
            F.when(
                F.col("_so_far") >= F.col("_total") * probability, F.col(value_column)
            )
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = with_cumulative_weight(
        compressed_df, group_by, value_column, weight_column
    )
    return cumulative_df.groupBy(*group_by).agg(
        F.sum(weight_column).alias("n"), *quantile_aggs
    )
