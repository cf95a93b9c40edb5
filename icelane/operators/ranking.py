"""Scalable ranking within groups, with SQL RANK semantics and nulls tied in last place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from icelane.operators.skew import detect_skewed_keys, lookup_join
from icelane.sources.filesystem import materialize

# Values are bucketed on a logarithmic scale, with this many buckets per factor of e.
RANGES_PER_LOG_UNIT = 1024


def _ordered_window(
    by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return Window.partitionBy(*by).orderBy(*map(direction, order_by))


def _count_preceding_rows(
    by: Sequence[str], order_by: Sequence[str], descending: bool
) -> Column:
    running_window = _ordered_window(by, order_by, descending).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return F.sum("_tied").over(running_window) - F.col("_tied")


def _count_ties(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, *order_by).agg(F.count("*").alias("_tied"))


def rank_low_cardinality(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    rank_col: str,
    size_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add the rank (`rank_col`) and group size (`size_col`) for a low-cardinality `value_col`.

    Only the per-value counts are sorted, never the input rows.
    """
    ranks = _count_ties(df, by, [value_col]).select(
        *by,
        value_col,
        (_count_preceding_rows(by, [value_col], descending) + 1).alias(rank_col),
        F.sum("_tied").over(Window.partitionBy(*by)).alias(size_col),
    )
    return lookup_join(df, ranks, [*by, value_col], "inner", null_safe=True)


def _rank_skewed_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    descending: bool,
) -> DataFrame:
    """Rank skewed groups by counting ties and sorting narrow range buckets independently.

    The join keys are structs, so null fields compare equal. Unlike null-safe conditions, this lets
    Spark infer that the joins add no rows and prune them from queries that don't use the rank.
    """
    leading_col = F.col(order_by[0])
    range_bucket = F.floor(
        F.signum(leading_col) * F.log1p(F.abs(leading_col)) * RANGES_PER_LOG_UNIT
    )
    keyed_df = df.withColumn("_value", F.struct(*order_by))
    tie_counts = (
        _count_ties(keyed_df, by, ["_value"])
        .select("*", "_value.*")
        .withColumn("_range", F.struct(range_bucket.alias("number")))
    )
    bucket_keys = [*by, "_range"]
    offsets = (
        tie_counts.groupBy(*bucket_keys)
        .agg(F.sum("_tied").alias("_tied"))
        .select(
            *bucket_keys,
            _count_preceding_rows(by, ["_range.number"], descending).alias("_offset"),
        )
    )
    bucket_positions = tie_counts.withColumn(
        "_ahead", _count_preceding_rows(bucket_keys, order_by, descending)
    )
    ranks = lookup_join(bucket_positions, offsets, bucket_keys).select(
        *by, "_value", F.expr("_offset + _ahead + 1").alias(rank_col)
    )
    return lookup_join(keyed_df, ranks, [*by, "_value"]).drop("_value")


def rank_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    is_skewed: Column | None,
    descending: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add `rank_col`, ranking each group by the `order_by` columns. The first must be numeric.

    `is_skewed`, from `detect_skewed_keys`, selects groups that are too large for one task. These
    are ranked in range buckets. All other groups need only one shuffle and a window function,
    using `tasks` partitions if specified.
    """
    unskewed_df = df if is_skewed is None else df.filter(~is_skewed)
    partitioned_df = unskewed_df.repartition(tasks, *by) if tasks else unskewed_df
    ranked_df = partitioned_df.withColumn(
        rank_col, F.rank().over(_ordered_window(by, order_by, descending)).cast("long")
    )
    if is_skewed is None:
        return ranked_df
    return ranked_df.unionByName(
        _rank_skewed_groups(df.filter(is_skewed), by, order_by, rank_col, descending)
    )


def rank_by_range_buckets(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    rank_col: str,
    width: int,
    tasks: int,
    descending: bool = False,
) -> DataFrame:
    """Add `rank_col`, ranking by the numeric `value_col` when any group may be too large for a task.

    Values are split into buckets of fixed `width`, which are counted eagerly and then sorted
    independently across `tasks` partitions. The final rank is the rank within the bucket plus the
    row count of all preceding buckets. Buckets that are still skewed, for example because of many
    ties, go through the skew handling in `rank_within_groups`.
    """
    bucket_keys = ["_band", *by]
    bucketed_df = df.withColumn("_band", F.floor(F.col(value_col) / width))
    bucketed_df = bucketed_df.withColumn("_band_hash", F.xxhash64(*bucket_keys))
    bucket_sizes = _count_ties(bucketed_df, bucket_keys, ["_band_hash"])
    offset = _count_preceding_rows(by, ["_band"], descending)
    buckets = materialize(bucket_sizes.withColumn("_offset", offset), "bands")
    is_skewed = detect_skewed_keys(buckets.dropna(), "_band_hash", F.col("_tied"))
    ranked_df = rank_within_groups(
        bucketed_df, bucket_keys, [value_col], rank_col, is_skewed, descending, tasks
    )
    joined_df = lookup_join(
        ranked_df, buckets.select(*bucket_keys, "_offset"), bucket_keys, null_safe=True
    )
    return joined_df.select(
        *df.columns, (F.col("_offset") + F.col(rank_col)).alias(rank_col)
    )
