"""Prefix sums over arbitrarily large groups, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_column: str,
    group_by: Sequence[str],
    bucket_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the sum of `value_column` over the preceding rows of the same group.

    Rows are ordered by `bucket_by` and then `order_by`, nulls first. A task only processes one
    bucket's rows or the bucket totals, never a whole group. Each bucket's starting offset is unioned
    in as an extra first row, so the data is shuffled once and null keys need no special handling.
    """
    value_type = df.schema[value_column].dataType
    flagged_df = df.withColumn("_is_row", F.lit(True))
    if bucket_by:
        totals_df = df.groupBy(*group_by, *bucket_by).agg(
            F.sum(value_column).cast(value_type).alias(value_column)
        )
        offsets_df = with_exclusive_prefix_sum(
            totals_df,
            value_column,
            group_by,
            bucket_by[:-1],
            bucket_by[-1:],
            output_column,
        )
        offsets_df = offsets_df.select(
            *group_by,
            *bucket_by,
            F.col(output_column).alias(value_column),
            F.lit(False).alias("_is_row"),
        )
        flagged_df = flagged_df.unionByName(offsets_df, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*group_by, *bucket_by)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce(F.sum(value_column).over(preceding_window), F.lit(0)).cast(
        value_type
    )
    return (
        flagged_df.withColumn(output_column, prefix_sum)
        .filter("_is_row")
        .drop("_is_row")
    )
