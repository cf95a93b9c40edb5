"""Deduplicate, rank and upsert rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def build_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], null_safe: bool = True
) -> Column:
    """Build an equi-join condition for two aliased DataFrames. With `null_safe`, null keys match."""
    operator = "<=>" if null_safe else "="
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{key}` {operator} {right_alias}.`{key}`" for key in keys
        )
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` values for each key.

    The last `order` column must be non-null, and tied rows must be exact duplicates. `aggregates`
    adds columns computed over all rows of the key. Partial aggregation emits one candidate per key
    from each task, so skewed keys are safe.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in order
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order) == 1:
        # Separate columns allow hash aggregation; a struct would force sort-based aggregation.
        max_by_aggs = [
            F.expr(f"max_by(`{name}`, `{order[0]}`) AS `{name}`")
            for name in value_columns
        ]
        latest_df = grouped.agg(
            F.max(order[0]).alias(order[0]), *max_by_aggs, *extra_aggs
        )
    else:
        latest_struct = F.max(F.struct(*order, *value_columns)).alias("_winner")
        latest_df = grouped.agg(latest_struct, *extra_aggs).select(
            *keys, "_winner.*", *aggregates
        )
    return latest_df.select(*df.columns, *aggregates)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, so no task processes a whole large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Upsert `updates_df`, which must have the same columns and one row per key, into `target_df`.

    Matched rows have their `update_columns` overwritten, even with nulls, and keep their other
    columns. If `null_safe` is false, rows with a null key column never match and are inserted.
    """

    def build_merge_expr(name: str) -> str:
        use_new_condition = (
            "new._present" if name in update_columns else "old._present IS NULL"
        )
        return f"IF({use_new_condition}, new.`{name}`, old.`{name}`) AS `{name}`"

    old_df = target_df.withColumn("_present", F.lit(True)).alias("old")
    new_df = updates_df.withColumn("_present", F.lit(True)).alias("new")
    joined_df = old_df.join(
        new_df, build_join_condition("old", "new", keys, null_safe), "full_outer"
    )
    return joined_df.selectExpr(*map(build_merge_expr, target_df.columns))
