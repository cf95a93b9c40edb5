"""Skew detection and joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.operators.keyed import build_join_condition
from icelane.session import get_parallelism
from icelane.sources.filesystem import materialize

# Groups with more rows than this threshold are treated as skewed and split across tasks.
SKEW_THRESHOLD_SETTING = "spark.icelane.heavyGroupRows"
DEFAULT_SKEW_THRESHOLD = 50_000

# Keys with more join matches than this are skewed. For all other keys, join fan-out is at most 25x.
MAX_UNSALTED_MATCHES = 2500

# Maximum number of skewed groups to collect to the driver and inline in a query plan.
MAX_SKEWED_GROUPS = 4096


def get_skew_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def _collect_skewed_groups(group_sizes: DataFrame, threshold: int) -> list[Row]:
    skewed_df = group_sizes.filter(f"_size > {threshold}")
    return skewed_df.orderBy(F.desc("_size")).limit(MAX_SKEWED_GROUPS).collect()


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key_hash", F.xxhash64(*keys))


def detect_skewed_keys(
    df: DataFrame, key: str, weight: Column | None = None, threshold: int | None = None
) -> Column | None:
    """Eagerly count rows per key and return a predicate for the skewed keys, or None if none exist.

    `key` must not be null. Each row counts once unless `weight` is given. Only the largest
    `MAX_SKEWED_GROUPS` groups are included. Any omitted group holds less than
    1/`MAX_SKEWED_GROUPS` of the rows, which is acceptable for a single task.
    """
    size_expr = F.count("*") if weight is None else F.sum(weight)
    group_sizes = df.groupBy(key).agg(size_expr.alias("_size"))
    skewed_groups = _collect_skewed_groups(
        group_sizes, threshold or get_skew_threshold(df.sparkSession)
    )
    return (
        F.col(key).isin([group[key] for group in skewed_groups])
        if skewed_groups
        else None
    )


def count_join_sides(
    df: DataFrame, keys: Sequence[str], is_left: str, *extra_group_cols: str
) -> DataFrame:
    """Count the rows on each side of a join (`lefts` and `rights`) per key hash.

    Grouping by hash is much cheaper than by string, and a collision can only overestimate a size.
    """
    return (
        _with_key_hash(df, keys)
        .groupBy("_key_hash", *extra_group_cols)
        .agg(
            F.expr(f"count_if({is_left}) AS lefts"),
            F.expr(f"count_if(NOT {is_left}) AS rights"),
        )
        .withColumn("_size", F.expr("greatest(double(lefts) * rights, lefts, rights)"))
    )


def _find_keys_above_limit(key_sizes: DataFrame, threshold: int) -> DataFrame | None:
    """Eagerly find the `count_join_sides` rows above `threshold`, or return None if none exist.

    A small result is broadcast; a large one is materialized and joined as a regular table.
    """
    skewed_groups = _collect_skewed_groups(key_sizes, threshold)
    if not skewed_groups:
        return None
    if len(skewed_groups) == MAX_SKEWED_GROUPS:
        return materialize(key_sizes.filter(f"_size > {threshold}"), "heavy-keys")
    skewed_keys = create_seed_table(
        key_sizes.sparkSession,
        (row.asDict() for row in skewed_groups),
        key_sizes.schema,
    )
    return F.broadcast(skewed_keys)


def split_skewed_rows(
    df: DataFrame, keys: Sequence[str], is_left: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows that are safe for a regular join and rows with skewed keys (None if none)."""
    threshold = min(MAX_UNSALTED_MATCHES, get_skew_threshold(df.sparkSession))
    skewed_keys = _find_keys_above_limit(count_join_sides(df, keys, is_left), threshold)
    if skewed_keys is None:
        return df, None
    unskewed_df, skewed_df = (
        _with_key_hash(df, keys).join(skewed_keys, "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unskewed_df, skewed_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join per-key aggregates to a DataFrame whose join keys may be skewed.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle, which is not
    true of an aggregate on the same key. Adding the key hash to the join keys forces that shuffle.
    """
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides to hash alike"
        )
    left = _with_key_hash(df, keys).alias("rows")
    right = _with_key_hash(lookup_df, keys).alias("details")
    joined_df = left.join(
        right,
        build_join_condition("rows", "details", ["_key_hash", *keys], null_safe),
        how,
    )
    return joined_df.selectExpr(
        *(f"rows.`{name}`" for name in df.columns),
        *(f"details.`{name}`" for name in lookup_df.columns if name not in keys),
    )


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Run a single-key `lookup_join`, eagerly detecting and salting skewed key values.

    Lookup rows for skewed keys are replicated for every salt, and each row of `df` gets its salt
    from a hash of `salt_cols`. Detection is skipped if `at_most`, a known upper bound on the row
    count, rules out skew.
    """
    spark = df.sparkSession
    may_be_skewed = at_most is None or at_most > get_skew_threshold(spark)
    is_skewed = detect_skewed_keys(df, key) if may_be_skewed else None
    if is_skewed is None:
        return lookup_join(df, lookup_df, [key], how)
    num_salts = F.when(is_skewed, 2 * get_parallelism(spark)).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run a lookup join whose first key is known to be skewed, without relying on AQE.

    A small `lookup_df` is left for Spark to broadcast. Otherwise each value of the first key gets
    salts in proportion to its share of the rows. Its lookup rows are replicated for every salt,
    and each row of `df` gets its salt from a hash of `salt_cols`. Pass `counted_in` to compute
    the shares from a cheaper table with the same key distribution.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    if _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how).select(*df.columns, *lookup_cols)

    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distribution_df = df if counted_in is None else counted_in
    key_counts = _with_key_hash(distribution_df, keys[:1]).groupBy("_key_hash").count()
    # Safe to broadcast: fewer than `num_buckets` keys can each exceed one bucket's share of rows.
    skewed_keys = F.broadcast(
        key_counts.withColumn("total", key_counts.selectExpr("sum(count)").scalar())
        .selectExpr("_key_hash", f"ceil(count / total * {num_buckets}) AS _salts")
        .filter("_salts > 1")
    )
    num_salts = F.expr("coalesce(_salts, 1)")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = _with_key_hash(side_df, keys[:1]).join(
            skewed_keys, "_key_hash", "left"
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).select(
        *df.columns, *lookup_cols
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], key_sizes: DataFrame | None
) -> DataFrame:
    """Inner join on many-to-many keys, salting skewed keys on both sides.

    These keys have few input rows relative to their output, so AQE doesn't detect the skew. Each
    key that is skewed according to `key_sizes` (from `count_join_sides`) is split into a grid of
    tiles. Left rows are replicated across one grid row and right rows across one grid column, so
    each pair matches in exactly one tile. Pass None for `key_sizes` if no key can be skewed.
    """
    spark = left.sparkSession
    threshold = get_skew_threshold(spark)
    # Put the hash first so that the join's sort rarely has to compare strings.
    left, right, keys = (
        _with_key_hash(left, keys),
        _with_key_hash(right, keys),
        ["_key_hash", *keys],
    )
    skewed_keys = (
        None if key_sizes is None else _find_keys_above_limit(key_sizes, threshold)
    )
    if skewed_keys is None:
        return left.join(right, keys).drop("_key_hash")

    # Join on one identically typed column, or Spark would reshuffle and coalesce the partitions.
    tile_type = left.selectExpr(
        *keys, "0L AS _row", "0L AS _column"
    ).schema.toNullable()

    def get_num_salts(size_col: str) -> Column:
        return F.greatest(F.ceil(F.col(size_col) / math.sqrt(threshold)), F.lit(1))

    def assign_tiles(
        side_df: DataFrame,
        salt_col: str,
        size_col: str,
        replica_col: str,
        other_size_col: str,
    ) -> DataFrame:
        return (
            side_df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
            .join(
                skewed_keys.select("_key_hash", "lefts", "rights"), "_key_hash", "left"
            )
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*side_df.columns), get_num_salts(size_col))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), get_num_salts(other_size_col) - 1)),
            )
            .select(
                *side_df.columns,
                F.struct(*tile_type.names).cast(tile_type).alias("_tile"),
            )
            .repartition(get_parallelism(spark), "_tile")
        )

    tiled_left = assign_tiles(left, "_row", "lefts", "_column", "rights")
    tiled_right = assign_tiles(right, "_column", "rights", "_row", "lefts").drop(*keys)
    return (
        tiled_left.hint("merge").join(tiled_right, "_tile").drop("_key_hash", "_tile")
    )
