"""Tiled pairwise comparison of rows within arbitrarily large buckets."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.session import get_parallelism


def assign_tiles(
    df: DataFrame,
    id_column: str,
    settled: Column,
    open_strips: Column,
    settled_strips: Column,
) -> DataFrame:
    """Replicate each row to every tile (`low`, `high`) of its bucket that includes its `strip`.

    A bucket's rows are hash-partitioned into strips of bounded size. A tile is a pair of strips, so
    any two rows are compared in exactly one tile. `settled` rows do not need to be compared with
    each other: they go into separate strips, which are never paired together. This keeps the cost
    of a large group of duplicates linear. Each bucket must have at least one open (unsettled) strip.
    """
    id_hash = F.xxhash64(id_column)
    settled_strip = open_strips + F.pmod(id_hash, F.greatest(settled_strips, F.lit(1)))
    strip = F.when(settled, settled_strip).otherwise(F.pmod(id_hash, open_strips))
    num_paired_strips = F.when(settled, open_strips).otherwise(
        open_strips + settled_strips
    )
    return (
        df.withColumn("strip", strip)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_paired_strips - 1)))
        .withColumns(
            {"low": F.least("strip", "_other"), "high": F.greatest("strip", "_other")}
        )
        .drop("_other")
    )


def map_tiles(
    tiles_df: DataFrame,
    bucket_column: str,
    compare_fn: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn(table, split_index)` to every tile.

    The function should compare the rows before `split_index` with the remaining rows. For a
    single-strip tile, `split_index` is 0 and all rows should be compared with each other.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        in_low_strip = tile["strip"].to_numpy() < tile["high"].to_numpy()
        split_index = int(in_low_strip.sum())
        if tile["low"][0] == tile["high"][0]:
            return compare_fn(tile, 0)
        if split_index in (0, tile.num_rows):
            return compare_fn(tile.slice(0, 1), 0)
        return compare_fn(tile.sort_by("strip"), split_index)

    tile_keys = [bucket_column, "low", "high"]
    partitioned_df = tiles_df.repartition(
        get_parallelism(tiles_df.sparkSession), *tile_keys
    )
    return partitioned_df.groupBy(*tile_keys).applyInArrow(compare_tile, schema)
