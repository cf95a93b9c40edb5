"""DataFrame helpers for passthrough columns, materializing intermediate tables and bounded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.session import setting
from icelane.sources.filesystem import WorkingTable

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet write options that keep row groups small even when rows are several megabytes each.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def with_passthrough_columns(
    input_df: DataFrame, **working_columns: Column
) -> DataFrame:
    """Add `working_columns`, aliasing all input columns to avoid name collisions."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in input_df.columns)
    passthrough = (
        F.col(name).alias(f"_carried_{i}") for i, name in enumerate(quoted_names)
    )
    return input_df.select(
        *passthrough, *(value.alias(name) for name, value in working_columns.items())
    )


def restore_columns(
    passthrough_df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns of `original_df` and add `results`, replacing columns of the same name."""
    columns = [
        results.pop(name.lower(), F.col(f"_carried_{i}")).alias(name)
        for i, name in enumerate(original_df.columns)
    ]
    return passthrough_df.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )


def materialize(df: DataFrame, label: str) -> WorkingTable:
    """Write `df` to the shared folder and clean up the shuffle files used to compute it."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return WorkingTable(df, label, LARGE_ROW_OPTIONS)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id` cast to long, and `text` with nulls replaced by empty strings."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text")
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, size: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample the `size` rows, out of `total_rows`, with the lowest key hashes, in ascending hash order.

    The sample is independent of partitioning. A pre-filter keeps slightly more rows than needed, so
    that the input to the final sort and limit doesn't grow with the number of tasks.
    """
    key_hash = uniform(F.lit(seed), key)
    return (
        df.filter(key_hash * total_rows < 1.2 * size + 100)
        .orderBy(key_hash, key)
        .limit(size)
    )
