"""Mixing sources to target weights by systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by one random offset, and a document is emitted once per integer
in its interval, so it gets its expected count rounded up or down. Documents are ordered by size,
which keeps a source's sampled word count within one document (its largest) of the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icelane.llm.shared.frames import (
    with_passthrough_columns,
    restore_columns,
    materialize,
    uniform,
)
from icelane.llm.shared.prefix_sums import with_exclusive_prefix_sum
from icelane.operators.skew import lookup_join
from icelane.session import get_parallelism

# Weights by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies are summed in fixed point, so boundaries don't depend on summation order.
_COPIES_TYPE = "decimal(18,12)"
_POSITION_TYPE = "decimal(30,12)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none below zero")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if not isinstance(weights, Mapping):
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return weight_array[source_index % len(values)]
    matches = F.array(*(F.col("source").eqNullSafe(name) for name in weights))
    return F.coalesce(
        F.get(weight_array, F.array_position(matches, True).cast("int") - 1), F.lit(0.0)
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column to (source, source_size), which has one row per source.

    The budget, `share` times the total size, is allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed by weight (water-filling).
    No iteration is needed: sources saturate in order of cap per unit weight, and if the first k are
    saturated, the level for the rest is the remaining budget divided by the remaining weight. The
    correct level is the maximum over all k.
    """
    saturation_order = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "source"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.coalesce(F.sum(name).over(preceding_rows), F.lit(0.0))

    remaining_budget = float(share) * F.sum("source_size").over(
        all_rows
    ) - sum_preceding("most")
    level = F.try_divide(
        remaining_budget, F.sum("weight").over(all_rows) - sum_preceding("weight")
    )
    uncapped_target = F.coalesce(
        F.col("weight") * F.max("level").over(all_rows), F.lit(0.0)
    )
    return (
        source_sizes.withColumn("weight", _source_weight(weights))
        .withColumn("most", F.col("source_size") * float(max_epochs))
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .select(
            "source", "source_size", F.least("most", uncapped_target).alias("target")
        )
    )


def _compute_cell_offsets(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute each cell's `expected` copies per document and its first document's `start` offset."""
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    intervals = (
        lookup_join(cells, targets, ["source"], "inner", null_safe=True)
        .withColumn("expected", sampling_rate.cast(_COPIES_TYPE))
        .withColumn("length", (F.col("expected") * F.col("docs").cast("decimal(18,0)")))
        .withColumn("length", F.col("length").cast(_POSITION_TYPE))
    )
    prefix_sums = with_exclusive_prefix_sum(
        intervals, "length", ["source"], ["size"], ["slice"], "before"
    )
    random_offset = F.floor(uniform(F.lit(seed), "source").cast("decimal(18,17)"), 12)
    return prefix_sums.select(
        F.struct("source", "size", "slice").alias("cell"),
        "source_size",
        "target",
        "expected",
        (F.col("before") + random_offset).alias("start"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add size (words), source_size, target (per source), copies and taken (words) to every row.

    See `compute_source_targets` for `share` and `max_epochs`. Prefix sums run within cells keyed by
    source, size and slice of the random order, so neither a large source nor a large group of
    duplicates ends up in a single task. Only the list of sources does. The result depends on `seed`
    but not on partitioning.

    Null is treated as a separate source. Sources missing from a `weights` mapping have weight 0.
    Null and empty texts have size 0 and get no copies. Every row is sampled, including those with
    null or duplicate ids. Other columns are preserved unless their names collide with an added
    column. Empty input returns an empty result.
    """
    text = F.col(text_column)
    random_draw = uniform(F.lit(seed), F.col(id_column), text)
    cell = F.struct(
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        F.floor(random_draw * get_parallelism(docs.sparkSession)).alias("slice"),
    )
    rows = with_passthrough_columns(docs, cell=cell, draw=random_draw)
    by_cell = rows.select("cell.*").groupBy("source", "size", "slice")
    cells = materialize(by_cell.agg(F.count("*").alias("docs")), "mix-cells").rows
    source_sizes = cells.groupBy("source").agg(
        F.expr("sum(size * docs) AS source_size")
    )
    targets = materialize(
        compute_source_targets(source_sizes, weights, share, max_epochs), "mix-targets"
    ).rows
    cell_offsets = _compute_cell_offsets(cells, targets, seed)

    # Cast the join key to the same type on both sides so the window reuses the join's shuffle.
    cell_type = cell_offsets.schema["cell"].dataType.toNullable()
    rows, cell_offsets = (
        df.withColumn("cell", F.col("cell").cast(cell_type))
        for df in (rows, cell_offsets)
    )
    cumulative_window = (
        Window.partitionBy("cell")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_end = F.col("start") + F.sum("expected").over(cumulative_window)
    plan = rows.join(cell_offsets, "cell", "left").withColumn(
        "copies",
        (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast("int"),
    )
    return restore_columns(
        plan,
        docs,
        size=F.col("cell.size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.col("copies"),
        taken=F.col("copies") * F.col("cell.size"),
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result `copies` times, adding a zero-based `copy` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn("copy", F.explode(copy_indices))
