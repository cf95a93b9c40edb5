"""Data-quality reports on the feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions.labels import folded
from icelane.operators.constraints import UNIQUE_KEY, count_violations
from icelane.operators.keyed import union_all
from icelane.operators.skew import lookup_join
from icelane.operators.statistics import null_counts
from icelane.sources.catalog import (
    CARGO_REPORTS,
    CORRIDOR_METRICS,
    CORRIDORS,
    ICE_EXTENT,
    ICE_FILES,
    PORTS,
    ROUTE_ARCHIVE,
    ROUTE_ECONOMICS,
    ROUTE_QUOTES,
    SHIPPING_STATS,
    STORED_TABLES,
)
from icelane.sources.spec import TableSpec
from icelane.sources.tables import Source, has_table, read_table

_LEG_LABELS = {"route": "route", "origin_port": "port", "dest_port": "port"}

# String columns used in joins and filters, each mapped to its label kind.
LABEL_COLUMNS = (
    (CORRIDORS, {"region": "region"}),
    (ICE_EXTENT, {"region": "region"}),
    (PORTS, {"port_name": "port"}),
    (SHIPPING_STATS, {"cargo_type": "cargo_type", "route": "route"}),
    (ROUTE_ECONOMICS, _LEG_LABELS),
    (ROUTE_ARCHIVE, _LEG_LABELS),
    (ROUTE_QUOTES, _LEG_LABELS),
    (ICE_FILES, {"region": "region"}),
)


def _with_table_name(spec: TableSpec, report: DataFrame) -> DataFrame:
    return report.selectExpr(f"'{spec.name}' AS table_name", "*")


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each constraint in the pending cargo and route feeds and stored scores.

    These are the same counts that `sources.writers` uses to reject a batch.
    """

    def check_constraints(input_spec: TableSpec, target_spec: TableSpec) -> DataFrame:
        return _with_table_name(
            input_spec,
            count_violations(read_table(spark, source, input_spec), target_spec),
        )

    # Earlier scoring runs always populated the required columns, but did not enforce these rules.
    is_unenforced = F.col("rule").isin("month_range", UNIQUE_KEY)
    return union_all(
        [
            check_constraints(CARGO_REPORTS, SHIPPING_STATS),
            check_constraints(ROUTE_QUOTES, ROUTE_ECONOMICS),
            check_constraints(CORRIDOR_METRICS, CORRIDOR_METRICS).filter(is_unenforced),
        ]
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report the null count and null rate of each column with nulls in the four stored tables."""
    counts = union_all(
        _with_table_name(spec, null_counts(read_table(spark, source, spec)))
        for spec in STORED_TABLES
    )
    return counts.filter("n_null > 0").selectExpr("*", "n_null / n_rows AS null_share")


def label_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find and count labels that differ from a more frequent one only in case or padding.

    All jobs compare strings exactly, so each variant silently changes a score: a `Polar` leg counts
    as non-polar, and a padded port name fails to join. Frequency ties are broken by sort order.
    Pending feeds and the route archive are also checked if the source has them.
    """

    def read_labels(spec: TableSpec, column_kinds: dict[str, str]) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{kind}' AS kind, {name} AS label)"
            for name, kind in column_kinds.items()
        )
        return read_table(spark, source, spec).selectExpr(
            f"inline(array({structs_sql}))"
        )

    variant_window = Window.partitionBy("kind", folded("label")).orderBy(
        F.desc("uses"), "label"
    )
    available_tables = [
        table for table in LABEL_COLUMNS if has_table(spark, source, table[0])
    ]
    return (
        union_all(read_labels(*table) for table in available_tables or LABEL_COLUMNS)
        .filter("label IS NOT NULL")
        .groupBy("kind", "label")
        .agg(F.expr("count(*) AS uses"))
        .withColumns(
            {
                f"usual_{name}": F.first(name).over(variant_window)
                for name in ("label", "uses")
            }
        )
        .filter("label != usual_label")
    )


def duplicate_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Find legs that duplicate an earlier leg, ignoring id, source and load time.

    Each duplicate produces its own pairings, which overweights its port pair in the route index.
    """
    legs = read_table(spark, source, ROUTE_ECONOMICS).drop("source", "loaded_at")
    dedup_columns = [name for name in legs.columns if name != "leg_id"]
    duplicate_groups = (
        legs.groupBy(*dedup_columns)
        .agg(F.expr("min(leg_id) AS original_leg_id"), F.expr("count(*) AS entries"))
        .filter("entries > 1")
    )
    return (
        lookup_join(legs, duplicate_groups, dedup_columns, "inner", null_safe=True)
        .filter("leg_id != original_leg_id")
        .select("leg_id", "corridor_id", "original_leg_id", "entries")
    )
