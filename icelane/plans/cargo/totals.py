"""Cargo totals: reconciliation, breakdown by cargo type, and rollups across corridors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.method import POLAR, TOTAL
from icelane.sources.catalog import SHIPPING_STATS
from icelane.sources.tables import Source, read_table

# The cargo types that sum to a total.
CARGO_TYPES = ("gas", "oil", "ore", "containers", "general")


def cargo_reconciliation(
    spark: SparkSession, source: Source, kinds: Sequence[str] = CARGO_TYPES
) -> DataFrame:
    """Return the years in which a corridor's polar cargo types don't sum to the scored total."""
    return (
        read_table(spark, source, SHIPPING_STATS)
        .filter((F.col("route") == POLAR) & F.col("cargo_type").isin(TOTAL, *kinds))
        .groupBy("corridor_id", "year")
        .agg(
            F.expr(f"max(volume_mt) FILTER (WHERE cargo_type = '{TOTAL}') AS total_mt"),
            F.expr(
                f"sum(volume_mt) FILTER (WHERE cargo_type != '{TOTAL}') AS kinds_mt"
            ),
        )
        .filter("kinds_mt IS NOT NULL AND total_mt IS DISTINCT FROM kinds_mt")
        .selectExpr(
            "*",
            "CAST(total_mt - kinds_mt AS DECIMAL(20, 3)) AS difference_mt",
            """CASE WHEN total_mt IS NULL THEN 'no_total'
                    WHEN total_mt > kinds_mt THEN 'kinds_short'
                    ELSE 'kinds_over' END AS finding""",
        )
    )


def cargo_mix_report(
    spark: SparkSession, source: Source, kinds: Sequence[str] = CARGO_TYPES
) -> DataFrame:
    """Compute each cargo type's share of a corridor's polar cargo and its contribution to growth.

    `growth_points` is the type's year-over-year change as a percentage of the previous calendar
    year's total. `is_driver` flags the type with the largest absolute change, with ties broken
    alphabetically. Window partitions are bounded by one corridor, with one row per year and type.
    """
    year_partition = "PARTITION BY corridor_id, year"
    type_window = "OVER (PARTITION BY corridor_id, cargo_type ORDER BY year)"
    yoy_change = f"IF(lag(year) {type_window} + 1L = year, volume_mt - lag(volume_mt) {type_window}, NULL)"
    change_rank = (
        f"row_number() OVER ({year_partition} ORDER BY abs(change_mt) DESC, cargo_type)"
    )
    annual_total = f"max(IF(cargo_type = '{TOTAL}', double(volume_mt), NULL)) OVER ({year_partition})"
    return (
        read_table(spark, source, SHIPPING_STATS)
        .filter((F.col("route") == POLAR) & F.col("cargo_type").isin(TOTAL, *kinds))
        .filter("volume_mt IS NOT NULL")
        .repartition("corridor_id")
        .selectExpr("*", f"{annual_total} AS total")
        .filter(F.col("cargo_type") != TOTAL)
        .selectExpr(
            "*",
            f"{yoy_change} AS change_mt",
            f"lag(total) {type_window} AS earlier_total",
        )
        .selectExpr(
            "corridor_id",
            "year",
            "cargo_type",
            "volume_mt",
            "try_divide(volume_mt, total) AS share",
            "change_mt",
            "try_divide(100 * change_mt, earlier_total) AS growth_points",
            f"(change_mt != 0) IS TRUE AND {change_rank} = 1 AS is_driver",
        )
    )


def cargo_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cargo, vessels and corridors by year and route, with subtotals and a grand total.

    `level` distinguishes a subtotal from a group whose route is null.
    """
    return (
        read_table(spark, source, SHIPPING_STATS)
        .filter(F.col("cargo_type") == TOTAL)
        .cube("year", "route")
        .agg(
            F.expr(
                "array('year_route', 'year', 'route', 'all')[int(grouping_id())] AS level"
            ),
            F.expr("count(DISTINCT corridor_id) AS n_corridors"),
            F.expr("sum(volume_mt) AS volume_mt"),
            F.expr("sum(vessel_count) AS vessels"),
        )
        .select("level", "year", "route", "n_corridors", "volume_mt", "vessels")
    )
