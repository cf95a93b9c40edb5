"""Pairing counts and mean savings per corridor and saving zone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions.numeric import bucketize, to_unscaled
from icelane.functions.savings import saving_pct
from icelane.method import SAVING_ZONES
from icelane.plans.routes.pairings import (
    PORT_PAIR_KEY,
    process_by_skew,
    filter_measurable_legs,
    pair_legs,
)
from icelane.sources.catalog import DAYS_TYPE, ROUTE_ECONOMICS
from icelane.sources.tables import Source, read_table

ZoneThresholds = Mapping[str, int | None]

# Nullable measures: transit time in tenths of a day, and miles inside emission control areas.
_OPTIONAL_MEASURES = ("tenths", "eca")

# Aggregates over legs grouped by port pair, side (polar or not) and distance.
_LEG_AGGREGATES = {
    "legs": "count(*)",
    "miles": "sum(distance_nm)",
    **{f"{measure}_n": f"count({measure})" for measure in _OPTIONAL_MEASURES},
    **{
        f"{measure}_sum": f"zeroifnull(sum({measure}))"
        for measure in _OPTIONAL_MEASURES
    },
}


def _pairwise_zone_totals(legs: DataFrame, zones: ZoneThresholds) -> DataFrame:
    """Return one row per pairing with its contribution to its zone's totals."""
    saving = saving_pct(F.col("other_distance_nm"), F.col("polar_distance_nm"))
    return (
        pair_legs(legs, "distance_nm", *_OPTIONAL_MEASURES)
        .withColumns({"saving": saving, "saving_zone": bucketize(saving, zones)})
        .selectExpr(
            "corridor_id",
            "saving_zone",
            "1L AS pairings",
            "saving",
            *(
                f"double(other_{x}) - polar_{x} AS {x}_saved"
                for x in _OPTIONAL_MEASURES
            ),
            *(
                f"bigint(other_{x} IS NOT NULL AND polar_{x} IS NOT NULL) AS {x}_n"
                for x in _OPTIONAL_MEASURES
            ),
        )
    )


def _with_cumulative_polar_totals(
    leg_totals: DataFrame, zones: ZoneThresholds
) -> DataFrame:
    """Add `<aggregate>_<n>`: totals over polar legs whose pairing with the row is in zone n or better.

    Each non-polar row is sorted among the polar legs at the distance whose saving equals the zone
    threshold. Preceding polar legs save more, or following ones if the row's distance is negative.
    """
    port_pair_window = Window.partitionBy(*PORT_PAIR_KEY)
    polar_sums = {
        name: F.expr(f"sum(IF(polar, {name}, 0))") for name in _LEG_AGGREGATES
    }

    def sum_above_threshold(name: str, threshold: int | None) -> Column:
        port_pair_total = F.col(f"all_{name}")
        if threshold is None:
            return port_pair_total
        ordered_window = port_pair_window.orderBy(
            F.expr(f"distance_nm * IF(polar, 100L, 100L - {threshold})"),
            F.expr("IF(polar, 0, -signum(distance_nm))"),
        )
        running_total = polar_sums[name].over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.when(F.expr("distance_nm > 0"), running_total).otherwise(
            port_pair_total - running_total
        )

    totals = {
        f"all_{name}": total.over(port_pair_window)
        for name, total in polar_sums.items()
    }
    cumulative_totals = {
        f"{name}_{zone_index}": sum_above_threshold(name, threshold)
        for zone_index, threshold in enumerate(zones.values())
        for name in _LEG_AGGREGATES
    }
    return leg_totals.withColumns(totals).withColumns(cumulative_totals)


def _grouped_zone_totals(legs: DataFrame, zones: ZoneThresholds) -> DataFrame:
    """Like `_pairwise_zone_totals`, but with one row per port pair, non-polar distance and zone.

    Distances are whole miles, so a port pair aggregates to few rows regardless of its leg count.
    """
    leg_totals = legs.groupBy(*PORT_PAIR_KEY, "polar", "distance_nm").agg(
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in _LEG_AGGREGATES.items())
    )

    def polar_totals_in_zone(zone_index: int, zone: str) -> Column:
        previous_totals = {
            name: f"{name}_{zone_index - 1}" if zone_index else 0
            for name in _LEG_AGGREGATES
        }
        zone_totals = (
            F.expr(f"{name}_{zone_index} - {previous_totals[name]} AS polar_{name}")
            for name in _LEG_AGGREGATES
        )
        return F.struct(F.lit(zone).alias("saving_zone"), *zone_totals)

    return (
        _with_cumulative_polar_totals(leg_totals, zones)
        .filter("NOT polar")
        .select(
            "*",
            F.inline(
                F.array(
                    *(
                        polar_totals_in_zone(*indexed_zone)
                        for indexed_zone in enumerate(zones)
                    )
                )
            ),
        )
        .filter("polar_legs > 0")
        .selectExpr(
            "corridor_id",
            "saving_zone",
            "legs * polar_legs AS pairings",
            "100 * legs * (polar_legs - polar_miles / distance_nm) AS saving",
            *(
                f"1D * polar_{x}_n * {x}_sum - 1D * {x}_n * polar_{x}_sum AS {x}_saved"
                for x in _OPTIONAL_MEASURES
            ),
            *(f"{x}_n * polar_{x}_n AS {x}_n" for x in _OPTIONAL_MEASURES),
        )
    )


def saving_zone_summary(
    spark: SparkSession, source: Source, zones: ZoneThresholds = SAVING_ZONES
) -> DataFrame:
    """Return the pairing count and mean distance, days and ECA miles saved per corridor and zone.

    ECA miles are those sailed inside emission control areas. `zones` is ordered from best to worst.
    """
    legs = filter_measurable_legs(
        read_table(spark, source, ROUTE_ECONOMICS)
    ).withColumns(
        {
            "tenths": to_unscaled(F.col("avg_transit_days"), DAYS_TYPE.scale),
            "eca": F.col("distance_eca_nm"),
        }
    )
    partial_totals = process_by_skew(
        legs,
        partial(_grouped_zone_totals, zones=zones),
        partial(_pairwise_zone_totals, zones=zones),
    )
    return partial_totals.groupBy("corridor_id", "saving_zone").agg(
        F.expr("sum(pairings) AS pairings"),
        F.expr(
            "sum(pairings) / sum(sum(pairings)) OVER (PARTITION BY corridor_id) AS share"
        ),
        F.expr("sum(saving) / sum(pairings) AS mean_saving"),
        F.expr("try_divide(sum(tenths_saved), 10 * sum(tenths_n)) AS mean_days_saved"),
        F.expr("try_divide(sum(eca_saved), sum(eca_n)) AS mean_eca_saved"),
    )
