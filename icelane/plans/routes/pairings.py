"""Build and aggregate pairings: a polar and a non-polar leg with the same corridor and ports.

Most port pairs have only a few legs, but the number of pairings is quadratic, so it explodes for
skewed keys. Only the report that lists pairings builds them all. Everything else pre-aggregates
each side of a skewed port pair, which is valid because a saving,
100 * (1 - polar * (1 / other)), has one factor from each side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.method import POLAR
from icelane.operators.skew import split_skewed_rows, tiled_join

PORT_COLUMNS = ("origin_port", "dest_port")
PORT_PAIR_KEY = ("corridor_id", *PORT_COLUMNS)

IS_POLAR = f"route = '{POLAR}'"
HAS_PORTS = "origin_port IS NOT NULL AND dest_port IS NOT NULL"


def port_pair_label() -> Column:
    return F.expr("concat(origin_port, ' → ', dest_port)")


def with_polar_flag_and_factor(routes: DataFrame) -> DataFrame:
    """Add the `polar` flag and the leg's saving `factor` (null if no saving can be computed)."""
    return routes.selectExpr(
        "*",
        f"{IS_POLAR} AS polar",
        f"IF({IS_POLAR}, double(distance_nm), try_divide(1, distance_nm)) AS factor",
    )


def filter_measurable_legs(routes: DataFrame) -> DataFrame:
    """Apply `with_polar_flag_and_factor` and keep legs with both ports and a non-null `factor`."""
    return with_polar_flag_and_factor(routes).filter(
        f"{HAS_PORTS} AND factor IS NOT NULL"
    )


def pair_legs(
    legs: DataFrame, *columns: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Return one row per pairing, with both legs' `columns` as `polar_<name>` and `other_<name>`.

    Pass the `sizes` of skewed port pairs for `tiled_join`, unless those pairs have already been
    pre-aggregated or excluded.
    """
    polar_legs, other_legs = (
        legs.filter(condition).selectExpr(
            *PORT_PAIR_KEY, *(f"{name} AS {side}_{name}" for name in columns)
        )
        for side, condition in (("polar", "polar"), ("other", "NOT polar"))
    )
    return tiled_join(polar_legs, other_legs, PORT_PAIR_KEY, sizes)


def pair_unskewed_legs(legs: DataFrame, *columns: str) -> DataFrame:
    """Like `pair_legs`, but in one pass and without a join. Port pairs must not be skewed."""

    def collect_legs(side: str, condition: Column) -> Column:
        leg = F.struct(*(F.col(name).alias(f"{side}_{name}") for name in columns))
        return F.collect_list(F.when(condition, leg)).alias(f"{side}_legs")

    return (
        legs.repartition(*PORT_PAIR_KEY)
        .groupBy(*PORT_PAIR_KEY)
        .agg(
            collect_legs("polar", F.col("polar")),
            collect_legs("other", ~F.col("polar")),
        )
        .select(*PORT_PAIR_KEY, "other_legs", F.inline("polar_legs"))
        .select("*", F.inline("other_legs"))
        .drop("other_legs")
    )


def process_by_skew(
    legs: DataFrame,
    skewed_fn: Callable[[DataFrame], DataFrame],
    unskewed_fn: Callable[[DataFrame], DataFrame] = lambda legs: legs,
) -> DataFrame:
    """Apply `skewed_fn` to legs of skewed port pairs and `unskewed_fn` to the rest, then union."""
    unskewed_legs, skewed_legs = split_skewed_rows(legs, PORT_PAIR_KEY, "polar")
    if skewed_legs is None:
        return unskewed_fn(legs)
    return unskewed_fn(unskewed_legs).unionByName(skewed_fn(skewed_legs))


def aggregate_port_pairs(
    routes: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates per port pair for `compute_saving_totals`, plus `extra_aggs`.

    No join is needed: the sum over a port pair's pairings is the product of the sums over its
    two sides.
    """
    return (
        with_polar_flag_and_factor(routes)
        .groupBy(*group_cols, *PORT_COLUMNS)
        .agg(
            F.expr("count_if(polar) * count_if(NOT polar) AS pairings"),
            F.expr(
                "count(IF(polar, factor, NULL)) * count(IF(polar, NULL, factor)) AS savings"
            ),
            F.expr(
                "sum(IF(polar, factor, NULL)) * sum(IF(polar, NULL, factor)) AS ratios"
            ),
            *extra_aggs,
        )
    )


def roll_up_port_pairs(
    pair_sums: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up `aggregate_port_pairs` rows to `compute_saving_totals` columns, plus `extra_aggs`."""
    pairings, savings, ratios = (
        F.expr(f"sum(IF({HAS_PORTS}, {name}, 0))")
        for name in ("pairings", "savings", "ratios")
    )
    mean_saving = 100 * (1 - F.try_divide(ratios, savings))
    return pair_sums.groupBy(*group_cols).agg(
        pairings.alias("pairings"),
        savings.alias("savings"),
        mean_saving.alias("mean_saving"),
        *extra_aggs,
    )


def compute_saving_totals(
    routes: DataFrame, group_cols: Sequence[str] = ("corridor_id",)
) -> DataFrame:
    """Return the `pairings` and `savings` counts and `mean_saving` for each group that has legs."""
    return roll_up_port_pairs(aggregate_port_pairs(routes, group_cols), group_cols)
