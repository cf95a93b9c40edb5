"""Polar route savings reports: per pairing, top-k per corridor, and per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import bucketize, logistic_score, format_signed
from icelane.functions.savings import rounded_saving_pct, saving_pct, saving_tiebreak
from icelane.method import DAYS_SAVED_BANDS, SAVING_ZONES, DEFAULT_METHOD, Method
from icelane.operators.keyed import top_k_per_group, union_all
from icelane.operators.ranking import rank_within_groups
from icelane.operators.skew import detect_skewed_keys, count_join_sides
from icelane.plans.routes.pairings import (
    HAS_PORTS,
    PORT_PAIR_KEY,
    PORT_COLUMNS,
    process_by_skew,
    filter_measurable_legs,
    pair_unskewed_legs,
    pair_legs,
    port_pair_label,
    compute_saving_totals,
    with_polar_flag_and_factor,
)
from icelane.sources.catalog import ROUTE_ARCHIVE, ROUTE_ECONOMICS
from icelane.sources.filesystem import materialize
from icelane.sources.tables import Source, read_table


def _distance_columns() -> tuple[Column, Column]:
    return F.col("other_distance_nm"), F.col("polar_distance_nm")


def _with_saving(pairings: DataFrame) -> DataFrame:
    return pairings.withColumns(
        {
            "saving_pct": saving_pct(*_distance_columns()),
            "tiebreak": saving_tiebreak(*_distance_columns()),
        }
    )


def route_savings_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pairing's distance and days saved, with its label, bands and rank in its corridor.

    Pairing counts per corridor are computed before the join, so that skewed corridors and port
    pairs can be split for joining and ranking. This takes three scans of the routes and one join,
    whose output is materialized if ranking will read it again.
    """
    legs = with_polar_flag_and_factor(
        read_table(spark, source, ROUTE_ECONOMICS)
    ).filter(HAS_PORTS)
    side_counts = materialize(
        count_join_sides(legs, PORT_PAIR_KEY, "polar", "corridor_id"), "side-sizes"
    )
    is_skewed = detect_skewed_keys(
        side_counts, "corridor_id", weight=F.expr("lefts * rights")
    )
    skewed_counts = None if is_skewed is None else side_counts.filter(is_skewed)
    pairings = pair_legs(
        legs, "leg_id", "distance_nm", "avg_transit_days", sizes=skewed_counts
    )
    if is_skewed is not None:
        pairings = materialize(pairings, "pairings")
    days_saved = F.expr("other_avg_transit_days - polar_avg_transit_days")
    savings = _with_saving(pairings).withColumn("saving_days", days_saved)
    ranked = rank_within_groups(
        savings, ["corridor_id"], ["saving_pct", "tiebreak"], "saving_order", is_skewed
    )
    return ranked.select(
        "polar_leg_id",
        "other_leg_id",
        "corridor_id",
        port_pair_label().alias("label"),
        "saving_pct",
        "saving_days",
        bucketize(F.col("saving_pct"), SAVING_ZONES).alias("saving_zone"),
        bucketize(F.col("saving_days"), DAYS_SAVED_BANDS).alias("days_band"),
        format_signed(rounded_saving_pct(*_distance_columns()), "%").alias(
            "saving_text"
        ),
        "saving_order",
    )


def top_routes(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` pairings by saving in each corridor, breaking ties by lowest leg id."""

    def select_candidate_legs(legs: DataFrame) -> DataFrame:
        """Keep the top `k` legs per join side for each possible sign of the paired leg's distance."""
        legs_by_sign = legs.selectExpr("*", "explode(array(1, 0, -1)) AS sign")
        top_legs = top_k_per_group(
            legs_by_sign,
            [*PORT_PAIR_KEY, "polar", "sign"],
            [F.expr("factor * sign"), "leg_id"],
            k,
        )
        return top_legs.select(*legs.columns).distinct()

    columns = ("leg_id", "distance_nm", "route")
    legs = filter_measurable_legs(read_table(spark, source, ROUTE_ECONOMICS))
    candidates = process_by_skew(
        legs.select(*PORT_PAIR_KEY, "polar", "factor", *columns), select_candidate_legs
    )
    order_by = [
        F.desc("saving_pct"),
        F.desc("tiebreak"),
        "polar_leg_id",
        "other_leg_id",
    ]
    savings = _with_saving(pair_unskewed_legs(candidates, *columns))
    return top_k_per_group(savings, ["corridor_id"], order_by, k).select(
        "corridor_id",
        "place",
        "polar_leg_id",
        "other_leg_id",
        *PORT_COLUMNS,
        "other_route",
        "saving_pct",
    )


def route_index_by_year(
    spark: SparkSession, source: Source, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Compute the route component per corridor and year from archived and current routes.

    The score assumes this component is constant over time; this report checks that assumption.
    """
    routes = union_all(
        read_table(spark, source, spec).select(
            *PORT_PAIR_KEY, "year", "route", "distance_nm"
        )
        for spec in (ROUTE_ECONOMICS, ROUTE_ARCHIVE)
    )
    route_index = logistic_score(
        F.col("mean_saving"), method.saving_center, method.saving_scale
    )
    return (
        compute_saving_totals(routes, ["corridor_id", "year"])
        .filter("savings > 0")
        .selectExpr("corridor_id", "year", "savings AS pairings", "mean_saving")
        .withColumn("route_index", route_index)
    )
