"""Port network reports: route sample selection, distance validation and shortest paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.geo import great_circle_nm, unit_vector
from icelane.functions.numeric import logistic_score
from icelane.functions.savings import saving_pct
from icelane.method import DEFAULT_METHOD, Method
from icelane.operators.graph import shortest_distances
from icelane.operators.keyed import union_all
from icelane.operators.skew import salted_lookup_join
from icelane.plans.datasets import read_corridor_regions
from icelane.plans.routes.pairings import (
    HAS_PORTS,
    IS_POLAR,
    PORT_PAIR_KEY,
    roll_up_port_pairs,
    aggregate_port_pairs,
)
from icelane.sources.catalog import PORTS, ROUTE_ARCHIVE, ROUTE_ECONOMICS
from icelane.sources.tables import Source, read_table

# Selection criteria for the route sample; see `route_selection`.
MIN_NORTHERN_LATITUDE = 35.0
LONG_HAUL_NM = 5000
CANAL_ROUTES = ("canal_east", "canal_west")

# Distances are rounded, so a leg may be this much shorter than the great-circle distance.
DISTANCE_TOLERANCE_NM = 1

# Waypoints of the polar passage from west to east, as (latitude, longitude) in degrees.
POLAR_WAYPOINTS = {
    "Kara Gate": (70.4, 57.0),
    "Dikson": (73.5, 80.5),
    "Tiksi": (71.6, 128.9),
    "Pevek": (69.7, 170.3),
    "Bering Strait": (65.7, -169.0),
}

# Minimum latitude for a port between the first and last waypoints to count as on the passage.
PASSAGE_LATITUDE = 65

# HyperLogLog sketches use 2**15 registers, for a standard error of 0.6%.
SKETCH_BITS = 15


def join_port_attribute(
    routes: DataFrame, ports: DataFrame, attribute: str, how: str, legs: DataFrame
) -> DataFrame:
    """Join a column of `ports` onto `routes` as `origin_<attribute>` and `dest_<attribute>`.

    The joins are salted for ports that are hot keys in `legs`, from which `routes` was derived.
    """
    joined = routes
    for endpoint in ("origin", "dest"):
        port_lookup = ports.selectExpr(
            f"port_name AS {endpoint}_port", f"{attribute} AS {endpoint}_{attribute}"
        )
        joined = salted_lookup_join(
            joined, port_lookup, [f"{endpoint}_port"], routes.columns, how, legs
        )
    return joined


def port_position() -> Column:
    """Return a port's position as a unit vector, or null unless both coordinates are valid."""
    is_valid = F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    return F.when(is_valid, unit_vector(F.col("latitude"), F.col("longitude")))


def _read_port_positions(spark: SparkSession, source: Source) -> DataFrame:
    ports = read_table(spark, source, PORTS)
    return ports.withColumn("position", port_position()).filter("position IS NOT NULL")


def _classify_port_pairs(
    legs: DataFrame,
    ports: DataFrame,
    north_of: float,
    long_haul_nm: int,
    canal_routes: Sequence[str],
) -> DataFrame:
    """Return the output of `aggregate_port_pairs` with the `route_selection` flags added."""
    is_long_non_polar = F.expr(f"NOT {IS_POLAR}") & (
        F.col("distance_nm") > long_haul_nm
    )
    is_long_haul = (
        F.count_if(F.col("route").isin(*canal_routes) | is_long_non_polar) > 0
    )
    port_pairs = aggregate_port_pairs(
        legs, ["corridor_id"], is_long_haul.alias("long_haul")
    )
    flagged_ports = ports.withColumn(
        "north", F.expr("nanvl(latitude, NULL)") > north_of
    )
    return (
        join_port_attribute(port_pairs, flagged_ports, "north", "left", legs)
        .selectExpr(*port_pairs.columns, "origin_north OR dest_north AS far_north")
        .selectExpr("*", f"far_north IS TRUE AND long_haul AND {HAS_PORTS} AS selected")
    )


def route_selection(
    spark: SparkSession,
    source: Source,
    north_of: float = MIN_NORTHERN_LATITUDE,
    long_haul_nm: int = LONG_HAUL_NM,
    canal_routes: Sequence[str] = CANAL_ROUTES,
) -> DataFrame:
    """Flag the port pairs that qualify for the route sample.

    The polar route is only competitive if at least one port is north of `north_of` and the
    existing route uses a canal or is longer than `long_haul_nm`. `far_north` is null if it cannot
    be determined because of a missing latitude.
    """
    legs = read_table(spark, source, ROUTE_ECONOMICS).filter(HAS_PORTS)
    ports = read_table(spark, source, PORTS)
    classified_pairs = _classify_port_pairs(
        legs, ports, north_of, long_haul_nm, canal_routes
    )
    return classified_pairs.select(*PORT_PAIR_KEY, "far_north", "long_haul", "selected")


def selected_route_index(
    spark: SparkSession, source: Source, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Compute the route component over the `route_selection` sample and over all port pairs.

    Each index is neutral if the corridor has no matching port pairs, and null if no saving can be
    computed from them.
    """
    legs, ports = (read_table(spark, source, spec) for spec in (ROUTE_ECONOMICS, PORTS))
    samples = _classify_port_pairs(
        legs, ports, MIN_NORTHERN_LATITUDE, LONG_HAUL_NM, CANAL_ROUTES
    ).selectExpr(
        "*", "explode(IF(selected, array('whole', 'chosen'), array('whole'))) AS sample"
    )
    index = logistic_score(
        F.col("mean_saving"), method.saving_center, method.saving_scale
    )
    metrics = F.struct("pairs", "pairings", "mean_saving", index.alias("index"))
    totals = (
        roll_up_port_pairs(
            samples, ["corridor_id", "sample"], F.count("*").alias("pairs")
        )
        .groupBy("corridor_id")
        .agg(
            *(
                F.max(F.when(F.col("sample") == x, metrics)).alias(x)
                for x in ("whole", "chosen")
            )
        )
    )
    return (
        read_corridor_regions(spark, source)
        .join(totals, "corridor_id", "left")
        .selectExpr(
            "corridor_id",
            "zeroifnull(chosen.pairs) AS selected_pairs",
            "zeroifnull(chosen.pairings) AS pairings",
            "chosen.mean_saving",
            f"IF(chosen IS NULL, {method.neutral}D, chosen.index) AS selected_index",
            f"IF(whole IS NULL, {method.neutral}D, whole.index) AS unfiltered_index",
        )
    )


def route_distance_check(
    spark: SparkSession, source: Source, allowance_nm: float = DISTANCE_TOLERANCE_NM
) -> DataFrame:
    """Return legs whose reported distance is over `allowance_nm` short of the great circle."""
    legs = (
        read_table(spark, source, ROUTE_ECONOMICS)
        .filter("distance_nm IS NOT NULL")
        .select("leg_id", *PORT_PAIR_KEY, "route", "distance_nm")
    )
    min_distance = great_circle_nm(F.col("origin_position"), F.col("dest_position"))
    return (
        join_port_attribute(
            legs, _read_port_positions(spark, source), "position", "inner", legs
        )
        .select(
            "leg_id",
            "corridor_id",
            "route",
            "distance_nm",
            min_distance.alias("great_circle_nm"),
        )
        .selectExpr("*", "great_circle_nm - distance_nm AS shortfall_nm")
        .filter(F.col("shortfall_nm") > allowance_nm)
    )


def _eastbound_distance_nm(start: Column, end: Column, waypoints: Column) -> Column:
    """Return the eastbound distance via `waypoints`, or null if `end` precedes `start`.

    Each location is a struct of `position` and `along`, its longitude offset in degrees from the
    first waypoint. `along` is null for locations off the passage.
    """

    def is_en_route(waypoint: Column) -> Column:
        return waypoint.along.between(
            F.zeroifnull(start.along), F.coalesce(end.along, F.lit(360))
        )

    def add_segment(acc: Column, location: Column) -> Column:
        total_nm = acc.nm + great_circle_nm(acc.position, location.position)
        return F.struct(total_nm.alias("nm"), location.position.alias("position"))

    acc_schema = "struct<nm: double, position: struct<x: double, y: double, z: double>>"
    initial_acc = F.struct(F.lit(0.0), start.position).cast(acc_schema)
    distance = F.aggregate(
        F.filter(waypoints, is_en_route),
        initial_acc,
        add_segment,
        lambda acc: add_segment(acc, end).nm,
    )
    return F.when(start.along > end.along, None).otherwise(distance)


def polar_distance_estimates(
    spark: SparkSession,
    source: Source,
    waypoints: Mapping[str, tuple[float, float]] = POLAR_WAYPOINTS,
) -> DataFrame:
    """Estimate the polar distance and saving for port pairs that have no polar leg.

    The estimate follows great circles from origin to destination through the passage's waypoints,
    in whichever direction is shorter. A port on the passage enters or exits it at its own
    longitude. Land is ignored, so use this only to shortlist pairs for accurate measurement.
    """
    (_, first_lon), *_, (_, last_lon) = waypoints.values()

    def longitude_offset(lon: Column) -> Column:
        return F.pmod(lon - first_lon, 360)

    def make_location(lat: Column, lon: Column, on_passage: Column) -> Column:
        offset = F.when(on_passage, longitude_offset(lon))
        return F.struct(unit_vector(lat, lon).alias("position"), offset.alias("along"))

    waypoint_array = F.array(
        *(
            make_location(*map(F.lit, coords), F.lit(True))
            for coords in waypoints.values()
        )
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    on_passage = (lat >= PASSAGE_LATITUDE) & (
        longitude_offset(lon) <= longitude_offset(F.lit(last_lon))
    )
    ports = _read_port_positions(spark, source).withColumn(
        "place", make_location(lat, lon, on_passage)
    )
    origin = F.col("origin_place")
    dest = F.col("dest_place")
    polar_nm = F.least(
        _eastbound_distance_nm(origin, dest, waypoint_array),
        _eastbound_distance_nm(dest, origin, waypoint_array),
    )
    legs = read_table(spark, source, ROUTE_ECONOMICS).filter("distance_nm > 0")
    pairs_without_polar = (
        legs.groupBy(*PORT_PAIR_KEY)
        .agg(
            F.expr("min(distance_nm) AS rival_nm"),
            F.expr(f"bool_or({IS_POLAR}) AS has_polar"),
        )
        .filter("NOT has_polar")
    )
    return (
        join_port_attribute(pairs_without_polar, ports, "place", "inner", legs)
        .withColumn("estimated_polar_nm", polar_nm)
        .withColumn(
            "saving_pct", saving_pct(F.col("rival_nm"), F.col("estimated_polar_nm"))
        )
        .select(*PORT_PAIR_KEY, "rival_nm", "estimated_polar_nm", "saving_pct")
    )


def multi_leg_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shortest-path distances from the busiest port, with and without polar legs."""
    edges = (
        read_table(spark, source, ROUTE_ECONOMICS)
        .filter(f"{HAS_PORTS} AND distance_nm > 0")
        .selectExpr(
            "origin_port AS source",
            "dest_port AS target",
            "bigint(distance_nm) AS best_nm",
            f"IF({IS_POLAR}, NULL, bigint(distance_nm)) AS without_polar_nm",
        )
    )
    busiest_port = (
        edges.groupBy("source").count().orderBy(F.desc("count"), "source").limit(1)
    )
    distances = shortest_distances(
        edges,
        busiest_port.selectExpr("source AS node"),
        ["best_nm", "without_polar_nm"],
    )
    return (
        distances.filter("best_nm > 0")
        .withColumnRenamed("node", "port_name")
        .withColumn(
            "saving_pct", saving_pct(F.col("without_polar_nm"), F.col("best_nm"))
        )
    )


def approx_port_pair_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct port pairs per route, by year and across all years.

    The all-years row has a null year and is computed by merging the yearly HyperLogLog sketches.
    """
    legs = union_all(
        read_table(spark, source, spec)
        .filter(HAS_PORTS)
        .selectExpr("route", "year", "xxhash64(origin_port, dest_port) AS pair")
        for spec in (ROUTE_ECONOMICS, ROUTE_ARCHIVE)
    )
    yearly_sketches = legs.groupBy("route", "year").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("pair", SKETCH_BITS).alias("sketch"),
    )
    return yearly_sketches.groupingSets(
        [["route", "year"], ["route"]], "route", "year"
    ).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS port_pairs"),
    )
