"""Clean, validate and deduplicate raw legs into a verified route table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icelane.functions.geo import great_circle_nm
from icelane.functions.labels import folded
from icelane.operators.skew import detect_skewed_keys, lookup_join
from icelane.plans.routes.network import (
    DISTANCE_TOLERANCE_NM,
    join_port_attribute,
    port_position,
)
from icelane.session import run_concurrently
from icelane.sources.catalog import PORTS, ROUTE_ECONOMICS, STRING
from icelane.sources.filesystem import Location, WorkingTable, materialize
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import Source, read_table

UNVERIFIED_LEGS = TableSpec(
    "unverified_legs", (*ROUTE_ECONOMICS.fields, Field("status", STRING))
)

_PORT_COLUMNS = ("origin_port", "dest_port")
_LABEL_COLUMNS = ("route", *_PORT_COLUMNS)
_DEDUP_COLUMNS = (
    "corridor_id",
    "year",
    *_LABEL_COLUMNS,
    "distance_nm",
    "distance_eca_nm",
    "avg_transit_days",
)

_COMPRESSION_OPTIONS = {"compression": "zstd"}


def _resolve_port_names(legs: DataFrame, ports: DataFrame) -> DataFrame:
    """Map each raw `port_name` in the legs to its canonical name and position (`meant`)."""
    port = F.struct(
        F.col("port_name").alias("listed_name"), port_position().alias("position")
    )
    unambiguous_ports = (
        ports.groupBy(folded("port_name").alias("fold"))
        .agg(F.max(port).alias("similar"), F.count("*").alias("n"))
        .filter("n = 1")
    )
    raw_names = (
        legs.selectExpr("explode(array(origin_port, dest_port)) AS port_name")
        .distinct()
        .join(ports.select("port_name", port.alias("exact")), "port_name", "left")
        .withColumn("fold", folded("port_name"))
    )
    matched = lookup_join(raw_names, unambiguous_ports, ["fold"])
    return matched.selectExpr("port_name", "coalesce(exact, similar) AS meant")


def _with_lane_hash(df: DataFrame) -> DataFrame:
    """Add `lane`, a hash of the normalized port pair that is used only to co-locate rows."""
    return df.withColumn("lane", F.xxhash64(*map(folded, _PORT_COLUMNS)))


def _summarize_port_pairs(legs: DataFrame) -> DataFrame:
    """Return the leg count and minimum positive distance for each raw port pair."""
    return legs.groupBy(*_PORT_COLUMNS).agg(
        F.expr("count(*) AS n_legs"),
        F.expr("min(IF(distance_nm > 0, distance_nm, NULL)) AS distance_nm"),
    )


def _is_too_short() -> Column:
    return F.col("note.shortest") - F.col("distance_nm") > DISTANCE_TOLERANCE_NM


def _collect_lane_issues(port_pairs: DataFrame, port_mapping: DataFrame) -> DataFrame:
    """Build a `notes` map per lane of port pairs with a misspelled or unknown port or a too-short leg."""
    min_distance = great_circle_nm(
        F.col("origin_meant.position"), F.col("dest_meant.position")
    )
    issue = F.struct(
        F.coalesce("origin_meant.listed_name", "origin_port").alias("origin_port"),
        F.coalesce("dest_meant.listed_name", "dest_port").alias("dest_port"),
        (F.isnull("origin_meant") | F.isnull("dest_meant")).alias("is_unknown"),
        min_distance.alias("shortest"),
    )
    is_misspelled = F.expr(
        "note.origin_port != origin_port OR note.dest_port != dest_port"
    )
    flagged_pairs = (
        join_port_attribute(
            port_pairs.drop("n_legs"), port_mapping, "meant", "left", port_pairs
        )
        .withColumn("note", issue)
        .filter(is_misspelled | F.col("note.is_unknown") | _is_too_short())
    )
    issues_by_pair = F.map_from_entries(
        F.collect_list(F.struct(F.struct(*_PORT_COLUMNS), "note"))
    )
    return (
        _with_lane_hash(flagged_pairs)
        .groupBy("lane")
        .agg(issues_by_pair.alias("notes"))
    )


def _normalize_legs(legs: DataFrame, lane_issues: DataFrame) -> DataFrame:
    """Normalize route and port names, adding a `changed` flag and any validation error (`flaw`)."""
    validation_error = (
        F.when(F.col("note.is_unknown"), "unknown_port")
        .when(F.zeroifnull("distance_nm") <= 0, "no_distance")
        .when(_is_too_short(), "too_short")
    )
    labels = {
        "route": folded("route"),
        **{name: F.coalesce(f"note.{name}", name) for name in _PORT_COLUMNS},
    }
    changed = F.array(*_LABEL_COLUMNS) != F.col("entered")
    return (
        legs.join(lane_issues, "lane", "left")
        .withColumn("note", F.try_element_at("notes", F.struct(*_PORT_COLUMNS)))
        .withColumns({"entered": F.array(*_LABEL_COLUMNS), **labels})
        .select(*legs.columns, changed.alias("changed"), validation_error.alias("flaw"))
    )


def _classify_legs(
    legs: DataFrame, lane_issues: DataFrame, is_skewed: Column | None
) -> DataFrame:
    """Normalize the legs and assign each a `status`.

    A single shuffle by lane serves both the issue join and the deduplication window. Skewed lanes
    are too large for one task, so their duplicates are found with an aggregation instead.
    """
    unskewed_legs = legs if is_skewed is None else legs.filter(~is_skewed)
    # Sorting by corridor and lane produces smaller files. A hash join avoids a second sort.
    dedup_window = Window.partitionBy(
        *dict.fromkeys(["corridor_id", "lane", *_DEDUP_COLUMNS])
    )
    normalized = _normalize_legs(
        unskewed_legs.repartition("lane"), lane_issues.hint("shuffle_hash")
    )
    normalized = normalized.withColumn("first_id", F.min("leg_id").over(dedup_window))
    if is_skewed is not None:
        skewed_legs = materialize(
            _normalize_legs(legs.filter(is_skewed), lane_issues.filter(is_skewed)),
            "busy-legs",
        )
        first_ids = skewed_legs.groupBy(*_DEDUP_COLUMNS).agg(
            F.min("leg_id").alias("first_id")
        )
        # Adding leg_id to the join key spreads any number of duplicates across partitions.
        id_lookup = first_ids.withColumn("leg_id", F.col("first_id"))
        normalized = normalized.unionByName(
            lookup_join(
                skewed_legs, id_lookup, ["leg_id", *_DEDUP_COLUMNS], null_safe=True
            )
        )
    status = F.coalesce("flaw", F.expr("IF(leg_id = first_id, 'kept', 'duplicate')"))
    return normalized.select(
        *ROUTE_ECONOMICS.columns, "changed", status.alias("status")
    )


def route_table_repair(
    spark: SparkSession, source: Source, store_root: Location | None = None
) -> DataFrame:
    """Normalize route and port names, and quarantine invalid and duplicate legs.

    Route names are trimmed and lowercased. An unlisted port is replaced by a listed port if exactly
    one matches it ignoring case and padding. A leg's `status` is the first that applies of
    'unknown_port', 'no_distance', 'too_short' (below the great-circle distance), 'duplicate' (of a
    leg with a lower id) and 'kept'. Kept legs overwrite the route table of the store at `store_root`,
    and the rest overwrite `unverified_legs`. Returns the normalized labels and status of every leg.
    """
    legs, ports = (read_table(spark, source, spec) for spec in (ROUTE_ECONOMICS, PORTS))
    port_pairs = WorkingTable(
        _summarize_port_pairs(legs), "port-pairs", _COMPRESSION_OPTIONS
    )
    port_mapping = WorkingTable(
        _resolve_port_names(port_pairs.rows, ports), "port-spellings"
    )
    lane_issues = WorkingTable(
        _collect_lane_issues(port_pairs.rows, port_mapping.rows), "lane-notes"
    )
    is_skewed = detect_skewed_keys(
        _with_lane_hash(port_pairs.rows), "lane", F.col("n_legs")
    )
    classified = WorkingTable(
        _classify_legs(_with_lane_hash(legs), lane_issues.rows, is_skewed),
        "judged-legs",
        _COMPRESSION_OPTIONS,
    ).rows
    for table in (port_pairs, port_mapping, lane_issues):
        table.release()

    store = Store(spark, store_root)
    is_valid = F.col("status") == "kept"

    def overwrite_table(spec: TableSpec, df: DataFrame) -> None:
        store.table(spec).replace(df.select(*spec.columns))

    run_concurrently(
        spark,
        [
            lambda: overwrite_table(ROUTE_ECONOMICS, classified.filter(is_valid)),
            lambda: overwrite_table(UNVERIFIED_LEGS, classified.filter(~is_valid)),
        ],
    )
    return classified.select(
        "leg_id", "corridor_id", *_LABEL_COLUMNS, "changed", "status"
    )
