"""Schemas for the corridor model's raw feeds, lookup tables and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from icelane.method import COMPONENTS, POLAR, WEIGHTS
from icelane.sources.spec import Field, TableSpec

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
EXTENT_TYPE = DecimalType(8, 4)
VOLUME_TYPE = DecimalType(10, 3)
DAYS_TYPE = DecimalType(5, 1)
SCORE_TYPE = DecimalType(6, 4)
WEIGHT_TYPE = DecimalType(4, 3)

ICE_SOURCE = "ice feed v4"

# Read-only lookup tables, maintained externally.

CORRIDORS = TableSpec(
    "corridors",
    (
        Field("corridor_id", BIGINT, required=True),
        Field("corridor_name", STRING),
        Field("region", STRING),
    ),
    key=("corridor_id",),
)

PORTS = TableSpec(
    "ports",
    (
        Field("port_name", STRING, required=True),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
    ),
    key=("port_name",),
)

SANCTION_COUNTS = TableSpec(
    "sanction_counts",
    (
        Field("corridor_id", BIGINT, required=True),
        Field("year", INT, required=True),
        Field("packages", INT),
    ),
    key=("corridor_id", "year"),
)

WEIGHT_SCENARIOS = TableSpec(
    "weight_scenarios",
    (
        Field("scenario_id", BIGINT, required=True),
        Field("scenario_name", STRING),
        *(Field(component.weight_column, WEIGHT_TYPE) for component in COMPONENTS),
    ),
    key=("scenario_id",),
)

ROUTE_ARCHIVE = TableSpec(
    "route_archive",
    (
        Field("leg_id", BIGINT, required=True),
        Field("corridor_id", BIGINT, required=True),
        Field("year", ShortType(), required=True),
        Field("route", STRING, required=True, max_length=30),
        Field("origin_port", STRING, max_length=50),
        Field("dest_port", STRING, max_length=50),
        Field("distance_nm", INT),
        Field("avg_transit_days", DecimalType(4, 1)),
        Field("source", STRING),
        Field("loaded_at", TIMESTAMP_NTZ, stamped=True),
    ),
    key=("leg_id",),
)

# Raw feeds. A repeated report or quote id is a duplicate delivery of the same record.

ICE_FILES = TableSpec(
    "ice_files",
    (
        Field("file_id", BIGINT, required=True),
        Field("region", STRING, required=True),
        Field("file_name", STRING, required=True),
        Field("fetched_at", TIMESTAMP_NTZ, required=True),
        Field("body", STRING),
    ),
    key=("file_id",),
)

CARGO_REPORTS = TableSpec(
    "cargo_reports",
    (
        Field("report_id", BIGINT, required=True),
        Field("corridor_id", BIGINT),
        Field("year", INT),
        Field("volume_mt", DOUBLE),
        Field("source", STRING),
        Field("reported_at", TIMESTAMP_NTZ, required=True),
    ),
)

ROUTE_QUOTES = TableSpec(
    "route_quotes",
    (
        Field("quote_id", BIGINT, required=True),
        Field("corridor_id", BIGINT),
        Field("origin_port", STRING),
        Field("dest_port", STRING),
        Field("route", STRING),
        Field("distance_nm", INT),
        Field("distance_eca_nm", INT),
        Field("avg_transit_days", DOUBLE),
        Field("quoted_at", TIMESTAMP_NTZ, required=True),
    ),
)

# Stored tables, maintained by the load and scoring jobs.

ICE_EXTENT = TableSpec(
    "ice_extent",
    (
        Field("region", STRING, required=True, max_length=50),
        Field("year", INT, required=True),
        Field("month", INT, required=True, between=(1, 12)),
        Field("extent_mkm2", EXTENT_TYPE),
        Field("anomaly_mkm2", EXTENT_TYPE),
        Field("source", STRING, default=ICE_SOURCE),
        Field("loaded_at", TIMESTAMP_NTZ, stamped=True),
    ),
    key=("region", "year", "month"),
    cluster_by=("year", "region"),
    kept=("source",),
)

SHIPPING_STATS = TableSpec(
    "shipping_stats",
    (
        Field("corridor_id", BIGINT, required=True),
        Field("year", INT, required=True),
        Field("cargo_type", STRING, max_length=50),
        Field("route", STRING, max_length=30, default=POLAR),
        Field("volume_mt", VOLUME_TYPE),
        Field("vessel_count", INT),
        Field("source", STRING),
        Field("loaded_at", TIMESTAMP_NTZ, stamped=True),
    ),
    key=("corridor_id", "year", "cargo_type", "route"),
    cluster_by=("cargo_type", "route", "corridor_id"),
    kept=("vessel_count", "loaded_at"),
    precedence=CARGO_REPORTS.pick("reported_at", "report_id"),
)

ROUTE_ECONOMICS = TableSpec(
    "route_economics",
    (
        Field("leg_id", BIGINT, required=True),
        Field("corridor_id", BIGINT, required=True),
        Field("year", INT, required=True),
        Field("route", STRING, required=True, max_length=30),
        Field("origin_port", STRING, max_length=100),
        Field("dest_port", STRING, max_length=100),
        Field("distance_nm", INT),
        Field("distance_eca_nm", INT),
        Field("avg_transit_days", DAYS_TYPE),
        Field("source", STRING),
        Field("loaded_at", TIMESTAMP_NTZ, stamped=True),
    ),
    key=("leg_id",),
    cluster_by=("corridor_id", "origin_port", "dest_port"),
)

CORRIDOR_METRICS = TableSpec(
    "corridor_metrics",
    (
        # Surrogate key assigned on insert; a higher id means a later insert.
        Field("metric_id", BIGINT),
        Field("corridor_id", BIGINT, required=True),
        Field("year", INT, required=True),
        Field("month", INT, between=(1, 12)),
        *(Field(component.column, SCORE_TYPE) for component in COMPONENTS),
        Field("potential", SCORE_TYPE),
        *(
            Field(
                component.weight_column, WEIGHT_TYPE, default=WEIGHTS[component.column]
            )
            for component in COMPONENTS
        ),
        Field("calculated_at", TIMESTAMP_NTZ, stamped=True),
    ),
    key=("corridor_id", "year", "month"),
    # Earlier runs wrote duplicate keys. Those rows are kept as history until the table is repaired.
    row_key=("corridor_id", "year", "month", "metric_id"),
    cluster_by=("corridor_id",),
)

LOOKUP_TABLES = (CORRIDORS, PORTS, SANCTION_COUNTS, WEIGHT_SCENARIOS, ROUTE_ARCHIVE)
FEEDS = (ICE_FILES, CARGO_REPORTS, ROUTE_QUOTES)
STORED_TABLES = (ICE_EXTENT, SHIPPING_STATS, ROUTE_ECONOMICS, CORRIDOR_METRICS)
ALL_TABLES = (*LOOKUP_TABLES, *FEEDS, *STORED_TABLES)
