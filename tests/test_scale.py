"""Tests for query plan structure and code paths specific to large or skewed tables."""

import pytest
from pyspark.sql import functions as F

from icelane.duckdb_sql import load_duckdb_sql
from icelane.operators import skew
from icelane.plans.reports import REPORTS
from icelane.plans.routes.repair import route_table_repair
from icelane.sources.filesystem import WorkingTable
from icelane.streaming.routes import stream_route_pairing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    get_final_plan,
    get_physical_plan,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SKEW_HANDLING_REPORTS = (
    "route_savings_report",
    "top_routes",
    "saving_zone_summary",
    "route_comparison_view",
    "weight_sensitivity",
)


def test_lookup_join_splits_skewed_partition_with_aqe(spark, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS k", "sha1(string(id)) AS v"
    )
    lookup_df = spark.range(5000).groupBy(F.expr("id % 1000 AS k")).count()
    assert "skew=true" in get_final_plan(skew.lookup_join(skewed_df, lookup_df, ["k"]))


@pytest.mark.parametrize("frequent", ["0", "NULL"])
def test_salted_lookup_join_distributes_hot_key_without_aqe(spark, settings, frequent):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        f"IF(id % 3 = 0, {frequent}, id % 1000) AS k", "id"
    )
    lookup_df = spark.range(900).selectExpr("id AS k", "-id AS v")
    joined_df = skew.salted_lookup_join(skewed_df, lookup_df, ["k"], ["id"])
    assert (
        max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 9_000
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "k", "left").collect()
    )


def test_tiled_join_distributes_single_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("1 AS k", "id", "id % 2 = 0 AS is_left")
    left_df = df.filter("is_left").selectExpr("k", "id AS a")
    right_df = df.filter("NOT is_left").selectExpr("k", "id AS b")
    joined_df = skew.tiled_join(
        left_df, right_df, ["k"], skew.count_join_sides(df, ["k"], "is_left")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 2000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.fixture
def staged(monkeypatch):
    """Record the label, physical plan and row count of each working table written."""
    tables, original_init = [], WorkingTable.__init__

    def recording_init(table, rows, label, options=None):
        original_init(table, rows, label, options)
        tables.append((label, get_physical_plan(rows), table.rows.count()))

    monkeypatch.setattr(WorkingTable, "__init__", recording_init)
    return tables


def test_shortest_path_iteration_writes_only_improved_ports(spark, tables, staged):
    base_leg = {"corridor_id": 1, "year": 2024, "route": "cape", "distance_nm": 10}
    legs = [
        {**base_leg, "leg_id": n, "origin_port": f"{n}", "dest_port": f"{n + 1}"}
        for n in range(4)
    ]
    assert (
        REPORTS["multi_leg_savings"](spark, tables(route_economics=legs)).count() == 4
    )
    assert [row_count for label, _, row_count in staged if label == "improved"] == [
        1,
        1,
        1,
        1,
        1,
        0,
    ]


@pytest.fixture
def doubled_legs(tables):
    """Create 120 mostly duplicate legs between a few ports, with synthetic misspellings."""
    port_pairs = [
        ("Oslo", "Busan"),
        (" OSLO", "busan"),
        ("Oslo", "BUSAN "),
        ("oslo", None),
        (None, None),
    ]
    distances = [9000, 9001, 100, 0]
    base_leg = {"corridor_id": 1, "year": 2024, "route": "polar"}
    return tables(
        ports=[
            {"port_name": "Oslo", "latitude": 59.9, "longitude": 10.7},
            {"port_name": "Busan", "latitude": 35.1, "longitude": 129.0},
        ],
        route_economics=[
            {
                **base_leg,
                "leg_id": -n,
                "origin_port": origin,
                "dest_port": dest,
                "distance_nm": miles,
            }
            for n, ((origin, dest), miles) in enumerate(
                zip(port_pairs * 24, distances * 30)
            )
        ],
    )


def test_route_repair_shuffles_and_stages_legs_once(
    spark, doubled_legs, settings, staged
):
    settings(NO_BROADCAST_CONF)
    result_df = route_table_repair(spark, doubled_legs)
    assert_matches_sql(result_df, doubled_legs, load_duckdb_sql("route_table_repair"))
    # Expect two exchanges: one for the legs and one for their port annotations.
    assert [
        plan.count("Exchange") for _, plan, row_count in staged if row_count > 10
    ] == [2]
