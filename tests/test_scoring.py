"""Tests for scoring against hand-calculated cases and required invariants."""

from collections import Counter

import pytest
from icelane.plans.cargo.growth import cargo_cagr, cargo_growth_report
from icelane.plans.routes.savings import route_savings_report, top_routes
from icelane.plans.scores.league import weight_sensitivity
from icelane.plans.scoring.rescore import incremental_rescore
from icelane.sources.tables import read_table
from tests.support import column, rows_by_key, write_tables

# Public figures for one real corridor: cargo in million tonnes and cumulative sanction packages
# from 2014 to 2024, and the polar and current distance of twelve port pairs in nautical miles.
VOLUMES = [
    3.930,
    3.982,
    5.392,
    7.200,
    12.700,
    31.530,
    32.010,
    34.850,
    34.340,
    36.254,
    37.920,
]
PACKAGES = [1, 1, 1, 1, 1, 1, 1, 1, 9, 11, 14]
DISTANCES = {
    ("Rotterdam", "Singapore"): (10000, 20915),
    ("Rotterdam", "Shanghai"): (7935, 20215),
    ("Hamburg", "Yokohama"): (7113, 12106),
    ("Saint Petersburg", "Vladivostok"): (7816, 13274),
    ("Oslo", "Busan"): (7344, 11935),
    ("London", "Shenzhen"): (8766, 13055),
    ("Dongguan", "Bordeaux"): (9374, 12724),
    ("Sydney", "Murmansk"): (9408, 14280),
    ("Guangao", "Lisboa"): (9488, 12144),
    ("Wellington", "Stockholm"): (11496, 14693),
    ("Ohshima", "Monaco"): (9207, 10002),
    ("Los Angeles", "London"): (8497, 7749),
}

CORRIDOR_ROWS = [{"corridor_id": 1, "region": "basin"}]


def make_yearly_rows(value_col, values, **labels):
    return [
        {**labels, "year": year, value_col: value}
        for year, value in enumerate(values, 2014)
    ]


def make_cargo_rows(volumes):
    return make_yearly_rows(
        "volume_mt", volumes, corridor_id=1, cargo_type="total", route="polar"
    )


def make_leg_rows(distances):
    rows = [
        {
            "origin_port": origin,
            "dest_port": dest,
            "route": "canal" if route_index else "polar",
            "distance_nm": distance_nm,
        }
        for (origin, dest), route_distances in distances.items()
        for route_index, distance_nm in enumerate(route_distances)
    ]
    return [
        {**row, "leg_id": leg_id, "corridor_id": 1, "year": 2024}
        for leg_id, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def real_corridor(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("real"),
        corridors=CORRIDOR_ROWS,
        shipping_stats=make_cargo_rows(VOLUMES),
        sanction_counts=make_yearly_rows("packages", PACKAGES, corridor_id=1),
        route_economics=make_leg_rows(DISTANCES),
    )


def test_cargo_growth_for_real_corridor(spark, real_corridor):
    assert cargo_cagr(spark, real_corridor).first().cagr_pct == pytest.approx(
        25.443331, abs=5e-7
    )
    (decline_row,) = (
        cargo_growth_report(spark, real_corridor).filter("NOT is_growing").collect()
    )
    assert (decline_row.year, round(decline_row.growth_pct, 4)) == (2022, -1.4634)


def test_route_savings_for_real_corridor(spark, real_corridor):
    report = rows_by_key(route_savings_report(spark, real_corridor), "saving_order")
    assert (report[1].label, report[1].saving_text) == ("Los Angeles → London", "-9.7%")
    zone_counts = Counter(row.saving_zone for row in report.values())
    assert zone_counts == {"high": 8, "medium": 2, "low": 1, "none": 1}
    top_destinations = column(top_routes(spark, real_corridor), "dest_port", "place")
    assert top_destinations == ["Shanghai", "Singapore", "Yokohama"]
