"""Check reports on small synthetic inputs against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest
from icelane.plans.reports import REPORTS
from icelane.plans.routes.repair import UNVERIFIED_LEGS, route_table_repair
from icelane.sources.catalog import PORTS, ROUTE_ECONOMICS
from icelane.sources.store import Store
from tests.support import assert_same_rows, column, rows_by_key

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture
def report(spark, tables):
    """Return a function that runs a named report on the given tables and collects its rows."""
    return lambda name, *options, **table_rows: REPORTS[name](
        spark, tables(**table_rows), *options
    ).collect()


def make_leg_rows(*rows):
    names = ("origin_port", "dest_port", "route", "distance_nm")
    return [
        {"leg_id": i, "corridor_id": 1, "year": 2024, **dict(zip(names, row))}
        for i, row in enumerate(rows)
    ]


def make_port_rows(**coordinates):
    return [
        {"port_name": name, "latitude": lat, "longitude": lon}
        for name, (lat, lon) in coordinates.items()
    ]


def make_cargo_rows(volumes, cargo_type="total"):
    labels = {"corridor_id": 1, "cargo_type": cargo_type, "route": "polar"}
    return [
        {**labels, "year": year, "volume_mt": volume}
        for year, volume in volumes.items()
    ]


def make_ice_rows(extents_by_year):
    return [
        {"region": "a", "year": year, "month": month, "extent_mkm2": extent}
        for year, extents in extents_by_year.items()
        for month, extent in enumerate(extents, 1)
    ]


def make_score_rows(*rows):
    names = ("corridor_id", "year", "potential")
    return [{"metric_id": i, **dict(zip(names, row))} for i, row in enumerate(rows)]


def test_polar_distance_uses_partial_passage_for_ports_along_it(report):
    port_rows = make_port_rows(
        Dikson=(73.5, 80.5),
        Tiksi=(71.6, 128.9),
        Yokohama=(35.4, 139.6),
        Oslo=(59.9, 10.7),
    )
    port_pairs = [
        "Dikson Tiksi",
        "Tiksi Dikson",
        "Tiksi Yokohama",
        "Oslo Tiksi",
        "Yokohama Oslo",
    ]
    cape_legs = make_leg_rows(*((*pair.split(), "cape", 10_000) for pair in port_pairs))
    result = report(
        "polar_distance_estimates", ports=port_rows, route_economics=cape_legs
    )
    distances = {
        f"{row.origin_port} {row.dest_port}": row.estimated_polar_nm for row in result
    }
    assert (
        distances["Dikson Tiksi"]
        == distances["Tiksi Dikson"]
        == pytest.approx(854, abs=1)
    )
    assert distances["Tiksi Yokohama"] == pytest.approx(3892, abs=10)
    assert distances["Yokohama Oslo"] == pytest.approx(
        distances["Oslo Tiksi"] + distances["Tiksi Yokohama"]
    )


def test_label_variants_detects_whitespace_and_case_in_feeds_and_archive(report):
    result = report(
        "label_variants",
        route_economics=make_leg_rows(
            *[("Åre", None, "polar")] * 2, ("Are", None, "polar\t")
        ),
        route_archive=make_leg_rows(("åre\N{NO-BREAK SPACE}", None, "polar")),
        route_quotes=[{"quote_id": 1, "route": "POLAR", "quoted_at": NEW_YEAR}],
        corridors=[{"corridor_id": 1, "region": "basin"}],
        ice_files=[
            {"file_id": 1, "region": "Basin", "file_name": "", "fetched_at": NEW_YEAR}
        ],
    )
    assert sorted(result) == [
        ("port", "åre\N{NO-BREAK SPACE}", 1, "Åre", 2),
        ("region", "basin", 1, "Basin", 1),
        ("route", "POLAR", 1, "polar", 3),
        ("route", "polar\t", 1, "polar", 3),
    ]


def test_duplicate_legs_treats_nulls_as_equal(report):
    rows = make_leg_rows(
        *[("a", None, "polar")] * 3, ("a", None, "polar", 5), (None, "a", "polar")
    )
    assert sorted(report("duplicate_legs", route_economics=rows)) == [
        (1, 1, 0, 3),
        (2, 1, 0, 3),
    ]


def test_excluded_port_pair_changes_route_index(report):
    result = report(
        "selected_route_index",
        corridors=[{"corridor_id": 1}, {"corridor_id": 2}],
        ports=make_port_rows(north=(60, 0), edge=(35, 0), south=(0, 0)),
        route_economics=make_leg_rows(
            ("north", "south", "polar", 6000),
            ("north", "south", "cape", 10_000),
            ("edge", "south", "polar", 9000),
            ("edge", "south", "cape", 10_000),
            ("north", None, "canal_east", 100),
            ("south", "north", "canal_east", 100),
        ),
    )
    assert_same_rows(
        result, [(1, 2, 1, 40.0, 0.7310585786, 0.5), (2, 0, 0, None, 0.5, 0.5)]
    )


def test_route_table_repair_is_idempotent(spark, tables, tmp_path):
    source = tables(
        ports=make_port_rows(
            Åre=(0, 0), Бор=(0, 10), Twin=(None, None), twin=(None, None)
        ),
        route_economics=make_leg_rows(
            (" ÅRE\t", "бор", "Polar ", 700),
            ("Åre", "Бор", "polar", 700),
            ("Бор", "Åre", "polar", 599),
            ("Åre", "TWIN", "polar", 0),
            ("Åre", "twin", "polar", 0),
            ("Åre", "Twin", "polar", 1),
        ),
    )
    assert [
        row[2:] for row in sorted(route_table_repair(spark, source, tmp_path).collect())
    ] == [
        ("polar", "Åre", "Бор", True, "kept"),
        ("polar", "Åre", "Бор", False, "duplicate"),
        ("polar", "Бор", "Åre", False, "too_short"),
        ("polar", "Åre", "TWIN", False, "unknown_port"),
        ("polar", "Åre", "twin", False, "no_distance"),
        ("polar", "Åre", "Twin", False, "kept"),
    ]
    snapshot = Store(spark, tmp_path, source).snapshot(
        [ROUTE_ECONOMICS, PORTS, UNVERIFIED_LEGS]
    )
    assert column(snapshot["unverified_legs"], "leg_id", "leg_id") == [1, 2, 3, 4]
    rerun_rows = rows_by_key(route_table_repair(spark, snapshot), "leg_id")
    assert {leg_id: row[-2:] for leg_id, row in rerun_rows.items()} == {
        0: (False, "kept"),
        5: (False, "kept"),
    }


def test_cargo_mix_picks_first_tied_cargo_type_as_driver(report):
    rows = make_cargo_rows({2020: 10, 2021: 0}) + make_cargo_rows(
        {2020: 6, 2021: 4, 2023: 9}, "gas"
    )
    result = report(
        "cargo_mix_report",
        shipping_stats=rows + make_cargo_rows({2020: 4, 2021: 6}, "oil"),
    )
    assert [row[1:] for row in sorted(result)] == [
        (2020, "gas", 6, 0.6, None, None, False),
        (2020, "oil", 4, 0.4, None, None, False),
        (2021, "gas", 4, None, -2, -20.0, True),
        (2021, "oil", 6, None, 2, 20.0, False),
        (2023, "gas", 9, None, None, None, False),
    ]


def test_cargo_setback_ends_when_volume_recovers_to_peak(report):
    volumes = dict(enumerate([10, 5, None, 5, 10, 20, 15], 2014))
    assert sorted(
        report("cargo_setbacks", shipping_stats=make_cargo_rows(volumes))
    ) == [
        (1, 2014, 10, 2015, -50.0, 2018),
        (1, 2019, 20, 2020, -25.0, None),
    ]


def test_navigation_window_excludes_month_at_threshold_and_picks_first_tied_season(
    report,
):
    rows = make_ice_rows(
        {
            2000: [8] * 12,
            2020: [8, 5, 5, 6, 5, 5, 8, 8, 8, 8, 8, 5],
            2021: [1] * 11,
            2040: [8] * 6 + [1] * 4 + [8] * 2,
        }
    )
    assert sorted(report("navigation_window", ice_extent=rows)) == [
        ("a", 2000, 0, 0, None),
        ("a", 2020, 5, 2, 2),
        ("a", 2040, 4, 4, 7),
    ]
    risk = report("sailing_season_risk", ice_extent=rows)
    assert_same_rows(risk, [("a", 3, 2.0, 0, 2.0, 1.0, 1 / 3)])


def test_winter_only_year_overestimates_mean_extent(report):
    rows = make_ice_rows({2000: [12] * 6 + [6] * 6, 2020: [11, 10, None]})
    result = report("incomplete_year_bias", ice_extent=rows)
    assert_same_rows(result, [("a", 2020, 2, 10.5, 3.0, 7.5)])


def test_ice_break_year_picks_earliest_tied_change_point(report):
    levels = [9] * 5 + [6] * 5 + [3] * 5
    rows = make_ice_rows(
        {year: [level] * 12 for year, level in enumerate(levels, 2000)}
    )
    assert_same_rows(
        report("ice_break_year", ice_extent=rows), [("a", 2005, 9.0, 4.5, 0.75)]
    )


def test_sanction_shock_picks_earliest_tie_and_ignores_jumps_across_gaps(report):
    counts = {2012: 0, 2016: 9, 2017: 12, 2018: 15}
    result = report(
        "sanction_shock",
        sanction_counts=[
            {"corridor_id": 1, "year": y, "packages": n} for y, n in counts.items()
        ],
        corridor_metrics=make_score_rows(
            (1, 2014, 0.1), (1, 2014, 0.8), (1, 2016, 0.6), (1, 2020, 0.9)
        ),
        shipping_stats=make_cargo_rows(
            {2013: 99, 2015: 10, 2017: 2, 2018: None, 2019: 4}
        ),
    )
    assert_same_rows(result, [(1, 2017, 3, 0.7, None, 10.0, 3.0)])


def test_tied_scores_share_rank_and_rank_change_is_null_after_gap(report):
    initial_scores = [(1, 2020, 0.5), (2, 2020, 0.5), (3, 2020, 0.25)]
    later_scores = [
        (1, 2021, 0.9),
        (1, 2021, None),
        (2, 2021, 0.25),
        (3, 2021, 0.5),
        (1, 2022, 0.5),
    ]
    half, quarter = Decimal("0.5"), Decimal("0.25")
    assert sorted(
        report(
            "corridor_ranking",
            corridor_metrics=make_score_rows(*initial_scores, *later_scores),
        )
    ) == [
        (1, 2020, half, 1, 3, None),
        (1, 2022, half, 1, 1, None),
        (2, 2020, half, 1, 3, None),
        (2, 2021, quarter, 2, 2, -1),
        (3, 2020, quarter, 3, 3, None),
        (3, 2021, half, 1, 2, 2),
    ]
