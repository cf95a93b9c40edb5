"""Check the models against dense linear algebra references or on held-out years."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from icelane.method import COMPONENT_COLUMNS
from icelane.plans.models.cargo import cargo_driver_model
from icelane.plans.models.ice import (
    ice_forecast,
    ice_gap_fill,
    ice_season_clusters,
    robust_ice_trend,
)
from icelane.plans.models.outlook import score_outlook
from icelane.plans.models.transit import transit_days_model
from icelane.plans.models.weights import learned_index_weights
from icelane.sources.catalog import ICE_EXTENT, ROUTE_ECONOMICS, SANCTION_COUNTS
from icelane.sources.tables import read_table
from tests.support import TABLES, assert_same_rows, column, connect_duckdb, rows_by_key

OBSERVATIONS_SQL = """
    SELECT region, year, month, extent_mkm2::DOUBLE AS extent
    FROM ice_extent WHERE extent_mkm2 IS NOT NULL
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def tables_with_replaced_column(spark, folder, spec, col_name, sql_expr):
    """Read all tables in `folder`, replacing one column of table `spec` with a SQL expression."""
    source = {table.name: read_table(spark, folder, table) for table in TABLES.values()}
    data_type = spec.schema[col_name].dataType
    return {
        **source,
        spec.name: source[spec.name].withColumn(
            col_name, F.expr(sql_expr).cast(data_type)
        ),
    }


def make_ice_rows(region, extents):
    return [
        {
            "region": region,
            "year": year,
            "month": month,
            "extent_mkm2": round(extent, 4),
        }
        for (year, month), extent in extents.items()
    ]


def bisect(decreasing_func, low, high):
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if decreasing_func(middle) > 0 else (low, middle)
    return low


def test_robust_trend_is_insensitive_to_outlier_year(spark, tables):
    extents = {
        (2000 + t, m): 10 - t / 10 + 5 * (t == 29)
        for t in range(30)
        for m in range(1, 13)
    }
    row = robust_ice_trend(
        spark, tables(ice_extent=make_ice_rows("a", extents))
    ).first()
    assert abs(row.robust_per_decade + 1) < abs(row.plain_per_decade + 1) / 5


def test_gap_fill_is_null_when_year_and_month_are_not_connected(spark, tables):
    extents = {(2000, 1): 5, (2000, 2): 7, (2001, 2): 8, (2002, 3): 1}
    gaps = rows_by_key(
        ice_gap_fill(spark, tables(ice_extent=make_ice_rows("a", extents))),
        "year",
        "month",
    )
    unreachable = dict.fromkeys([(2000, 3), (2001, 3), (2002, 1), (2002, 2)])
    assert {year_month: row.estimate_mkm2 for year_month, row in gaps.items()} == {
        (2001, 1): pytest.approx(6),
        **unreachable,
    }


def test_ice_forecast_beats_mean_baseline_without_data_leakage(spark, sample):
    result = ice_forecast(spark, sample)
    training_means = (
        connect_duckdb(sample)
        .sql(f"""SELECT region, month, avg(extent) AS mean FROM ({OBSERVATIONS_SQL})
            WHERE year < 2020 GROUP BY ALL HAVING count(*) >= 10""")
        .df()
    )
    rows = result.toPandas().merge(training_means, how="outer")
    assert (
        len(rows) == 5 * len(training_means) and rows.forecast_mkm2.between(0, 25).all()
    )
    actual = rows.actual_mkm2.astype(float)
    assert (rows.forecast_mkm2 - actual).abs().mean() <= 0.5 * (
        rows["mean"] - actual
    ).abs().mean()

    masked_source = tables_with_replaced_column(
        spark, sample, ICE_EXTENT, "extent_mkm2", "IF(year < 2020, extent_mkm2, 1)"
    )
    assert_same_rows(
        *(
            df.drop("actual_mkm2").collect()
            for df in (ice_forecast(spark, masked_source), result)
        )
    )


def test_cluster_count_does_not_exceed_distinct_seasonal_profiles(spark, tables):
    profiles = {
        "flat": lambda m: 3,
        "big flat": lambda m: 7,
        "wave": lambda m: m,
        "big wave": lambda m: 3 * m,
    }
    ice_rows = [
        row
        for name, f in profiles.items()
        for row in make_ice_rows(name, {(2000, m): f(m) for m in range(1, 13)})
    ]
    clusters = {
        r.region: r.cluster
        for r in ice_season_clusters(spark, tables(ice_extent=ice_rows)).collect()
    }
    assert (
        clusters["flat"]
        == clusters["big flat"]
        != clusters["wave"]
        == clusters["big wave"]
    )


@pytest.mark.parametrize("packages", ["corridor_id % 7", "3 * year + corridor_id % 7"])
def test_cargo_coefficients_are_null_when_features_are_collinear(
    spark, small_sample, packages
):
    source = tables_with_replaced_column(
        spark, small_sample, SANCTION_COUNTS, "packages", packages
    )
    assert column(cargo_driver_model(spark, source), "coefficient") == [None] * 3


@pytest.mark.parametrize("varying", [3, 4])
def test_learned_weights_are_null_for_constant_or_uncorrelated_components(
    spark, tables, varying
):
    metrics = [
        {"metric_id": n, "corridor_id": n, "year": 2020}
        | {name: n >> bit & 1 for bit, name in enumerate(COMPONENT_COLUMNS)}
        for n in range(2**varying)
    ]
    assert (
        column(learned_index_weights(spark, tables(corridor_metrics=metrics)), "weight")
        == [None] * 4
    )


def test_transit_model_beats_constant_speed_baseline_without_data_leakage(
    spark, sample
):
    result = transit_days_model(spark, sample)
    legs = connect_duckdb(sample).sql("FROM route_economics WHERE distance_nm > 0").df()
    training = legs[legs.year < 2024].dropna(subset="avg_transit_days")
    baseline_speed = training.distance_nm.sum() / training.avg_transit_days.sum()
    rows = legs[legs.year >= 2024].merge(
        result.drop("avg_transit_days").toPandas(), how="outer"
    )
    mae = (rows.predicted_days - rows.avg_transit_days).abs().mean()
    assert (rows.predicted_days > 0).all() and rows.year.notna().all()
    assert (
        mae
        <= 0.4
        * (rows.distance_nm / baseline_speed - rows.avg_transit_days).abs().mean()
    )

    masked_days_expr = "IF(year < 2024, avg_transit_days, 1)"
    masked_result = transit_days_model(
        spark,
        tables_with_replaced_column(
            spark, sample, ROUTE_ECONOMICS, "avg_transit_days", masked_days_expr
        ),
    )
    assert_same_rows(
        *(df.drop("avg_transit_days").collect() for df in (masked_result, result))
    )


def test_outlook_extrapolates_exact_trends_with_zero_width_interval(spark, tables):
    years = range(2014, 2025)
    labels = {"corridor_id": 1, "cargo_type": "total", "route": "polar"}
    source = tables(
        corridors=[{"corridor_id": 1, "region": "a"}, {"corridor_id": 2}],
        ice_extent=make_ice_rows(
            "a", {(y, m): 12 - (y - 2014) / 10 for y in years for m in range(1, 13)}
        ),
        shipping_stats=[
            {**labels, "year": y, "volume_mt": 2 ** (y - 2014)} for y in years
        ],
        sanction_counts=[
            {"corridor_id": 1, "year": y, "packages": y - 2014} for y in years
        ],
    )
    rows = rows_by_key(score_outlook(spark, source), "corridor_id", "year")
    assert len(rows) == 12
    last = rows[1, 2030]
    assert (last.mean_extent, last.volume_mt, last.packages) == pytest.approx(
        (10.4, 2**16, 16)
    )
    assert (last.potential_low, last.potential, last.potential_high) == pytest.approx(
        [0.675] * 3
    )
    assert rows[2, 2030][-3:] == pytest.approx([0.5] * 3)


def test_outlook_reflects_new_sanctions_cargo_collapse_and_early_ice_history(
    spark, tables
):
    def make_yearly_rows(corridor_id, col_name, values, **labels):
        labels["corridor_id"] = corridor_id
        return [
            {**labels, "year": year, col_name: x} for year, x in enumerate(values, 2014)
        ]

    recent_extents = {
        (year, month): 10 for year in range(1995, 2025) for month in range(1, 13)
    }
    early_extents = {
        (year, month): 13 for year in range(1978, 1995) for month in range(1, 13)
    }
    collapsing_volumes = [10, 12, 14, 17, 20, 24, 0, 0, 0, 0, 0]
    source = tables(
        corridors=[
            {"corridor_id": n, "region": "a" if n == 4 else None} for n in range(1, 5)
        ],
        sanction_counts=make_yearly_rows(1, "packages", range(11))
        + make_yearly_rows(2, "packages", [0] * 10 + [10]),
        shipping_stats=make_yearly_rows(
            3, "volume_mt", collapsing_volumes, cargo_type="total", route="polar"
        ),
        ice_extent=make_ice_rows("a", recent_extents | early_extents),
    )
    rows = rows_by_key(score_outlook(spark, source), "corridor_id", "year")
    risks = [rows[1, year].geo_risk for year in range(2025, 2031)]
    assert risks == pytest.approx([5 / 16, 4 / 16, 3 / 16, 2 / 16, 1 / 16, 0])
    steady_width, erratic_width = (
        rows[n, 2025].potential_high - rows[n, 2025].potential_low for n in (1, 2)
    )
    assert 0 < steady_width < erratic_width
    assert rows[3, 2025].volume_mt == rows[3, 2030].volume_mt == 0
    assert rows[3, 2025].potential_high > rows[3, 2025].potential + 0.1
    assert rows[4, 2030].mean_extent < 9.9


def test_transit_model_fits_slow_legs_and_shrinks_rare_routes_toward_others(
    spark, tables
):
    def predict_days(route_specs):
        legs = [
            {
                "route": route,
                "year": 2023,
                "distance_nm": nm,
                "avg_transit_days": nm / speed,
            }
            for route, (speed, count) in route_specs.items()
            for nm in range(1000, 5000, 4000 // count)
        ]
        legs += [
            {"route": route, "year": 2024, "distance_nm": 3000} for route in route_specs
        ]
        rows = [{**leg, "leg_id": i, "corridor_id": 1} for i, leg in enumerate(legs)]
        result = transit_days_model(spark, tables(route_economics=rows))
        return column(result, "predicted_days", "leg_id")

    assert predict_days({"polar": (20, 200)}) == [150]
    cape_days, rare_days, polar_days = predict_days(
        {"cape": (200, 200), "rare": (20, 2), "polar": (20, 40)}
    )
    assert 15 < cape_days < 16 and 50 < rare_days < 120 and 140 < polar_days < 150
