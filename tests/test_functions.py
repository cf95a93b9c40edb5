import csv
import math
import statistics
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from icelane.functions import csv_text, numeric, savings, series
from icelane.functions.geo import EARTH_RADIUS_NM, great_circle_nm, unit_vector
from icelane.functions.literals import create_seed_table, timestamp_ntz_literal
from icelane.functions.regression import LinearFit
from icelane.method import SAVING_ZONES

INT32 = st.integers(-(2**31), 2**31 - 1)
few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, data_type, values):
    """Apply `function` to each value, unpacking tuples into arguments of the same type."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    names = [f"v{i}" for i in range(len(rows[0]))]
    schema = ", ".join(f"{name} {data_type}" for name in names)
    df = create_seed_table(spark, (dict(zip(names, row)) for row in rows), schema)
    return [row[0] for row in df.select(function(*map(F.col, names))).collect()]


def evaluate_over_series(spark, function, *value_lists):
    def to_index_map(values):
        return F.map_from_arrays(F.transform(values, lambda _, i: i), values)

    results = evaluate_column_function(
        spark,
        lambda values: function(to_index_map(values)),
        "array<double>",
        value_lists,
    )
    return [[r[i] for i in sorted(r)] if isinstance(r, dict) else r for r in results]


def test_clip_preserves_nulls(spark):
    assert evaluate_column_function(
        spark, numeric.clip, "double", [-0.1, 0.4, 1.2, None]
    ) == [0, 0.4, 1, None]


def test_sigmoid_handles_extreme_values(spark):
    assert evaluate_column_function(
        spark, numeric.sigmoid, "double", [-1000, 0, 1000]
    ) == [0, 0.5, 1]


def test_bucketize_assigns_boundary_values_to_lower_bucket(spark):
    zones = evaluate_column_function(
        spark,
        lambda x: numeric.bucketize(x, SAVING_ZONES),
        "double",
        [25.1, 25, 10, 0, None],
    )
    assert zones == ["high", "medium", "low", "none", None]


def test_compound_growth_is_null_when_undefined(spark):
    cases = [(1, 4, 2), (1, 0, 3), (0, 1, 1), (-1, 1, 1), (2, 2, 0), (None, 1, 1)]
    rates = evaluate_column_function(
        spark, numeric.compound_growth_pct, "double", cases
    )
    assert rates == [100, -100, None, None, None, None]


def test_formatted_saving_rounds_half_away_from_zero_without_negative_zero(spark):
    def format_saving(baseline, candidate):
        return numeric.format_signed(
            savings.rounded_saving_pct(baseline, candidate), "%"
        )

    cases = [(2000, 1999), (2000, 2001), (20000, 20001), (100, 93), (0, 5), (None, 5)]
    assert evaluate_column_function(spark, format_saving, "int", cases) == [
        "+0.1%",
        "-0.1%",
        "+0.0%",
        "+7.0%",
        None,
        None,
    ]


@few_large_examples
@given(st.lists(st.tuples(INT32.filter(bool), INT32), min_size=60, max_size=60))
def test_savings_ordering_and_rounding_match_exact_fractions(spark, pairs):
    int_max = 2**31 - 1
    pairs = [
        *pairs,
        (int_max, -int_max + 1),
        (int_max - 1, -int_max + 2),
        (int_max - 2, -int_max + 3),
    ]
    exact = [
        Fraction(100 * (baseline - candidate), baseline)
        for baseline, candidate in pairs
    ]

    def build_saving_struct(*pair):
        funcs = (
            savings.saving_pct,
            savings.saving_tiebreak,
            savings.rounded_saving_pct,
        )
        return F.struct(*(func(*pair) for func in funcs))

    results = evaluate_column_function(spark, build_saving_struct, "int", pairs)
    sort_keys = [result[:2] for result in results]
    assert [sorted(sort_keys).index(key) for key in sort_keys] == [
        sorted(exact).index(x) for x in exact
    ]
    tenths = [int(abs(x) * 10 + Fraction(1, 2)) * (1 if x > 0 else -1) for x in exact]
    assert [result[2] for result in results] == [Decimal(n) / 10 for n in tenths]


def test_min_max_scale_handles_constant_series_and_nulls(spark):
    assert evaluate_over_series(
        spark, lambda s: series.min_max_scale(s, 0.5), [5, 5, None], [1, None, 2, 5]
    ) == [
        [0.5, 0.5, None],
        [0, None, 0.25, 1],
    ]
    inverted = evaluate_over_series(
        spark, lambda s: series.min_max_scale(s, 1.0, invert=True), [5], [1, 2, 5]
    )
    assert inverted == [[1], [1, 0.75, 0]]


def test_z_scores_use_population_stddev_and_skip_nulls(spark):
    scores = evaluate_over_series(
        spark, series.z_scores, [1, 3, None], [0.1] * 3, [7], [None], []
    )
    assert scores == [[-1, 1, None], [None] * 3, [None], [None], []]


def test_z_scores_propagate_nulls_when_enabled(spark):
    scores = evaluate_over_series(
        spark, lambda s: series.z_scores(s, propagate_nulls=True), [1, 3, None], [1, 3]
    )
    assert scores == [[None] * 3, [-1, 1]]


def test_median_interpolates(spark):
    medians = evaluate_over_series(
        spark, series.median, [10, 1, None, 3, 2], [3, 1, 2], [None], []
    )
    assert medians == [2.5, 2, None, None]


def test_linear_fit_returns_null_when_undefined(spark):
    points = {
        "line": [(1, 3.0), (2, 5.5), (4, 9.0), (9, None)],
        "flat y": [(x, 0.1) for x in range(50)],
        "flat x": [(3, y / 7) for y in range(50)],
        "single": [(1, 1.0)],
    }
    rows = ({"g": g, "x": x, "y": y} for g, pairs in points.items() for x, y in pairs)
    df = create_seed_table(spark, rows, "g string, x int, y double").repartition(7)
    fit = LinearFit("x", "y")
    fits = {
        row[0]: row[1:]
        for row in df.groupBy("g").agg(fit.slope, fit.intercept, fit.r).collect()
    }
    x, y = zip(*points["line"][:3])
    assert fits["line"] == pytest.approx(
        (*statistics.linear_regression(x, y), statistics.correlation(x, y))
    )
    assert fits["flat y"] == (0, pytest.approx(0.1), None)
    assert fits["flat x"] == fits["single"] == (None, None, None)


def test_great_circle_handles_date_line_and_antipodal_points(spark):
    def distance(lat_a, lon_a, lat_b, lon_b):
        return great_circle_nm(unit_vector(lat_a, lon_a), unit_vector(lat_b, lon_b))

    distances_nm = evaluate_column_function(
        spark,
        distance,
        "double",
        [(0, 179, 0, -179), (35, 10, -35, -170), (5, 5, 5, 5)],
    )
    assert distances_nm == pytest.approx(
        [math.radians(angle) * EARTH_RADIUS_NM for angle in (2, 180, 0)]
    )


@few_large_examples
@given(st.lists(st.text('a1 ,"', min_size=1, max_size=12), min_size=100, max_size=100))
def test_field_splitting_matches_csv_module(spark, lines):
    actual = evaluate_column_function(
        spark,
        lambda x: F.transform(csv_text.fields_of(x), csv_text.unquote),
        "string",
        lines,
    )
    expected = [next(csv.reader([line], skipinitialspace=True)) for line in lines]
    assert [[v.strip() for v in row] for row in actual] == [
        [v.strip() for v in row] for row in expected
    ]


def test_long_quoted_field_is_parsed_intact(spark):
    line = '1,"' + 'x,""' * 50_000 + '",2'
    (fields,) = evaluate_column_function(spark, csv_text.fields_of, "string", [line])
    assert [len(field) for field in fields] == [1, 200_002, 1]


def test_number_parsing_accepts_only_decimal_and_scientific_notation(spark):
    texts = [" +1.5e1 ", ".5", "7.", "NaN", "inf", "1d", "0x1p3", "1 2", "", "e5"]
    assert evaluate_column_function(spark, csv_text.number_in, "string", texts) == [
        15,
        0.5,
        7,
        *[None] * 7,
    ]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Oslo"})
    time_in_dst_gap = datetime(2025, 3, 30, 2, 30)
    assert (
        spark.range(1).select(timestamp_ntz_literal(time_in_dst_gap)).first()[0]
        == time_in_dst_gap
    )
