from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.operators.keyed import get_latest_records, upsert
from icelane.operators.quantiles import compress_weighted_values
from icelane.operators.ranking import rank_by_range_buckets, rank_within_groups
from icelane.operators.skew import SKEW_THRESHOLD_SETTING
from icelane.operators.statistics import (
    correlation_matrix,
    describe,
    sample_regression_line,
)
from icelane.operators.timeseries import summarize_series, find_monthly_gaps
from tests.support import assert_same_rows, rows_by_key

RUN_TIME = datetime(2030, 1, 2, 3, 4)


def make_df(spark, schema, *rows):
    names = [field.split()[0] for field in schema.split(", ")]
    return create_seed_table(spark, (dict(zip(names, row)) for row in rows), schema)


@pytest.mark.parametrize("order", [["id"], ["day", "id"]])
def test_get_latest_records_returns_entire_row_including_nulls(spark, order):
    df = make_df(
        spark,
        "k int, day int, id int, v string",
        (None, 1, 1, "old"),
        (None, 1, 2, None),
    )
    assert_same_rows(
        get_latest_records(df, ["k"], order, n=F.count("*")).collect(),
        [(None, 1, 2, None, 2)],
    )


def test_upsert_writes_nulls_and_preserves_unlisted_columns(spark):
    schema = "k int, value int, source string"
    target_df = make_df(spark, schema, (1, 10, "old"), (2, 20, "old"))
    updates_df = make_df(spark, schema, (1, None, "new"), (3, 30, "new"))
    merged_df = upsert(target_df, updates_df, ["k"], ["value"])
    assert_same_rows(
        merged_df.collect(), [(1, None, "old"), (2, 20, "old"), (3, 30, "new")]
    )


@pytest.mark.parametrize(("null_safe", "values"), [(True, [2]), (False, [1, 2])])
def test_upsert_matches_null_keys_only_when_null_safe(spark, null_safe, values):
    schema = "year int, month int, value int"
    target_df, updates_df = (
        make_df(spark, schema, (2020, None, value)) for value in (1, 2)
    )
    merged_df = upsert(target_df, updates_df, ["year", "month"], ["value"], null_safe)
    assert sorted(row.value for row in merged_df.collect()) == values


@pytest.mark.parametrize("descending", [False, True])
def test_skew_aware_ranking_matches_single_window_ranking(spark, descending):
    rng = Random(4)
    pool = [None, 0.0, 1e-9, -1e-9, 1e12, -3.5, 7.0, 7.0, 7.0]
    values = [
        rng.choice([*pool, rng.uniform(6.99, 7.01), rng.gauss(0, 50)])
        for _ in range(600)
    ]
    df = make_df(
        spark, "id int, g int, x double", *((i, i % 3, x) for i, x in enumerate(values))
    )
    expected_df, actual_df = (
        rank_within_groups(df, ["g"], ["x"], "rank", is_skewed, descending)
        for is_skewed in (None, F.col("g") > 0)
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("descending", [False, True])
def test_range_bucket_ranking_matches_single_window_ranking(
    spark, settings, descending
):
    settings({SKEW_THRESHOLD_SETTING: 20})
    rng = Random(6)
    pool = [None, 0, 70, 70]
    values = [rng.choice([*pool, *rng.sample(range(-99, 99), 4)]) for _ in range(600)]
    groups = [None, 1, 2] * 200
    df = make_df(spark, "id int, g int, x int", *zip(range(600), groups, values))
    expected_df = rank_within_groups(df, ["g"], ["x"], "rank", None, descending)
    actual_df = rank_by_range_buckets(
        df, ["g"], "x", "rank", width=10, tasks=4, descending=descending
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_compress_weighted_values_preserves_total_weight_and_bounds_error(spark):
    rng = Random(5)
    weights = [rng.choice([1, 1, 1, 3, 400]) for _ in range(1000)]
    compressed = dict(
        compress_weighted_values(
            make_df(spark, "x int, w long", *enumerate(weights)), [], "x", "w", 20
        ).collect()
    )
    rank_error = np.cumsum(weights) - np.cumsum(
        [compressed.get(x, 0) for x in range(1000)]
    )
    assert len(compressed) <= 20 and rank_error[-1] == 0
    assert rank_error.min() >= 0 and rank_error.max() < sum(weights) / 20


def test_statistics_work_without_group_keys(spark):
    df = make_df(
        spark, "x int, y int, flat int", *((x, 2 * x + 1, 5) for x in (1, 2, 3, 10))
    )
    summary = describe(df, ["x"]).first()
    assert (summary.q25, summary.q50, summary.q75) == (1.75, 2.5, 4.75)

    matrix = rows_by_key(
        correlation_matrix(df, ["x", "y", "flat"]), "measure_a", "measure_b"
    )
    assert {pair: cell.r for pair, cell in matrix.items()} == {
        (a, b): None if "flat" in (a, b) else pytest.approx(1)
        for a in df.columns
        for b in df.columns
    }
    line_df = sample_regression_line(df, "x", "y", points=4)
    assert_same_rows(
        line_df.collect(),
        [(0, 1.0, 3.0), (1, 4.0, 9.0), (2, 7.0, 15.0), (3, 10.0, 21.0)],
    )


def test_summarize_series_picks_earliest_tied_peak(spark):
    df = make_df(
        spark, "year int, v double", (2021, None), (2020, 0.8), (2019, 0.8), (2018, 0.1)
    )
    assert tuple(summarize_series(df, [], "year", "v").first()) == (
        2018,
        0.1,
        2021,
        None,
        2019,
        0.8,
    )


def test_monthly_gaps_span_year_boundaries(spark):
    months = [(2000, 3), (2000, 4), (2000, 6), (2000, 12), (2001, 1), (2003, 1)]
    assert_same_rows(
        find_monthly_gaps(make_df(spark, "year int, month int", *months), []).collect(),
        [(2000, 5, 2000, 5, 1), (2000, 7, 2000, 11, 5), (2001, 2, 2002, 12, 23)],
    )
