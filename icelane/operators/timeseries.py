"""Operators for periodic time series that process any number of series at once.

Each series has one row per period, so window partition size is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icelane.functions.numeric import exact_mean
from icelane.operators.skew import lookup_join


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    period: str,
    *columns: str,
    adjacent: bool = False,
) -> DataFrame:
    """Add a lagged `previous_<column>` within each series for `period` and each of `columns`.

    If `adjacent` is set, only the immediately preceding period is used, so gaps produce nulls.
    """
    window = Window.partitionBy(*by).orderBy(period)
    lagged_cols = {name: F.lag(name).over(window) for name in (period, *columns)}
    if adjacent:
        is_consecutive = lagged_cols[period] + 1 == F.col(period)
        lagged_cols = {
            name: F.when(is_consecutive, value) for name, value in lagged_cols.items()
        }
    return rows.withColumns(
        {f"previous_{name}": value for name, value in lagged_cols.items()}
    )


def summarize_series(
    rows: DataFrame, by: Sequence[str], period: str, value_col: str
) -> DataFrame:
    """Return the first, last and peak of each series as `first_period`, `first_value`, etc.

    The first and last values may be null. Ties for the peak go to the earliest period.
    """
    peak_sort_key = (
        f"IF(`{value_col}` IS NULL, NULL, struct(`{value_col}`, -bigint(`{period}`)))"
    )
    return rows.groupBy(*by).agg(
        F.min(period).alias("first_period"),
        F.min_by(value_col, period).alias("first_value"),
        F.max(period).alias("last_period"),
        F.max_by(value_col, period).alias("last_value"),
        F.max_by(period, F.expr(peak_sort_key)).alias("peak_period"),
        F.max(value_col).alias("peak_value"),
    )


def compute_seasonal_baselines(
    rows: DataFrame, by: Sequence[str], value_col: str, in_baseline: Column
) -> DataFrame:
    """Compute the count `n` and exact mean `baseline` of a decimal column over the baseline period.

    `by` identifies the series and the season. Seasons with no values in the period are omitted.
    """
    scale = rows.schema[value_col].dataType.scale
    return (
        rows.filter(in_baseline & F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(value_col).alias("n"),
            exact_mean(value_col, scale).alias("baseline"),
        )
    )


def with_anomaly(
    rows: DataFrame, by: Sequence[str], value_col: str, in_baseline: Column
) -> DataFrame:
    """Add `anomaly`: the value minus its seasonal baseline, or null if there is no baseline."""
    baselines = compute_seasonal_baselines(rows, by, value_col, in_baseline).drop("n")
    anomaly = F.col(value_col).cast("double") - F.col("baseline")
    return (
        lookup_join(rows, baselines, by).withColumn("anomaly", anomaly).drop("baseline")
    )


def find_monthly_gaps(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find ranges of consecutive missing months in each series, based on `year` and `month`.

    Each year's months are packed into a bitmask before the shuffle, and unpacked only if there is
    a gap within that year or between it and the previous observation.
    """
    years_with_gaps = (
        rows.groupBy(*by, "year")
        .agg(
            F.expr("bit_or(shiftleft(1, month)) AS seen"),
            F.expr("year * 12L + max(month) - 1 AS last_seen"),
        )
        .transform(with_previous, by, "year", "last_seen")
        .filter("last_seen - previous_last_seen IS DISTINCT FROM bit_count(seen)")
    )
    # Index months from January of year 0 so that gaps can span year boundaries.
    observed_months_sql = """array_prepend(
        transform(filter(sequence(1, 12), m -> getbit(seen, m) = 1), m -> year * 12L + m - 1),
        previous_last_seen)"""
    return (
        years_with_gaps.selectExpr(*by, f"{observed_months_sql} AS observed")
        .selectExpr("*", "posexplode(observed) AS (index, before)")
        .selectExpr(*by, "before + 1 AS first", "get(observed, index + 1) - 1 AS last")
        .filter("first <= last")
        .selectExpr(
            *by,
            "int(floor(first / 12)) AS start_year",
            "int(pmod(first, 12)) + 1 AS start_month",
            "int(floor(last / 12)) AS end_year",
            "int(pmod(last, 12)) + 1 AS end_month",
            "last - first + 1 AS n_months",
        )
    )
