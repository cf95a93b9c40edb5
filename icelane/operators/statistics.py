"""Descriptive statistics in long format, with one row per group and column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icelane.functions.regression import LinearFit
from icelane.operators.quantiles import QUARTILES, with_cumulative_weight


def null_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, n_null, n_rows) for every column, computed in a single pass."""
    null_counts_sql = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in df.columns
    )
    counts = df.selectExpr(f"map({null_counts_sql}) AS nulls", "count(*) AS n_rows")
    return counts.selectExpr("explode(nulls) AS (column_name, n_null)", "n_rows")


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and quartiles, ignoring nulls.

    Quartiles are exact and interpolated. They are derived from sorted counts of distinct values,
    which can spill to disk, whereas `percentile` would hold each group in memory.
    """
    unpivot_sql = ", ".join(
        f"struct('{name}' AS column_name, double(`{name}`) AS x)" for name in columns
    )
    group_cols = [*by, "column_name"]
    value_counts = (
        df.selectExpr(*by, f"inline(array({unpivot_sql}))")
        .groupBy(*group_cols, "x")
        .agg(F.expr("count(x) AS times"), F.expr("x * count(x) AS subtotal"))
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("x")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile(name: str, probability: float) -> Column:
        position = f"{probability}D * (_total - 1)"
        lower, upper = (
            f"min(IF(_so_far > {round_fn}({position}), x, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) AS {name}"
        )

    return (
        with_cumulative_weight(value_counts, group_cols, "x", "times")
        .withColumn("_sum", F.sum("subtotal").over(full_window))
        .selectExpr("*", "times * pow(x - try_divide(_sum, _total), 2) AS _squares")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(times) AS n"),
            F.expr("try_divide(max(_sum), sum(times)) AS mean"),
            F.expr("sqrt(try_divide(sum(_squares), sum(times) - 1)) AS std"),
            F.expr("min(x) AS min_value"),
            *(quantile(name, probability) for name, probability in QUARTILES.items()),
            F.expr("max(x) AS max_value"),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (measure_a, measure_b, n, r) for each column pair, using rows where both are non-null.

    `r` is null if either column is constant, including on the diagonal.
    """
    pairs_sql = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'x', double(`{x}`), 'y', double(`{y}`))"
        for (a, x), (b, y) in combinations_with_replacement(enumerate(columns), 2)
    )
    fit = LinearFit("x", "y")
    upper_triangle = (
        df.selectExpr(*by, f"inline(array({pairs_sql}))")
        .groupBy(*by, "a", "b")
        .agg(fit.n.alias("n"), fit.r.alias("r"))
    )
    column_names = F.lit(list(columns))
    cell = F.col("cell")
    return upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell"
    ).select(
        *by,
        column_names[cell[0]].alias("measure_a"),
        column_names[cell[1]].alias("measure_b"),
        "n",
        F.expr("IF(a = b, signum(r), r) AS r"),
    )


def sample_regression_line(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), points: int = 50
) -> DataFrame:
    """Return (point_no, x, y) on each group's regression line, evenly spaced from min to max x.

    Groups with constant x have no regression line and are omitted.
    """
    fit = LinearFit(x, y)
    fitted_lines = (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            F.min(x).alias("_low"),
            F.max(x).alias("_high"),
            fit.slope.alias("_slope"),
            fit.at(F.min(x)).alias("_start"),
        )
    )
    x_offset = f"point_no * (_high - _low) / {points - 1}"
    return (
        fitted_lines.filter("_slope IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr(
            *by,
            "point_no",
            f"_low + {x_offset} AS `{x}`",
            f"_start + _slope * {x_offset} AS `{y}`",
        )
    )
