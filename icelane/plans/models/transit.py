"""Transit time regression, used to impute and validate transit days for the newest routes."""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import sum_columns
from icelane.functions.regression import solve_least_squares
from icelane.operators.skew import salted_lookup_join
from icelane.plans.load.routes import QUOTED_YEAR
from icelane.sources.catalog import ROUTE_ECONOMICS
from icelane.sources.filesystem import materialize
from icelane.sources.tables import Source, read_table

log = logging.getLogger(__name__)

# Transit days are a fixed delay (locks, convoys, pilots) plus a time per mile. When the distance
# inside emission control areas is known, `with_eca` adds the time lost to slow steaming there.
MODEL_FEATURES = {
    "with_eca": ("distance_nm", "distance_eca_nm"),
    "plain": ("distance_nm",),
}

# Weight of the prior pooled across all routes, in pseudo-observations. Each route's fit shrinks
# towards the pooled fit, and the shrinkage weakens as its number of legs grows.
PRIOR_LEGS = 2

# A variance below this fraction of the mean square is treated as floating-point noise.
SINGULARITY_TOLERANCE = 1e-10

# Fallback speed when there is no training data: 14 knots.
DEFAULT_NM_PER_DAY = 336
MIN_TRANSIT_DAYS = 0.1


def _cross_product_sums(line: str) -> Column:
    """Sum the pairwise products of the terms of model `line`, over legs with no null features."""
    has_features = " AND ".join(
        f"{feature} IS NOT NULL" for feature in MODEL_FEATURES[line]
    )
    term_pairs = combinations_with_replacement(
        sorted(["one", "days", *MODEL_FEATURES[line]]), 2
    )
    sum_exprs = (
        f"sum(IF({has_features}, double({a}) * {b}, 0)) AS {a}_{b}"
        for a, b in term_pairs
    )
    return F.struct(*map(F.expr, sum_exprs)).alias(line)


def _smoothed_mean(line: str, a: str, b: str = "one") -> Column:
    sum_col = f"{line}.{min(a, b)}_{max(a, b)}"
    prior_sum = f"{PRIOR_LEGS} * try_divide(pooled.{sum_col}, pooled.{line}.one_one)"
    return F.expr(f"({sum_col} + {prior_sum}) / ({line}.one_one + {PRIOR_LEGS})")


def _solve_coefficients(line: str) -> Column:
    """Solve for the intercept (`delay`) and slopes of model `line`; null if they are not unique."""
    features = MODEL_FEATURES[line]

    def covariance(a: str, b: str) -> Column:
        value = _smoothed_mean(line, a, b) - _smoothed_mean(line, a) * _smoothed_mean(
            line, b
        )
        return (
            F.when(value > SINGULARITY_TOLERANCE * _smoothed_mean(line, a, a), value)
            if a == b
            else value
        )

    cov_matrix = [[covariance(a, b) for b in features] for a in features]
    slopes = dict(
        zip(
            features,
            solve_least_squares(cov_matrix, [covariance(a, "days") for a in features]),
        )
    )
    intercept = _smoothed_mean(line, "days") - sum_columns(
        slope * _smoothed_mean(line, x) for x, slope in slopes.items()
    )
    return F.struct(
        intercept.alias("delay"), *(slopes[x].alias(x) for x in features)
    ).alias(line)


def fit_transit_times(legs: DataFrame) -> DataFrame:
    """Fit one `model` per route, plus a pooled model with a null route, without sampling legs."""
    samples = legs.selectExpr("*", "1 AS one", "double(avg_transit_days) AS days")
    by_route = (
        samples.filter("days IS NOT NULL")
        .rollup("route")
        .agg(*map(_cross_product_sums, MODEL_FEATURES))
    )
    route_sums = materialize(by_route, "transit-sums")
    pooled_sums = (
        route_sums.filter("route IS NULL").select(F.struct(*MODEL_FEATURES)).scalar()
    )
    days_per_mile = (
        _smoothed_mean("plain", "days") / _smoothed_mean("plain", "distance_nm")
    ).alias("mean_per_mile")
    model = F.struct(*map(_solve_coefficients, MODEL_FEATURES), days_per_mile)
    return route_sums.withColumn("pooled", pooled_sums).select(
        "route", model.alias("model")
    )


def _predict_days(line: str) -> Column:
    terms = (
        F.col(f"model.{line}.{feature}") * F.col(feature)
        for feature in MODEL_FEATURES[line]
    )
    return F.col(f"model.{line}.delay") + sum_columns(terms)


def transit_days_model(
    spark: SparkSession, source: Source, from_year: int = QUOTED_YEAR
) -> DataFrame:
    """Return predicted and reported transit days for legs from `from_year` onwards.

    The models are trained on earlier legs. Unseen routes fall back to the pooled model.
    """
    legs = read_table(spark, source, ROUTE_ECONOMICS).filter("distance_nm > 0")
    models = materialize(
        fit_transit_times(legs.filter(F.col("year") < from_year)), "transit-models"
    )
    if models.isEmpty():
        log.warning(
            "no leg before %d has days; taking %d nm a day",
            from_year,
            DEFAULT_NM_PER_DAY,
        )
    pooled_model = models.filter("route IS NULL").select("model").scalar()
    days_per_mile = F.coalesce("model.mean_per_mile", F.lit(1 / DEFAULT_NM_PER_DAY))
    raw_days = F.coalesce(
        *map(_predict_days, MODEL_FEATURES), days_per_mile * F.col("distance_nm")
    )
    predicted_days = F.greatest(F.rint(raw_days * 1000) / 1000, F.lit(MIN_TRANSIT_DAYS))
    return (
        salted_lookup_join(
            legs.filter(F.col("year") >= from_year), models, ["route"], ["leg_id"]
        )
        .withColumn("model", F.coalesce("model", pooled_model))
        .select("leg_id", predicted_days.alias("predicted_days"), "avg_transit_days")
    )
