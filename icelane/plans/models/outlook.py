"""Corridor score forecasts with prediction intervals."""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.numeric import sum_columns, clip, sigmoid
from icelane.functions.series import scale_to_range
from icelane.method import (
    COMPONENT_COLUMNS,
    MAX_EXTENT,
    MIN_EXTENT,
    DEFAULT_METHOD,
    Method,
    YearRange,
)
from icelane.operators.timeseries import with_previous
from icelane.plans.datasets import (
    read_corridor_regions,
    join_by_region,
    mean_extent,
    read_scored_cargo,
)
from icelane.plans.scoring.components import (
    CONSTANT_GEO_RISK,
    CONSTANT_ICE_INDEX,
    route_score,
)
from icelane.plans.scoring.composite import potential
from icelane.plans.scoring.inputs import with_routes
from icelane.sources.catalog import ICE_EXTENT, SANCTION_COUNTS
from icelane.sources.tables import Source, read_table

HORIZON_YEAR = 2030

# Half-life of the ice trend weights, in years. All years are fitted, but the trend changes over
# time, so older years are weighted less.
ICE_HALF_LIFE = 15

# Weight of the prior pooled across all corridors, in pseudo-observations. Each corridor has few
# yearly steps to fit, and one with no sanctions so far can still be sanctioned later.
PRIOR_STEPS = 3

# A forecast is a struct. At `gap` years after its `year`, the mean is `level + drift * gap` and the
# variance is `noise + walk * gap + doubt * gap**2`, estimated with `freedom` degrees of freedom.


def _weighted_trend_forecast(value: Column, last_year: int, half_life: float) -> Column:
    """Return an aggregate that builds a forecast struct from a recency-weighted linear trend."""
    x = F.col("year").cast("double") - last_year
    weight = F.when(value.isNotNull(), F.pow(2.0, x / half_life))

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(F.sum(weight * term), F.sum(weight))

    def covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    # Effective sample size: the equivalent number of equally weighted years.
    n = F.try_divide(F.sum(weight), weighted_mean(weight))
    variance_x = F.when(F.count(weight) > 2, F.abs(covariance(x, x)))
    slope = F.zeroifnull(F.try_divide(covariance(x, value), variance_x))
    mse = F.abs(covariance(value, value) - slope * covariance(x, value))
    residual_variance = mse * n / F.greatest(n - 2, F.lit(1))
    return F.struct(
        (weighted_mean(x) + last_year).alias("year"),
        weighted_mean(value).alias("level"),
        slope.alias("drift"),
        (residual_variance + F.try_divide(residual_variance, n)).alias("noise"),
        F.lit(0.0).alias("walk"),
        F.zeroifnull(F.try_divide(residual_variance, n * variance_x)).alias("doubt"),
        (n - 2).alias("freedom"),
    )


def _forecast_ice(
    spark: SparkSession, source: Source, years: YearRange, half_life: float
) -> DataFrame:
    """Fit each region's trend to its fully observed years, or to all years if none is complete."""
    scored_extent = F.when(years.holds(), F.col("mean_extent"))
    return (
        read_table(spark, source, ICE_EXTENT)
        .filter(F.col("year") <= years.last)
        .groupBy("region", "year")
        .agg(mean_extent(), F.expr("count(extent_mkm2) = 12 AS complete"))
        .selectExpr(
            "*", "complete = max(complete) OVER (PARTITION BY region) AS trusted"
        )
        .groupBy("region")
        .agg(
            _weighted_trend_forecast(
                F.expr("IF(trusted, mean_extent, NULL)"), years.last, half_life
            ).alias("ice"),
            F.min(scored_extent).alias("least_ice"),
            F.max(scored_extent).alias("most_ice"),
            F.bool_or(years.holds()).alias("has_ice"),
        )
        .filter("has_ice")
    )


def _forecast_random_walk(
    df: DataFrame, output_col: str, *scale_aggs: Column
) -> DataFrame:
    """Forecast each corridor's `level` as a random walk with drift from its last known value."""
    steps = with_previous(
        df.repartition("corridor_id").selectExpr("*", "level IS NOT NULL AS known"),
        ["corridor_id", "known"],
        "year",
        "level",
    ).selectExpr("*", "(level - previous_level) / (year - previous_year) AS step")
    pooled_stats = steps.selectExpr(
        "struct(zeroifnull(avg(step)) AS mean, zeroifnull(var_pop(step)) AS variance)"
    )
    corridor_stats = steps.groupBy("corridor_id").agg(
        F.expr("max(IF(known, year, NULL)) AS last_year"),
        F.expr("max_by(level, IF(known, year, NULL)) AS last_level"),
        F.expr(f"count(step) + {PRIOR_STEPS} AS n"),
        F.expr("zeroifnull(sum(step)) AS total"),
        F.expr("zeroifnull(var_pop(step)) * count(step) AS squares"),
        F.struct(*scale_aggs).alias("scale"),
    )
    variance = f"(squares + {PRIOR_STEPS} * usual.variance) / (n - 1)"
    return corridor_stats.withColumn("usual", pooled_stats.scalar()).selectExpr(
        "corridor_id",
        "scale.*",
        f"""struct(
            last_year AS year,
            last_level AS level,
            (total + {PRIOR_STEPS} * usual.mean) / n AS drift,
            0D AS noise,
            {variance} AS walk,
            {variance} / n AS doubt,
            n - 1 AS freedom) AS {output_col}""",
    )


def _forecast_cargo(spark: SparkSession, source: Source, years: YearRange) -> DataFrame:
    """Forecast log cargo volume, as growth is multiplicative. Idle years are tracked separately."""
    volumes = read_scored_cargo(spark, source).filter(years.holds())
    return _forecast_random_walk(
        volumes.selectExpr(
            "*", "double(volume_mt) AS volume", "ln(volume_mt) AS level"
        ),
        "cargo",
        F.expr("avg(volume) AS mean_volume"),
        F.expr(
            "IF(min(volume) < max(volume), stddev_pop(volume), NULL) AS volume_deviation"
        ),
        F.expr("avg(int(volume <= 0)) AS idle_share"),
        F.expr("max_by(volume <= 0, IF(volume IS NULL, NULL, year)) AS is_idle"),
    )


def _forecast_sanctions(
    spark: SparkSession, source: Source, years: YearRange
) -> DataFrame:
    """Forecast the running maximum of sanction counts.

    The counts are cumulative, so a decrease is treated as a recording error.
    """
    counts = read_table(spark, source, SANCTION_COUNTS).filter(years.holds())
    running_max = (
        "double(max(packages) OVER (PARTITION BY corridor_id ORDER BY year)) AS level"
    )
    return _forecast_random_walk(
        counts.selectExpr("*", running_max),
        "sanctions",
        F.expr("min(packages) AS fewest_packages"),
        F.expr("max(packages) AS most_packages"),
    )


def _prediction_interval(forecast_col: str, confidence: float) -> Column:
    """Return [expected, lower, upper] for the row's year.

    The Student's t quantile is approximated by a series expansion.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    gap = f"(year - {forecast_col}.year)"
    dof = f"greatest({forecast_col}.freedom, 1)"
    first_order = (z**3 + z) / 4
    second_order = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    t = f"{z}D + {first_order}D / {dof} + {second_order}D / pow({dof}, 2)"
    std_error = f"sqrt({forecast_col}.noise + {forecast_col}.walk * {gap} + {forecast_col}.doubt * pow({gap}, 2))"
    expected = f"{forecast_col}.level + {forecast_col}.drift * {gap}"
    return F.expr(
        f"transform(array(0, -1, 1), side -> {expected} + side * ({t}) * {std_error})"
    )


def _volume_prediction_interval(confidence: float) -> Column:
    """Return the `_prediction_interval` for cargo volume, allowing for idle corridors.

    An idle corridor is expected to stay at zero, with its last positive volume as the upper bound.
    The lower bound is also zero if the share of idle years exceeds the one-sided tail probability.
    """
    active_interval = F.transform(
        _prediction_interval("cargo", confidence), lambda level: F.exp(level)
    )
    lower = F.when(F.col("idle_share") > (1 - confidence) / 2, 0.0).otherwise(
        active_interval[1]
    )
    idle_interval = F.expr("array(0D, 0D, zeroifnull(exp(cargo.level)))")
    return F.when(F.col("is_idle"), idle_interval).otherwise(
        F.array(active_interval[0], lower, active_interval[2])
    )


def score_outlook(
    spark: SparkSession,
    source: Source,
    method: Method = DEFAULT_METHOD,
    horizon: int = HORIZON_YEAR,
    confidence: float = 0.9,
    ice_half_life: float = ICE_HALF_LIFE,
) -> DataFrame:
    """Project each corridor's inputs, components and score for every year up to `horizon`.

    Ice is extrapolated from its linear trend, cargo from its growth rate and sanctions from their
    mean yearly increase; the route component is held constant. Ice and cargo are normalized on the
    scales of the scored years for continuity with the published series, and out-of-range ice is
    clipped. Sanction counts never decrease, so their scale extends to the count expected at the
    horizon. `potential_low` and `potential_high` combine the three prediction intervals assuming
    independent errors. As in the published score, a component without input is neutral and an
    undefined component makes the score null.
    """
    years = method.years
    corridors = read_corridor_regions(spark, source)
    forecasts = (
        join_by_region(
            corridors, _forecast_ice(spark, source, years, ice_half_life), corridors
        )
        .join(_forecast_cargo(spark, source, years), "corridor_id", "left")
        .join(_forecast_sanctions(spark, source, years), "corridor_id", "left")
        .transform(with_routes, source)
    )
    projected_inputs = {
        "extents": F.transform(
            _prediction_interval("ice", confidence),
            lambda x: clip(x, MIN_EXTENT, MAX_EXTENT),
        ),
        "volumes": _volume_prediction_interval(confidence),
        "counts": F.transform(
            _prediction_interval("sanctions", confidence),
            lambda x: F.greatest(x, "most_packages"),
        ),
        "final_packages": F.expr(
            f"sanctions.level + sanctions.drift * ({horizon} - sanctions.year)"
        ),
    }

    def make_inverse_scaler(
        min_col: str, max_col: str, constant_score: float
    ) -> Callable[[Column], Column]:
        return lambda x: 1 - clip(
            scale_to_range(x, F.col(min_col), F.col(max_col), 1 - constant_score)
        )

    def score_trade(volume: Column) -> Column:
        return sigmoid((volume - F.col("mean_volume")) / F.col("volume_deviation"))

    def score_interval(
        forecast_col: str, interval_col: str, score_fn: Callable[[Column], Column]
    ) -> Column:
        neutral = F.array_repeat(F.lit(method.neutral), 3)
        return F.when(F.isnull(forecast_col), neutral).otherwise(
            F.transform(interval_col, score_fn)
        )

    score_intervals = {
        "ice_index": score_interval(
            "ice",
            "extents",
            make_inverse_scaler("least_ice", "most_ice", CONSTANT_ICE_INDEX),
        ),
        "trade_index": score_interval("cargo", "volumes", score_trade),
        "geo_risk": score_interval(
            "sanctions",
            "counts",
            make_inverse_scaler("fewest_packages", "final_packages", CONSTANT_GEO_RISK),
        ),
    }

    def margin_of_error(bound_func: str) -> Column:
        errors = (
            f"{method.weights[n]}D * ({bound_func}({n}_range) - {n}_range[0])"
            for n in score_intervals
        )
        return F.sqrt(sum_columns(F.expr(f"pow({error}, 2)") for error in errors))

    return (
        forecasts.withColumn("year", YearRange(years.last + 1, horizon).each())
        .withColumns(projected_inputs)
        .withColumns(
            {f"{name}_range": interval for name, interval in score_intervals.items()}
        )
        .withColumns({name: F.expr(f"{name}_range[0]") for name in score_intervals})
        .withColumn("route_index", route_score(method))
        .withColumn("potential", potential(method))
        .select(
            "corridor_id",
            "year",
            F.expr("extents[0] AS mean_extent"),
            F.expr("volumes[0] AS volume_mt"),
            F.expr("counts[0] AS packages"),
            *COMPONENT_COLUMNS,
            "potential",
            clip(F.col("potential") - margin_of_error("array_min")).alias(
                "potential_low"
            ),
            clip(F.col("potential") + margin_of_error("array_max")).alias(
                "potential_high"
            ),
        )
    )
