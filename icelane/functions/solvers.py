"""Pandas UDFs for three small numerical routines that cannot be expressed in SQL.

Spark first aggregates each group into a compact one-row summary, which these UDFs take as input.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance below which variation is treated as floating-point noise.
NUMERIC_TOLERANCE = 1e-12

MAX_IRLS_ITERATIONS = 100_000


def _resampled_means(
    seed: int,
    counts: np.ndarray,
    means: np.ndarray,
    mean_squares: np.ndarray,
    n_resamples: int,
) -> np.ndarray:
    rng = np.random.default_rng(int(seed) % 2**64)
    n = int(counts.sum())
    variances = mean_squares - means**2
    variances[variances < NUMERIC_TOLERANCE * mean_squares] = 0
    draw_counts = rng.multinomial(n, counts / n, size=n_resamples)
    totals = (draw_counts * means).sum(axis=1)
    total_variances = (draw_counts * variances).sum(axis=1)
    return rng.normal(totals, np.sqrt(total_variances)) / n


def bootstrap_mean_interval(
    seed: Column, strata: Column, confidence: float, n_resamples: int
) -> Column:
    """Return the percentile bootstrap confidence interval of the mean, as struct<low, high>.

    The sample is summarized as narrow `strata`, array<struct<n, mean, mean_square>>. Each resample
    draws multinomial counts per stratum and approximates the small within-stratum variance with
    Gaussian noise, so the cost scales with the number of strata rather than the sample size.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("low double, high double")
    def interval(
        seeds: pd.Series, n: pd.Series, mean: pd.Series, mean_square: pd.Series
    ) -> pd.DataFrame:
        means = [
            _resampled_means(*sample, n_resamples)
            for sample in zip(seeds, n, mean, mean_square)
        ]
        # The default quantile method would bias both bounds slightly inward.
        low, high = np.quantile(
            np.reshape(means, (-1, n_resamples)), quantiles, 1, method="weibull"
        )
        return pd.DataFrame({"low": low, "high": high})

    return interval(seed, strata["n"], strata["mean"], strata["mean_square"])


def _fit_weighted_lines(
    series_ids: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weighted least squares per series; return each point's residual and its series' slope."""

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.bincount(series_ids, weight * values)[series_ids]

    total_weight = sum_by_series(np.ones_like(x))
    dx = x - sum_by_series(x) / total_weight
    dy = y - sum_by_series(y) / total_weight
    slope = sum_by_series(dx * dy) / sum_by_series(dx * dx)
    return dy - slope * dx, slope


def huber_slope(xs: Column, ys: Column, delta_factor: float) -> Column:
    """Return the Huber regression slope for arrays with at least two distinct x values.

    The loss becomes linear at `delta_factor` times the median absolute residual of the OLS fit.
    """

    @F.pandas_udf("double")
    def fit(xs: pd.Series, ys: pd.Series) -> pd.Series:
        sizes = xs.map(len).to_numpy()
        series_ids = np.repeat(np.arange(len(sizes)), sizes)
        x, y = (np.concatenate(arrays.to_list()).astype(float) for arrays in (xs, ys))
        residual, slope = _fit_weighted_lines(series_ids, x, y, np.ones_like(x))
        delta = (
            delta_factor
            * pd.Series(abs(residual))
            .groupby(series_ids)
            .transform("median")
            .to_numpy()
        )
        tolerance = (
            NUMERIC_TOLERANCE
            * pd.Series(abs(y)).groupby(series_ids).transform("max").to_numpy()
        )
        active = np.flatnonzero(delta > tolerance)
        for _ in range(MAX_IRLS_ITERATIONS):
            if not len(active):
                break
            prev_residual = residual[active]
            weight = delta[active] / np.maximum(abs(prev_residual), delta[active])
            residual[active], slope[active] = _fit_weighted_lines(
                series_ids[active], x[active], y[active], weight
            )
            unconverged = abs(residual[active] - prev_residual) > tolerance[active]
            active = active[
                np.bincount(series_ids[active], unconverged)[series_ids[active]] > 0
            ]
        if len(active):
            raise ArithmeticError(
                f"a Huber fit has not converged in {MAX_IRLS_ITERATIONS} steps"
            )
        return pd.Series(slope[np.cumsum(sizes) - 1])

    return fit(xs, ys)


def fit_seasonal_effects(patterns: Column, n_seasons: int) -> Column:
    """Fit the seasonal effects of the model `value = period + season`, as struct<effect, linked>.

    `patterns` is array<struct<seen, periods, excess>>: a bitmask of observed seasons, the number
    of periods with exactly that pattern, and their summed deviations from the period mean, by
    season. Eliminating the period effects leaves one equation per season. For each season, `linked`
    is the bitmask of its connected component: the seasons reachable through shared periods. Effects
    are comparable only within a component.
    """
    season_bits = 1 << np.arange(n_seasons)

    @F.pandas_udf("effect array<double>, linked array<long>")
    def solve(seen: pd.Series, periods: pd.Series, excess: pd.Series) -> pd.DataFrame:
        effects, component_masks = [], []
        for masks, counts, sums in zip(seen, periods, excess):
            observed = (masks[:, None] & season_bits > 0).astype(float)
            cooccurrence = (observed.T * counts / observed.sum(axis=1)) @ observed
            connected = np.linalg.matrix_power(cooccurrence > 0, n_seasons)
            # Adding `connected` makes each component's effects sum to zero, so they are identifiable.
            system = (
                np.diag(np.maximum(counts @ observed, 1)) - cooccurrence + connected
            )
            effects.append(
                np.linalg.solve(system, sums.reshape(-1, n_seasons).sum(axis=0))
            )
            component_masks.append(connected @ season_bits)
        return pd.DataFrame({"effect": effects, "linked": component_masks})

    return solve(patterns["seen"], patterns["periods"], F.flatten(patterns["excess"]))
