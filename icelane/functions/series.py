"""Normalization of short time series, each stored in one row as a map from period to value.

With one row per entity, any number of entities can be normalized without a shuffle or a sort.
A period can be missing or have a null value; statistics ignore both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _sorted_values(series: Column) -> Column:
    return F.sort_array(F.array_compact(F.map_values(series)))


def collect_series(period: str, value: Column | str) -> Column:
    """Aggregate rows into a series. Expects one value for each of a fixed set of periods."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(period, value))))


def truncate_series(series: Column, last_period: Column) -> Column:
    """Drop the periods after `last_period`."""
    return F.map_filter(series, lambda period, _: period <= last_period)


def has_periods(series: Column) -> Column:
    """Check whether the series is non-null and has at least one period, even a null-valued one."""
    return series.isNotNull() & (F.size(series) > 0)


def count_values(series: Column) -> Column:
    """Count the non-null values; return 0 for a null series."""
    return F.coalesce(F.array_size(F.array_compact(F.map_values(series))), F.lit(0))


def has_variation(series: Column) -> Column:
    """Check whether the series has at least two distinct values."""
    values = F.map_values(series)
    return F.coalesce(F.array_min(values) < F.array_max(values), F.lit(False))


def scale_to_range(x: Column, low: Column, high: Column, fallback: float) -> Column:
    """Scale `x` linearly so `low` maps to 0 and `high` to 1; return `fallback` if they're equal."""
    scaled = (x.cast("double") - low) / (high.cast("double") - low)
    return F.when(high > low, scaled).when(x.isNotNull(), fallback)


def min_max_scale(series: Column, fallback: float, invert: bool = False) -> Column:
    """Rescale so that the minimum is 0 and the maximum is 1, or the reverse if `invert`.

    Every value of a constant series becomes `fallback`.
    """
    values = F.map_values(series)

    def rescale(bounds: Column, x: Column) -> Column:
        if invert:
            return 1.0 - scale_to_range(x, bounds[0], bounds[1], 1.0 - fallback)
        return scale_to_range(x, bounds[0], bounds[1], fallback)

    return evaluate_once(
        F.array(F.array_min(values), F.array_max(values)),
        lambda bounds: F.transform_values(series, lambda _, x: rescale(bounds, x)),
    )


def z_scores(series: Column, propagate_nulls: bool = False) -> Column:
    """Return each value's z-score, using the population standard deviation.

    All z-scores are null for a constant series or, with `propagate_nulls`, a series containing a
    null. Values are first shifted by the minimum, which makes a constant series exactly zero and
    preserves small differences between large decimals.
    """
    values = (
        F.sort_array(F.map_values(series))
        if propagate_nulls
        else _sorted_values(series)
    )

    def compute_stats(values: Column) -> Column:
        shifted = F.transform(values, lambda x: (x - values[0]).cast("double"))
        mean, mean_square = (
            F.try_divide(F.aggregate(shifted, F.lit(0.0), merge), F.size(values))
            for merge in (lambda acc, x: acc + x, lambda acc, x: acc + x * x)
        )
        return F.struct(
            F.get(values, 0).alias("least"),
            mean.alias("mean"),
            F.sqrt(mean_square - F.pow(mean, 2)).alias("deviation"),
        )

    def standardize(stats: Column, x: Column) -> Column:
        return F.try_divide(
            (x - stats["least"]).cast("double") - stats["mean"], stats["deviation"]
        )

    return evaluate_once(
        evaluate_once(values, compute_stats),
        lambda stats: F.transform_values(series, lambda _, x: standardize(stats, x)),
    )


def median(series: Column) -> Column:
    """Return the median of the non-null values, or null if there are none."""

    def median_of_sorted(values: Column) -> Column:
        size = F.size(values)
        return (
            F.get(values, F.shiftright(size - 1, 1))
            + F.get(values, F.shiftright(size, 1))
        ) / 2

    return evaluate_once(_sorted_values(series), median_of_sorted)
