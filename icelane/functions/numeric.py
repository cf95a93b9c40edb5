"""Scalar and aggregate arithmetic expressions. Null inputs propagate to null outputs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = int | float | Decimal


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the expressions from left to right."""
    return reduce(operator.add, terms)


def weighted_sum(weights: Mapping[str, Number | Column]) -> Column:
    """Return the weighted sum of the named columns. The weights are not renormalized."""
    return sum_columns(F.col(name) * weight for name, weight in weights.items())


def sigmoid(x: Column) -> Column:
    """Apply the logistic function, which maps any number to the interval (0, 1)."""
    return 1.0 / (1.0 + F.exp(-x))


def logistic_score(x: Column, center: float, scale: float) -> Column:
    """Apply a sigmoid that is 0.5 at `center` and about 0.73 at `center + scale`."""
    return sigmoid((x - center) / scale)


def clip(x: Column, low: Number = 0, high: Number = 1) -> Column:
    """Clamp to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(x < low, low).when(x > high, high).otherwise(x)


def bucketize(x: Column, thresholds: Mapping[str, Number | None]) -> Column:
    """Return the first label whose threshold `x` strictly exceeds; None marks the catch-all."""
    label = F.when(x.isNull(), None)
    for name, threshold in thresholds.items():
        label = (
            label.otherwise(name)
            if threshold is None
            else label.when(x > threshold, name)
        )
    return label


def format_signed(x: Column, unit: str) -> Column:
    """Format a decimal as a chart label with an explicit sign, such as `+7.0%` or `-3.5%`."""
    return F.concat(F.when(x >= 0, "+").otherwise(""), x.cast("string"), F.lit(unit))


def to_unscaled(x: Column, scale: int) -> Column:
    """Convert a decimal of up to 15 digits to its unscaled long value: 1.25 at scale 2 is 125.

    Arithmetic on the result is as exact as decimal arithmetic, and much cheaper.
    """
    return F.rint(x.cast("double") * 10**scale).cast("long")


def from_unscaled(unscaled: Column, precision: int, scale: int) -> Column:
    """Convert an unscaled value back to a decimal; the inverse of `to_unscaled`."""
    scaled = unscaled.cast(f"decimal({precision},0)") * Decimal(1).scaleb(-scale)
    return scaled.cast(f"decimal({precision},{scale})")


def exact_mean(x: Column | str, scale: int) -> Column:
    """Aggregate decimals with `scale` places into their mean, as the nearest double.

    `avg` keeps only a few extra places for decimals and depends on row order for doubles. Here the
    sum is exact and is divided once, so equal means compare as equal.
    """
    return F.try_divide(
        (F.sum(x) * 10**scale).cast("double"), F.count(x) * float(10**scale)
    )


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `current`, or null if `previous` is zero."""
    return (F.try_divide(current.cast("double"), previous.cast("double")) - 1) * 100


def compound_growth_pct(first: Column, last: Column, periods: Column) -> Column:
    """Return the compound percent growth per period from `first` to `last`; null if undefined."""
    ratio = F.try_divide(last.cast("double"), first.cast("double"))
    return F.when(
        ratio >= 0, (F.pow(ratio, F.try_divide(F.lit(1.0), periods)) - 1) * 100
    )


def fraction_bits(numerator: Column, denominator: Column) -> Column:
    """Return the first 62 fractional bits of a quotient of integers with a 32-bit denominator.

    Distinct quotients can round to the same double, but then these bits always differ. Sorting by
    the double with this value as a tiebreaker is therefore equivalent to sorting by exact quotient.
    """
    radix = 2**31
    high_dividend = numerator % denominator * radix
    low_dividend = high_dividend % denominator * radix
    high, low = (
        F.call_function("div", dividend, denominator)
        for dividend in (high_dividend, low_dividend)
    )
    return high * radix + low
