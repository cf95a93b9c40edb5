"""Least-squares regression and correlation as aggregate or window expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from icelane.functions.numeric import sum_columns

# Features are treated as collinear when their correlation matrix has a determinant below this.
MIN_DETERMINANT = 1e-12


class LinearFit:
    """Simple linear regression of `y` on `x` over a group's rows where both are non-null.

    Use the attributes inside `agg`, or in `select` when a `window` is given. Statistics that are
    undefined for constant input are null, never NaN or an error. Constant input is detected by
    comparing min and max, because rounding can make a variance merged across partitions nonzero.
    """

    def __init__(
        self, x: Column | str, y: Column | str, window: WindowSpec | None = None
    ):
        x, y = ((F.col(v) if isinstance(v, str) else v).cast("double") for v in (x, y))
        self._x = F.when(y.isNotNull(), x)
        self._y = F.when(x.isNotNull(), y)
        self._window = window

    def _of(self, aggregate: Column) -> Column:
        return aggregate if self._window is None else aggregate.over(self._window)

    @cached_property
    def _x_varies(self) -> Column:
        return self._of(F.min(self._x)) < self._of(F.max(self._x))

    @cached_property
    def _y_varies(self) -> Column:
        return self._of(F.min(self._y)) < self._of(F.max(self._y))

    @cached_property
    def n(self) -> Column:
        return self._of(F.count(self._x))

    @cached_property
    def mean_x(self) -> Column:
        return self._of(F.avg(self._x))

    @cached_property
    def mean_y(self) -> Column:
        return self._of(F.avg(self._y))

    @cached_property
    def variance_x(self) -> Column:
        return F.when(self._x_varies, self._of(F.var_pop(self._x))).otherwise(0.0)

    @cached_property
    def variance_y(self) -> Column:
        return F.when(self._y_varies, self._of(F.var_pop(self._y))).otherwise(0.0)

    @cached_property
    def covariance(self) -> Column:
        both_vary = self._x_varies & self._y_varies
        return F.when(both_vary, self._of(F.covar_pop(self._x, self._y))).otherwise(0.0)

    @cached_property
    def slope(self) -> Column:
        return F.try_divide(self.covariance, self.variance_x)

    @cached_property
    def intercept(self) -> Column:
        return self.mean_y - self.slope * self.mean_x

    @cached_property
    def r(self) -> Column:
        """Pearson's correlation coefficient."""
        stddev_product = F.sqrt(self.variance_x * self.variance_y)
        return F.try_divide(
            self.covariance, F.greatest(stddev_product, F.abs(self.covariance))
        )

    @cached_property
    def residual_variance(self) -> Column:
        """Unbiased estimate of the residual variance; null with fewer than three points."""
        unexplained_variance = F.abs(self.variance_y - self.slope * self.covariance)
        return F.when(self.n > 2, unexplained_variance * self.n / (self.n - 2))

    def at(self, x: Column | float) -> Column:
        """Return the predicted value at `x`."""
        return self.mean_y + self.slope * (x - self.mean_x)


def co_moment(x: str, y: str) -> Column:
    """Aggregate two non-null columns into the sum of products of their deviations from the mean.

    The result is exactly zero if either column is constant.
    """
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return F.expr(f"IF({both_vary}, covar_pop({x}, {y}) * regr_count({x}, {y}), 0)")


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        [[*row[:i], *row[i + 1 :]] for row in other_rows] for i in range(len(first_row))
    )
    terms = (entry * _determinant(minor) for entry, minor in zip(first_row, minors))
    return sum_columns(-term if i % 2 else term for i, term in enumerate(terms))


def solve_least_squares(
    moments: Sequence[Sequence[Column]], target: Sequence[Column]
) -> list[Column]:
    """Solve for the coefficients of two or three features by Cramer's rule; null if not unique.

    `moments` is the feature co-moment matrix, and `target` holds each feature's co-moment with the
    target variable.
    """
    determinant = _determinant(moments)
    diagonal_product = math.prod(row[i] for i, row in enumerate(moments))
    divisor = F.when(determinant > diagonal_product * MIN_DETERMINANT, determinant)

    def replace_column_with_target(i: int) -> list[list[Column]]:
        return [[*row[:i], value, *row[i + 1 :]] for row, value in zip(moments, target)]

    return [
        _determinant(replace_column_with_target(i)) / divisor
        for i in range(len(target))
    ]
