"""Savings of a candidate relative to a baseline, for 32-bit integer measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from icelane.functions.numeric import fraction_bits, from_unscaled


def _absolute_saving(baseline: Column, candidate: Column) -> Column:
    return baseline.cast("long") - candidate


def saving_pct(baseline: Column, candidate: Column) -> Column:
    """Return the saving as a percent of the baseline: negative for a loss, null if it is zero."""
    return F.try_divide(_absolute_saving(baseline, candidate) * 100, baseline)


def saving_tiebreak(baseline: Column, candidate: Column) -> Column:
    """Return a secondary sort key for savings that are indistinguishable at double precision."""
    return F.when(
        baseline != 0,
        fraction_bits(_absolute_saving(baseline, candidate) * 100, baseline),
    )


def rounded_saving_pct(baseline: Column, candidate: Column) -> Column:
    """Return the exact percent saving, rounded half away from zero, as decimal(14,1).

    The value is computed in tenths, where a tie ends in .5 and is exactly representable as a double.
    """
    tenths = F.try_divide(_absolute_saving(baseline, candidate) * 1000, baseline)
    return from_unscaled((tenths + F.signum(tenths) * 0.5).cast("long"), 14, 1)
