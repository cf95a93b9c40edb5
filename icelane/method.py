"""Scoring methodology: the periods, weights, thresholds and labels shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearRange:
    """Calendar years from `first` to `last`, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the year range {self} ends before it starts")

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    def holds(self, year_column: str = "year") -> Column:
        """Return a predicate that is true when `year_column` is within the range."""
        return F.col(year_column).between(self.first, self.last)

    def each(self) -> Column:
        """Return an expression that explodes each row into one row per year in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))


@dataclass(frozen=True)
class ScoreComponent:
    """One of the four score components, with the names of its value and weight columns."""

    name: str
    column: str
    weight_column: str


COMPONENTS = (
    ScoreComponent("ice", "ice_index", "w_ice"),
    ScoreComponent("trade", "trade_index", "w_trade"),
    ScoreComponent("route", "route_index", "w_route"),
    ScoreComponent("geo", "geo_risk", "w_geo"),
)
COMPONENT_COLUMNS = tuple(component.column for component in COMPONENTS)

# Default weight of each component.
WEIGHTS: Mapping[str, Decimal] = {
    "ice_index": Decimal("0.30"),
    "trade_index": Decimal("0.25"),
    "route_index": Decimal("0.25"),
    "geo_risk": Decimal("0.20"),
}

# The scoring period, the climate normal baseline, and the eras used for seasonal comparisons.
SCORED_YEARS = YearRange(2014, 2024)
BASELINE_YEARS = YearRange(1981, 2010)
ERAS = (YearRange(1979, 1999), YearRange(2000, 2011), YearRange(2012, 2024))
MONTHS = range(1, 13)
SEPTEMBER = 9

# Exclusive bounds for a valid ice extent, in million square kilometres.
MIN_EXTENT = 0
MAX_EXTENT = 25

# Labels of the route and cargo series being scored. Both require an exact match.
POLAR = "polar"
TOTAL = "total"

# Band labels mapped to their exclusive lower bounds; None marks the fallback band.
SAVING_ZONES = {"high": 25, "medium": 10, "low": 0, "none": None}
DAYS_SAVED_BANDS = {"high": 5, "low": 0, "none": None}
SCORE_BANDS = {"high": Decimal("0.67"), "medium": Decimal("0.33"), "low": None}

# Official cargo targets in million tonnes, by target year.
CARGO_TARGETS = {2024: 80, 2030: 150}

# Release timestamp of the current edition. Jobs use it as the default run timestamp on the rows
# they write, so that rebuilding an edition produces identical output.
EDITION_TIMESTAMP = datetime(2025, 4, 1)


@dataclass(frozen=True)
class Method:
    """Parameters of the composite score.

    `neutral` is the fallback value for a component with no input data. A mean distance saving of
    `saving_center` percent scores 0.5, and `saving_scale` controls the slope around that point.
    """

    years: YearRange = SCORED_YEARS
    weights: Mapping[str, Decimal] = field(default_factory=lambda: dict(WEIGHTS))
    neutral: float = 0.5
    saving_center: float = 25.0
    saving_scale: float = 15.0

    def __post_init__(self) -> None:
        if set(self.weights) != set(COMPONENT_COLUMNS):
            raise ValueError(
                f"weights must be given for exactly {', '.join(COMPONENT_COLUMNS)}"
            )
        # Weights are stored with each score, so they must be storable without loss of precision.
        for weight in (Decimal(str(value)) for value in self.weights.values()):
            if not (
                weight.is_finite() and abs(weight) < 10 and weight == round(weight, 3)
            ):
                raise ValueError(
                    f"the weight {weight} is not below 10 with at most three decimals"
                )


DEFAULT_METHOD = Method()
