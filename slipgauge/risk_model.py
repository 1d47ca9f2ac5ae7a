"""Declarative risk models: weighted components that map metrics to points by threshold bands."""

from __future__ import annotations

import json
import operator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from slipgauge.codes import HIGH_RISK, LOW_RISK, MEDIUM_RISK
from slipgauge.functions.conditions import first_match
from slipgauge.functions.numbers import round_to_decimal

_COMPARISONS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Bands:
    """Ordered thresholds. The first match sets a value's outcome; nulls get ``otherwise``."""

    comparison: str
    cuts: tuple[float, ...]
    outcomes: tuple[int | str, ...]
    otherwise: int | str

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"The comparison must be one of {', '.join(_COMPARISONS)}."
            )
        if len(self.cuts) != len(self.outcomes):
            raise ValueError("Bands need exactly one outcome per cut.")

    def classify(self, value: Column) -> Column:
        compare = _COMPARISONS[self.comparison]
        conditions = (compare(value, threshold) for threshold in self.cuts)
        return first_match(zip(conditions, self.outcomes), self.otherwise)


@dataclass(frozen=True)
class Component:
    """The scoring bands for the ``metric`` column, and its weight in the total score."""

    metric: str
    weight: Decimal
    bands: Bands

    def points(self) -> Column:
        return self.bands.classify(col(self.metric))

    def contribution(self) -> Column:
        return self.points() * lit(self.weight)


@dataclass(frozen=True)
class RiskModel:
    """A weighted sum of component points, with bands that map the score to a risk category."""

    name: str
    components: tuple[Component, ...]
    categories: Bands

    @classmethod
    def from_json(cls, text: str) -> RiskModel:
        """Parse a model from JSON whose keys match the field names of these three dataclasses."""

        def parse_bands(spec: dict) -> Bands:
            thresholds = tuple(spec["cuts"])
            outcomes = tuple(spec["outcomes"])
            return Bands(spec["comparison"], thresholds, outcomes, spec["otherwise"])

        model_spec = json.loads(text)
        components = tuple(
            Component(
                spec["metric"], Decimal(str(spec["weight"])), parse_bands(spec["bands"])
            )
            for spec in model_spec["components"]
        )
        return cls(
            model_spec["name"], components, parse_bands(model_spec["categories"])
        )

    @property
    def metrics(self) -> list[str]:
        return [component.metric for component in self.components]

    def score(self) -> Column:
        contributions = (component.contribution() for component in self.components)
        return round_to_decimal(reduce(operator.add, contributions), 2)


def _component(
    metric: str,
    weight: str,
    comparison: str,
    points: dict[float, int],
    default_points: int,
) -> Component:
    bands = Bands(comparison, tuple(points), tuple(points.values()), default_points)
    return Component(metric, Decimal(weight), bands)


# Original model: weight, comparison, points per threshold and default points for six metrics. The
# points are already scaled by weight, so scores range from 3.15 to 18.50 and are always low risk.
MODEL_V1 = RiskModel(
    "v1",
    (
        _component(
            "actual_delay_days", "0.25", ">", {90: 25, 60: 20, 30: 15, 0: 10}, 0
        ),
        _component("blocked_pct", "0.20", ">", {30: 20, 20: 15, 10: 10}, 5),
        _component("open_issues", "0.20", ">", {20: 20, 10: 15, 5: 10}, 5),
        _component("resource_delays", "0.15", ">", {100: 15, 50: 10}, 5),
        _component("work_stop_days", "0.10", ">", {100: 10, 50: 7, 20: 5}, 2),
        _component("velocity", "0.10", "<", {0.7: 10, 0.85: 7, 1.0: 5}, 2),
    ),
    Bands(">", (60, 30), (HIGH_RISK, MEDIUM_RISK), LOW_RISK),
)

# Final model, used by all reports: four metrics, with scores ranging from 7 to 100.
MODEL_V2 = RiskModel(
    "v2",
    (
        _component(
            "actual_delay_days", "0.40", ">=", {96: 100, 66: 75, 40: 50, 20: 25}, 10
        ),
        _component(
            "blocked_pct", "0.30", ">=", {14.4: 100, 12.6: 70, 11.8: 40, 9.0: 20}, 5
        ),
        _component(
            "work_stop_days", "0.20", ">=", {80: 100, 74: 70, 62: 40, 54: 20}, 5
        ),
        _component("open_issues", "0.10", ">=", {33: 100, 30: 70, 27: 40, 23: 20}, 5),
    ),
    Bands(">=", (60, 35), (HIGH_RISK, MEDIUM_RISK), LOW_RISK),
)

# Traffic-light indicator for the main report. Its thresholds differ from the MODEL_V2 categories.
RISK_INDICATOR = Bands(">", (60, 30), ("🔴 HIGH RISK", "🟡 MEDIUM RISK"), "🟢 LOW RISK")
