"""Report measures: base aggregates and the formulas derived from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column

# Measure-level filters, usually on calendar columns, as sorted (column, filter value) pairs.
Period = tuple[tuple[str, Any], ...]


@dataclass(frozen=True)
class Aggregate:
    """Base class for measures computed from the rows that each cell selects."""

    period: Period = field(default=(), kw_only=True)

    def during(self, **filters: Any) -> Aggregate:
        """Return a copy with measure-level filters added, on columns of any table.

        Each overrides the report's filter or grouping on the same column; all others still apply.
        """
        merged_filters = {**filters, **dict(self.period)}
        hashable_filters = {
            column: tuple(value) if isinstance(value, (list, set)) else value
            for column, value in merged_filters.items()
        }
        return replace(self, period=tuple(sorted(hashable_filters.items())))

    def aggregates(self) -> list[Aggregate]:
        """Return the aggregates that this measure depends on."""
        return [self]

    def value(self, aggregate_columns: Mapping[Aggregate, Column]) -> Column:
        """Return this measure's column expression, given the column for each aggregate."""
        return aggregate_columns[self]


@dataclass(frozen=True)
class Total(Aggregate):
    """The sum of a sales column; null if it has no non-null values."""

    column: str


@dataclass(frozen=True)
class StoreDays(Aggregate):
    """The exact distinct count of (store, day) pairs with a sale; null if there are none."""


@dataclass(frozen=True)
class IsHit(Aggregate):
    """Whether the pre-aggregate serves the cell's store-day count. Requires no sales scan."""


@dataclass(frozen=True)
class Formula:
    """A derived measure, defined as a column expression over other measures."""

    function: Callable[..., Column]
    inputs: tuple[Measure, ...]

    def during(self, **filters: Any) -> Formula:
        """Return a copy with the given filters applied to every input."""
        inputs = tuple(measure.during(**filters) for measure in self.inputs)
        return Formula(self.function, inputs)

    def aggregates(self) -> list[Aggregate]:
        """Return the aggregates that this measure depends on."""
        return [
            aggregate for measure in self.inputs for aggregate in measure.aggregates()
        ]

    def value(self, aggregate_columns: Mapping[Aggregate, Column]) -> Column:
        """Return this measure's column expression, given the column for each aggregate."""
        return self.function(
            *(measure.value(aggregate_columns) for measure in self.inputs)
        )


Measure = Aggregate | Formula
