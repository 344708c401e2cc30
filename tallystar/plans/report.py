"""Report definitions: measures, grouping and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tallystar.operators.calendar import SORT_COLUMNS
from tallystar.plans.measures import Aggregate, Measure, Period


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``low`` to ``high``. Either bound may be omitted."""

    low: Any = None
    high: Any = None


def build_filter_condition(
    filters: Mapping[str, Any], columns: Iterable[str] | None = None
) -> Column:
    """Combine ``filters`` with AND, using only those on ``columns`` if given."""
    columns = filters if columns is None else columns
    predicates = [_build_column_predicate(col(name), filters[name]) for name in columns]
    return reduce(and_, predicates) if predicates else lit(True)


def _build_column_predicate(column: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Column):
        return filter_value
    if isinstance(filter_value, Between):
        low_predicate = (
            column.isNotNull()
            if filter_value.low is None
            else column >= filter_value.low
        )
        return (
            low_predicate
            if filter_value.high is None
            else low_predicate & (column <= filter_value.high)
        )
    if isinstance(filter_value, (list, tuple, set)):
        return column.isin(list(filter_value))
    return column.isNull() if filter_value is None else column == filter_value


@dataclass(frozen=True)
class Report:
    """Named measures grouped by the ``by`` columns. Each group is called a *cell*.

    Attributes:
        measures: Measures by output column name. They follow the ``by`` columns in the result.
        by: Grouping columns from any table in the star schema. A tuple forms a single level.
        filters: Maps a column to a value, a list of values, :class:`Between` or a Spark predicate.
        subtotals_from: Include subtotals for the levels of ``by`` from this depth on, where 0 is
            the grand total. Adds a ``depth`` column; rolled-up columns are null.
        keep_empty: Include cells in which every measure is null. The cells are the cross join of
            each table's distinct grouping values.
        ordered: Sort by the ``by`` columns, with day and month names in calendar order.
    """

    measures: Mapping[str, Measure]
    by: Sequence[str | tuple[str, ...]] = ()
    filters: Mapping[str, Any] = field(default_factory=dict)
    subtotals_from: int | None = None
    keep_empty: bool = False
    ordered: bool = False

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("a report needs at least one measure")
        if not self.depths or self.depths[0] < 0:
            raise ValueError(
                f"subtotals must start at a depth from 0 to {len(self.by)}"
            )

    @cached_property
    def levels(self) -> list[tuple[str, ...]]:
        """The grouping columns added at each depth, starting at depth 1."""
        return [
            (level,) if isinstance(level, str) else tuple(level) for level in self.by
        ]

    @cached_property
    def depths(self) -> range:
        """The rollup depths in the report, coarsest first."""
        min_depth = len(self.by) if self.subtotals_from is None else self.subtotals_from
        return range(min_depth, len(self.by) + 1)

    @cached_property
    def group_columns(self) -> dict[str, int]:
        """All grouping columns, including sort keys, mapped to the depth where they first appear."""
        column_depths: dict[str, int] = {}
        for depth, level in enumerate(self.levels, start=1):
            sort_columns = (
                [SORT_COLUMNS.get(name, name) for name in level] if self.ordered else []
            )
            for name in (*level, *sort_columns):
                column_depths.setdefault(name, depth)
        return column_depths

    @cached_property
    def columns(self) -> list[str]:
        """All columns that the report or its measures group or filter by."""
        period_columns = (name for period in self.periods for name, _ in period)
        return list(
            dict.fromkeys([*self.group_columns, *self.filters, *period_columns])
        )

    @cached_property
    def aggregates(self) -> list[Aggregate]:
        """The aggregates used by the measures, deduplicated so that each is computed once."""
        all_aggregates = (
            agg for measure in self.measures.values() for agg in measure.aggregates()
        )
        return list(dict.fromkeys(all_aggregates))

    @cached_property
    def periods(self) -> dict[Period, int]:
        """The distinct periods of the aggregates, each mapped to its bit flag."""
        distinct_periods = dict.fromkeys(
            aggregate.period for aggregate in self.aggregates
        )
        return {
            period: 1 << position for position, period in enumerate(distinct_periods)
        }

    def period_bits(self, agg_type: type[Aggregate]) -> int:
        """Return the bitmask of the periods used by aggregates of the given type."""
        return sum(
            {
                self.periods[agg.period]
                for agg in self.aggregates
                if isinstance(agg, agg_type)
            }
        )

    def at_every_depth(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per reported ``depth``, with rolled-up columns set to null."""
        return self.blank_below_depth(
            df.withColumn("depth", explode(lit([*self.depths])))
        )

    def blank_below_depth(self, df: DataFrame) -> DataFrame:
        """Set the grouping columns that are rolled up at each row's ``depth`` to null."""
        rollup_columns = {
            name: when(col("depth") >= depth, col(name))
            for name, depth in self.group_columns.items()
            if depth > self.depths[0] and name in df.columns
        }
        return df.withColumns(rollup_columns) if rollup_columns else df
