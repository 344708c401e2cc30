"""Resolve the dates that each report cell selects and match them to pre-aggregated ranges.

The calendar has fixed start and end dates, so this step does not grow with data volume. Resolving
dates up front allows the sales scan to be pruned to the required days, or skipped entirely.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, when
from pyspark.sql.types import StructType

from tallystar.functions.dates import day_of_key
from tallystar.functions.day_masks import build_day_masks
from tallystar.operators.calendar import DateRange
from tallystar.plans.measures import IsHit, StoreDays
from tallystar.plans.report import Report, build_filter_condition
from tallystar.plans.star import TableRole, Star
from tallystar.session import create_local_df


class DateSelection(NamedTuple):
    """The dates selected by one period for one *heading*.

    A heading is a group key: the values of the date grouping columns, followed by the rollup depth.
    """

    heading: tuple
    period: int
    date_keys: list[int]


@dataclass(frozen=True)
class DayClasses:
    """Equivalence classes of days that belong to exactly the same selections.

    Sales can be aggregated by class before being replicated for every depth and period.

    Attributes:
        date_keys: The date keys in each class, indexed by class ID.
        missed: The IDs of the classes that belong to a selection that misses the pre-aggregate.
        headings: A mapping from each ``day_class`` to its headings and their ``periods``.
    """

    date_keys: list[list[int]]
    missed: set[int]
    headings: DataFrame

    def label(self, sales: DataFrame) -> DataFrame:
        """Filter ``sales`` to these days and add the ``day_class`` and ``day_missed`` columns."""
        rows = [
            (key, class_id, class_id in self.missed)
            for class_id, keys in enumerate(self.date_keys)
            for key in keys
        ]
        schema = "date_key INT, day_class INT, day_missed BOOLEAN"
        return sales.join(
            broadcast(create_local_df(sales.sparkSession, rows, schema)), "date_key"
        )

    def cut_masks(self, df: DataFrame) -> DataFrame:
        """Split each ``day_mask`` into one row per ``day_class``. Rows without a mask are unchanged."""
        class_masks = [
            (block, class_id, mask)
            for class_id, keys in enumerate(self.date_keys)
            for block, mask in build_day_masks(keys).items()
        ]
        schema = "day_block INT, mask_class INT, class_days BIGINT"
        class_masks_df = broadcast(
            create_local_df(df.sparkSession, class_masks, schema)
        )
        return (
            df.join(class_masks_df, "day_block", "left")
            .withColumn("day_class", coalesce("day_class", "mask_class"))
            .withColumn("day_mask", expr("day_mask & class_days"))
            .filter("day_mask IS DISTINCT FROM 0")
            .drop("mask_class", "class_days")
        )


@dataclass(frozen=True)
class DateCells:
    """A report's date selections, matched against the pre-aggregated ``ranges``."""

    spark: SparkSession
    report: Report
    schema: StructType
    headings: list[tuple]
    selections: list[DateSelection]
    ranges: Sequence[DateRange]

    @property
    def columns(self) -> list[str]:
        """The names of the date grouping columns."""
        return self.schema.names

    @cached_property
    def hits(self) -> dict[tuple[tuple, int], DateRange]:
        """The stored ranges that exactly match a selection, keyed by heading and period bit."""
        routed_bits = self.report.period_bits(StoreDays) | self.report.period_bits(
            IsHit
        )
        range_lookup = {(*span.bounds, span.days): span for span in self.ranges}
        return {
            (heading, period_bit): range_lookup[lookup_key]
            for heading, period_bit, keys in self.selections
            if period_bit & routed_bits
            and (lookup_key := (min(keys), max(keys), len(keys))) in range_lookup
        }

    def is_missed(self, selection: DateSelection) -> bool:
        """Return whether the selection needs a store-day count but matches no stored range."""
        needs_count = selection.period & self.report.period_bits(StoreDays)
        return (
            bool(needs_count) and (selection.heading, selection.period) not in self.hits
        )

    def hit_table(self) -> DataFrame:
        """Return one row per hit with its heading, ``periods`` bit and ``date_range_key``."""
        rows = [
            (*heading, period_bit, span.key)
            for (heading, period_bit), span in self.hits.items()
        ]
        return self._with_headings(rows, "periods BIGINT, date_range_key BIGINT")

    def heading_table(self) -> DataFrame:
        """Return every heading with a ``hit_periods`` bitmask of the periods matching a stored range."""
        hit_periods = dict.fromkeys(self.headings, 0)
        for heading, period_bit in self.hits:
            hit_periods[heading] |= period_bit
        rows = [(*heading, period_bits) for heading, period_bits in hit_periods.items()]
        return self._with_headings(rows, "hit_periods BIGINT")

    def day_classes(self, selections: Iterable[DateSelection]) -> DayClasses:
        """Group days into classes by the ``selections`` they belong to."""
        memberships_by_date = defaultdict(list)
        missed_days = set()
        for selection in selections:
            for key in selection.date_keys:
                memberships_by_date[key].append((selection.heading, selection.period))
            if self.is_missed(selection):
                missed_days.update(selection.date_keys)

        classes: dict[tuple, list[int]] = defaultdict(list)
        for key, memberships in memberships_by_date.items():
            classes[tuple(memberships)].append(key)
        period_masks: dict[tuple, int] = defaultdict(int)
        for class_id, memberships in enumerate(classes):
            for heading, period_bit in memberships:
                period_masks[(*heading, class_id)] |= period_bit

        missed_classes = {
            class_id
            for class_id, keys in enumerate(classes.values())
            if keys[0] in missed_days
        }
        heading_rows = [(*row, bits) for row, bits in period_masks.items()]
        headings = self._with_headings(heading_rows, "day_class INT, periods BIGINT")
        return DayClasses(list(classes.values()), missed_classes, headings)

    def _with_headings(self, rows: list[tuple], extra_columns_ddl: str) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL(f"depth INT, {extra_columns_ddl}")]
        )
        return create_local_df(self.spark, rows, schema)


def match_dates(star: Star, report: Report, ranges: Sequence[DateRange]) -> DateCells:
    """Apply a report's date filters, groupings and periods to the calendar."""
    columns = star.columns_of(TableRole.DATE, report.group_columns)
    date_filters = {
        name: report.filters[name]
        for name in star.columns_of(TableRole.DATE, report.filters)
    }
    period_bits_expr = sum(
        when(build_filter_condition(date_filters | dict(period)), bit)
        .otherwise(0)
        .cast("bigint")
        for period, bit in report.periods.items()
    )
    days = star.days.select(
        "date_key", period_bits_expr, build_filter_condition(date_filters), *columns
    ).collect()

    def build_group_key(key_columns: set[str], values: Sequence) -> tuple:
        return tuple(
            value if name in key_columns else None
            for name, value in zip(columns, values)
        )

    headings, selections = [], []
    for depth in report.depths:
        group_columns = {
            name for name in columns if report.group_columns[name] <= depth
        }
        visible_groups = dict.fromkeys(
            build_group_key(group_columns, values)
            for _, _, is_shown, *values in days
            if is_shown or not group_columns
        )
        headings += [(*values, depth) for values in visible_groups]
        for period, bit in report.periods.items():
            # Period filters override the heading, so match only on columns the period does not filter.
            match_columns = group_columns - dict(period).keys()
            dates_by_group = defaultdict(list)
            for key, period_bits, _, *values in days:
                if period_bits & bit:
                    dates_by_group[build_group_key(match_columns, values)].append(key)
            selections += [
                DateSelection((*values, depth), bit, keys)
                for values in visible_groups
                if (keys := dates_by_group.get(build_group_key(match_columns, values)))
            ]
    schema = StructType([star.days.schema[name] for name in columns])
    return DateCells(star.spark, report, schema, headings, selections, ranges)


def get_period_spans(selections: Iterable[DateSelection]) -> list[DateRange]:
    """Return the range from the earliest to the latest selected date for each period."""
    bounds_by_period = defaultdict(list)
    for selection in selections:
        bounds_by_period[selection.period] += [
            min(selection.date_keys),
            max(selection.date_keys),
        ]
    return [
        DateRange(day_of_key(min(keys)), day_of_key(max(keys)))
        for keys in bounds_by_period.values()
    ]
