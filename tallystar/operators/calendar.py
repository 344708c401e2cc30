"""The reporting calendar, its standard periods and the date range catalog."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_format, dayofweek, expr, lit, month, year

from tallystar.functions.dates import (
    date_key,
    day_of_key,
    is_valid_date_key,
    to_date_key,
)
from tallystar.functions.keys import RANGE_KEY_FACTOR
from tallystar.session import create_local_df
from tallystar.sources.schemas import MODEL_SCHEMAS

MAX_RANGE_DAYS = RANGE_KEY_FACTOR - 1

# Maps each flag column of the date dimension to the name of its date range.
PERIOD_FLAGS = {
    "ytd_flag": "YTD",
    "prior_ytd_flag": "PriorYTD",
    "mtd_flag": "MTD",
    "prior_mtd_flag": "PriorMTD",
    "completed_three_months_flag": "CompletedThreeMonths-Total",
    "prior_completed_three_months_flag": "PriorCompletedThreeMonths-Total",
}

# Name columns that sort by a numeric column rather than alphabetically.
SORT_COLUMNS = {"day_name": "day_number_of_week", "month_name": "month_number"}

# Day-grain columns of the date dimension.
DAY_COLUMNS = frozenset({"date_key", "full_date", "day_number_of_week", "day_name"})

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class DateRange:
    """A date range with inclusive start and end dates."""

    first: date
    last: date

    @classmethod
    def from_key(cls, key: int) -> DateRange:
        """Decode a ``date_range_key`` into a date range."""
        end_key, num_days = divmod(key, RANGE_KEY_FACTOR)
        end_date = day_of_key(end_key)
        return cls(end_date - timedelta(days=num_days - 1), end_date)

    @property
    def days(self) -> int:
        """The number of days; 0 if the range ends before it starts."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def key(self) -> int:
        """The ``date_range_key``: the end date's key followed by a three-digit day count."""
        if not 1 <= self.days <= MAX_RANGE_DAYS:
            raise ValueError(
                f"a catalogued range has 1 to {MAX_RANGE_DAYS} days, not {self.days}"
            )
        return to_date_key(self.last) * RANGE_KEY_FACTOR + self.days

    @property
    def bounds(self) -> tuple[int, int]:
        """The start and end date keys."""
        return to_date_key(self.first), to_date_key(self.last)

    def date_keys(self) -> list[int]:
        """Return all date keys in the range, in ascending order."""
        return [
            to_date_key(self.first + timedelta(days=offset))
            for offset in range(self.days)
        ]

    def __and__(self, other: DateRange) -> DateRange:
        return DateRange(max(self.first, other.first), min(self.last, other.last))


@dataclass(frozen=True)
class Calendar:
    """A reporting calendar, defined by its date span and as-of date.

    ``extra_ranges`` are added to the catalog alongside the twelve standard ranges.
    """

    first: date
    last: date
    as_of: date
    extra_ranges: Mapping[str, DateRange] = field(default_factory=dict, hash=False)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Calendar:
        """Deserialize a calendar from the output of :meth:`to_record`."""
        dates = (
            date.fromisoformat(record[name]) for name in ("first", "last", "as_of")
        )
        extra = {
            name: DateRange.from_key(key)
            for name, key in record["extra_ranges"].items()
        }
        return cls(*dates, extra)

    def to_record(self) -> dict[str, Any]:
        """Serialize the calendar to a dict, for publishing with the tables built from it."""
        extra = {name: date_range.key for name, date_range in self.extra_ranges.items()}
        dates = {"first": self.first, "last": self.last, "as_of": self.as_of}
        return {name: day.isoformat() for name, day in dates.items()} | {
            "extra_ranges": extra
        }

    @property
    def span(self) -> DateRange:
        """The full date range of the calendar."""
        return DateRange(self.first, self.last)

    def on(self, as_of: date) -> Calendar:
        """Return a copy of the calendar with the given as-of date."""
        return replace(self, as_of=as_of)

    def named_ranges(self) -> dict[str, DateRange]:
        """Return ranges by name, clipped to the calendar. Omits ranges entirely outside it."""
        prior_periods = standard_periods(same_day_prior_year(self.as_of))
        periods = {
            **standard_periods(self.as_of),
            **{
                f"Prior{name}": date_range for name, date_range in prior_periods.items()
            },
            **self.extra_ranges,
        }
        clipped = {name: date_range & self.span for name, date_range in periods.items()}
        return {
            name: date_range for name, date_range in clipped.items() if date_range.days
        }

    def ranges(self) -> list[DateRange]:
        """Return the sorted distinct ranges. Periods can coincide, e.g. YTD and MTD in January."""
        return sorted(set(self.named_ranges().values()))

    def contains(self, key: str = "date_key") -> Column:
        """Check whether a date key column holds a valid date within this calendar."""
        return is_day_in_ranges([self.span], key)

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with date attributes and period flags."""
        periods = self.named_ranges()
        flags = [
            (
                is_within_range_bounds([periods[name]])
                if name in periods
                else lit(False)
            ).alias(flag)
            for flag, name in PERIOD_FLAGS.items()
        ]
        # Spark evaluates projections on a local relation at planning time, without starting a job.
        return (
            create_local_df(
                spark, [(offset,) for offset in range(self.span.days)], "offset INT"
            )
            .selectExpr(f"date_add(DATE '{self.first}', offset) AS full_date")
            .select(date_key("full_date").alias("date_key"), "full_date")
            .select(
                "*",
                dayofweek("full_date").alias("day_number_of_week"),
                date_format("full_date", "EEEE").alias("day_name"),
                month("full_date").alias("month_number"),
                date_format("full_date", "MMMM").alias("month_name"),
                year("full_date").alias("calendar_year"),
                *flags,
            )
        )

    def range_catalog(self, spark: SparkSession) -> DataFrame:
        """Build one row per distinct range, labelled with whichever of its names sorts last."""
        names = defaultdict(list)
        for name, period in sorted(self.named_ranges().items()):
            names[period].append(name)
        rows = [
            (period.key, *period.bounds, names[period][-1], names[period])
            for period in sorted(names)
        ]
        return create_local_df(spark, rows, MODEL_SCHEMAS["range_catalog"])


@dataclass(frozen=True)
class Segments:
    """Overlapping date ranges split into numbered, disjoint segments.

    Each day belongs to one segment, and each range covers consecutive segments. Pre-aggregating by
    segment processes each row once, regardless of how many ranges contain it.
    """

    ranges: Sequence[DateRange]
    starts: Sequence[date]

    @classmethod
    def of(cls, ranges: Sequence[DateRange]) -> Segments:
        """Build segments by splitting at every range boundary."""
        boundaries = {
            day for period in ranges for day in (period.first, period.last + _ONE_DAY)
        }
        return cls(ranges, sorted(boundaries))

    def by_day(self, spark: SparkSession) -> DataFrame:
        """Map each ``date_key`` covered by a range to its ``segment``."""
        rows = [
            (key, self._number(day_of_key(key)))
            for key in ranges_to_date_keys(self.ranges)
        ]
        return create_local_df(spark, rows, "date_key INT, segment INT")

    def by_range(self, spark: SparkSession) -> DataFrame:
        """Build a bridge table from each ``date_range_key`` to every ``segment`` it covers."""
        rows = [
            (r.key, self._number(r.first), self._number(r.last)) for r in self.ranges
        ]
        bounds_df = create_local_df(
            spark, rows, "date_range_key BIGINT, low INT, high INT"
        )
        return bounds_df.selectExpr(
            "date_range_key", "explode(sequence(low, high)) AS segment"
        )

    def _number(self, day: date) -> int:
        return bisect_right(self.starts, day)


def same_day_prior_year(day: date) -> date:
    """Return the same date one year earlier, or 28 February for a leap day."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)


def standard_periods(as_of: date) -> dict[str, DateRange]:
    """Return YTD, MTD and the previous three full months, both individually and combined."""
    months = [DateRange(as_of.replace(day=1), as_of)]
    for _ in range(3):
        month_end = months[-1].first - _ONE_DAY
        months.append(DateRange(month_end.replace(day=1), month_end))
    return {
        "YTD": DateRange(date(as_of.year, 1, 1), as_of),
        "MTD": months[0],
        "CompletedThreeMonths-Total": DateRange(months[3].first, months[1].last),
        "CompletedThreeMonths-1": months[1],
        "CompletedThreeMonths-2": months[2],
        "CompletedThreeMonths-3": months[3],
    }


def merge_ranges(ranges: Iterable[DateRange]) -> list[DateRange]:
    """Merge overlapping and adjacent date ranges."""
    merged: list[DateRange] = []
    for date_range in sorted(ranges):
        if merged and date_range.first <= merged[-1].last + _ONE_DAY:
            merged[-1] = DateRange(
                merged[-1].first, max(merged[-1].last, date_range.last)
            )
        else:
            merged.append(date_range)
    return merged


def ranges_to_date_keys(ranges: Iterable[DateRange]) -> set[int]:
    """Return the date keys covered by any of the ranges."""
    return {
        key for date_range in merge_ranges(ranges) for key in date_range.date_keys()
    }


def date_keys_to_ranges(date_keys: Iterable[int]) -> list[DateRange]:
    """Collapse date keys into the fewest contiguous date ranges."""
    return merge_ranges(DateRange(day, day) for day in map(day_of_key, date_keys))


def is_within_range_bounds(
    ranges: Iterable[DateRange], key: str = "date_key"
) -> Column:
    """Check whether a date key is within any range's bounds. Supports predicate pushdown."""
    bounds = [date_range.bounds for date_range in merge_ranges(ranges)]
    predicates = [f"({key} >= {low} AND {key} <= {high})" for low, high in bounds]
    return expr(" OR ".join(predicates) or "false")


def is_day_in_ranges(ranges: Iterable[DateRange], key: str = "date_key") -> Column:
    """Check whether a date key is a valid date within any of the ranges."""
    return is_within_range_bounds(ranges, key) & is_valid_date_key(key)
