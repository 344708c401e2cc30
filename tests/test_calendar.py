"""Tests for reporting periods and the date range catalog."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tallystar import DateRange
from tallystar.operators.calendar import Segments
from tallystar.retail import CALENDAR


def test_standard_ranges_for_as_of_date():
    current_keys = {
        "YTD": 20181217351,
        "MTD": 20181217017,
        "CompletedThreeMonths-Total": 20181130091,
        "CompletedThreeMonths-1": 20181130030,
        "CompletedThreeMonths-2": 20181031031,
        "CompletedThreeMonths-3": 20180930030,
    }
    prior_keys = {
        f"Prior{name}": key - 10_000_000 for name, key in current_keys.items()
    }
    assert {
        name: date_range.key for name, date_range in CALENDAR.named_ranges().items()
    } == current_keys | prior_keys


def test_identical_ranges_are_deduplicated_under_max_name(spark):
    catalog = CALENDAR.on(date(2018, 1, 17)).range_catalog(spark).collect()
    aliases = {
        row.range_name: row.all_names for row in catalog if len(row.all_names) > 1
    }
    assert len(catalog) == 10
    assert aliases == {"YTD": ["MTD", "YTD"], "PriorYTD": ["PriorMTD", "PriorYTD"]}


def test_prior_year_ranges_align_leap_day_with_end_of_february():
    assert CALENDAR.on(date(2016, 2, 29)).named_ranges()["PriorYTD"].last == date(
        2015, 2, 28
    )
    assert (
        CALENDAR.on(date(2017, 3, 5)).named_ranges()["PriorCompletedThreeMonths-1"].days
        == 29
    )


def test_ranges_are_clipped_to_calendar_bounds():
    named_ranges = CALENDAR.on(date(2013, 2, 10)).named_ranges()
    assert named_ranges["CompletedThreeMonths-Total"] == DateRange(
        date(2013, 1, 1), date(2013, 1, 31)
    )
    assert not any(name.startswith("Prior") for name in named_ranges)


def test_range_key_encodes_up_to_999_days():
    max_range = DateRange(date(2016, 4, 7), date(2018, 12, 31))
    assert (
        max_range.key == 20181231999 and DateRange.from_key(max_range.key) == max_range
    )
    with pytest.raises(ValueError, match="1 to 999 days"):
        _ = replace(max_range, first=date(2016, 4, 6)).key


def test_segments_cover_each_range_exactly(spark):
    segments = Segments.of(CALENDAR.ranges())
    range_days = (
        segments.by_range(spark).join(segments.by_day(spark), "segment").collect()
    )
    for date_range in CALENDAR.ranges():
        actual = sorted(
            row.date_key for row in range_days if row.date_range_key == date_range.key
        )
        assert actual == date_range.date_keys()
