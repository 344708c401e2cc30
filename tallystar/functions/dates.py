"""Helpers for dates, ``yyyymmdd`` date keys and load timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr


def to_date_key(day: date) -> int:
    """Convert a Python date to a ``yyyymmdd`` key."""
    return day.year * 10000 + day.month * 100 + day.day


def day_of_key(key: int) -> date:
    """Convert a ``yyyymmdd`` key to a Python date."""
    return date(key // 10000, key // 100 % 100, key % 100)


def date_key(column: Column | str) -> Column:
    """Convert a date or timestamp column to a ``yyyymmdd`` key."""
    return F.year(column) * 10000 + F.month(column) * 100 + dayofmonth(column)


def date_from_key(key: str = "date_key") -> Column:
    """Convert a date key column to a date. All keys must be valid dates."""
    return expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def is_valid_date_key(key: str = "date_key") -> Column:
    """Check whether a key is a valid date. Uses only integer arithmetic, so it never raises."""
    year = f"({key} div 10000)"
    month = f"({key} div 100 % 100)"
    day = f"({key} % 100)"
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    month_length = f"""
        CASE WHEN {month} = 2 THEN IF({is_leap}, 29, 28)
             WHEN {month} IN (4, 6, 9, 11) THEN 30
             ELSE 31 END"""
    return expr(f"{month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {month_length}")


def is_loaded_before(cutoff: datetime) -> Column:
    """Check whether a sale was loaded before ``cutoff``, without time zone conversion."""
    return expr(f"loaded_at < TIMESTAMP_NTZ '{cutoff}'")


def is_in_loads(loads: Iterable[datetime | date]) -> Column:
    """Check whether a sale belongs to any of ``loads``, each identified by timestamp or date."""
    predicates = [
        (
            f"loaded_at = TIMESTAMP_NTZ '{load}'"
            if isinstance(load, datetime)
            else f"CAST(loaded_at AS DATE) = DATE '{load}'"
        )
        for load in loads
    ]
    return expr(" OR ".join(predicates) or "false")


def parse_load(text: str) -> datetime | date:
    """Parse an ISO string as a datetime, or as a date if it has no time component."""
    return date.fromisoformat(text) if ":" not in text else datetime.fromisoformat(text)
