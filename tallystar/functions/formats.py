"""Display formatters. Values round half away from zero, zero is unsigned, and nulls propagate."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    format_number,
    lit,
    try_divide,
    try_mod,
    upper,
    when,
)


def short_date(day: Column) -> Column:
    """Format a date without zero padding, e.g. ``3/7/2018``."""
    return date_format(day, "M/d/yyyy")


def true_or_false(flag: Column) -> Column:
    """Format a boolean as ``TRUE`` or ``FALSE``."""
    return upper(flag.cast("string"))


def whole_number(number: Column) -> Column:
    """Format a number with thousands separators and no decimals, e.g. ``1,234``."""
    return format_number(number, 0)


def currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50``, or ``($1,234.50)`` when negative."""
    rounded = F.round(amount, 2)
    formatted = format_number(F.abs(rounded), 2)
    return when(rounded < 0, concat(lit("($"), formatted, lit(")"))).otherwise(
        concat(lit("$"), formatted)
    )


def format_percentage(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of decimals as a percentage, e.g. ``-12.35%``; null for a zero denominator.

    Decimal division has limited precision, so values close to a tie can round the wrong way.
    The remainder is subtracted first to make the division exact.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * 20000 + F.abs(denominator)
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    sign = when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    percent = (basis_points * sign / 100).cast("decimal(34,2)")
    return concat(percent.cast("string"), lit("%"))


def fraction(value: Column) -> Column:
    """Format a precomputed ratio as a percentage."""
    return format_percentage(value.cast("decimal(28,12)"), lit(1))


def format_columns(
    df: DataFrame, formatters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column that has a formatter with its display string."""
    formatted_columns = {
        name: formatters[name](col(name)) for name in df.columns if name in formatters
    }
    return df.withColumns(formatted_columns)
