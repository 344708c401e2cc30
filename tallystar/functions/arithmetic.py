"""Report arithmetic, in which null means "no sales" rather than "unknown"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_divide


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def blank_subtract(left: Column, right: Column) -> Column:
    """Return ``left - right``, treating a null operand as zero, or null if both are null."""
    return coalesce(left - right, left, 0 - right)


def relative_change(current: Column, prior: Column) -> Column:
    """Return growth relative to ``prior``: -1 if sales stopped, null if ``prior`` is null or 0."""
    return safe_divide(blank_subtract(current, prior), prior)
