"""Bitmask encoding for sets of days.

The calendar is split into two-month *blocks*, and each day in a block maps to one bit of a 64-bit
*mask*. Masks are merged with ``bit_or`` and counted with ``bit_count``. This turns an exact count
of distinct days into a regular aggregate: it supports partial aggregation before the shuffle,
needs one row per block instead of one per day, and is idempotent for duplicate or replayed input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

BITS_PER_MONTH = 32

# Block number = year * 50 + the block's 1-based index within the year.
BLOCK_YEAR_FACTOR = 50
YEAR_BLOCKS = range(1, 7)


def day_block(key: str = "date_key") -> Column:
    """Return the block number for a valid date key."""
    return expr(f"CAST(({key} div 100 + 1) div 2 AS INT)")


def day_mask(key: str = "date_key") -> Column:
    """Return the single-bit mask for a valid date key."""
    month_in_block = f"CAST(({key} div 100 + 1) % 2 AS INT)"
    return expr(f"shiftleft(1L, {month_in_block} * {BITS_PER_MONTH} + {key} % 100 - 1)")


def bit_to_date_key(block: str = "day_block", bit: str = "day_bit") -> Column:
    """Convert a block number and bit position to a date key."""
    year_month = f"{block} * 2 - 1 + {bit} div {BITS_PER_MONTH}"
    return expr(f"CAST(({year_month}) * 100 + {bit} % {BITS_PER_MONTH} + 1 AS INT)")


def build_day_masks(date_keys: Iterable[int]) -> dict[int, int]:
    """Encode date keys as a mapping from block number to day mask."""
    masks: dict[int, int] = defaultdict(int)
    for key in date_keys:
        block, month_in_block = divmod(key // 100 + 1, 2)
        masks[block] |= 1 << (month_in_block * BITS_PER_MONTH + key % 100 - 1)
    return dict(sorted(masks.items()))


def pivot_blocks(blocks: Iterable[int], mask: str = "day_mask") -> list[Column]:
    """Return aggregates that pivot ``day_block`` rows to a ``<mask>_<block>`` column per block."""
    return [
        expr(f"bit_or(IF(day_block = {block}, {mask}, 0L)) AS {mask}_{block}")
        for block in blocks
    ]


def merge_pivoted_blocks(blocks: Iterable[int], mask: str = "day_mask") -> list[Column]:
    """Return aggregates that merge rows pivoted by :func:`pivot_blocks` using bitwise OR."""
    return [expr(f"bit_or({mask}_{block}) AS {mask}_{block}") for block in blocks]


def count_matching_days(date_keys: Iterable[int], mask: str = "day_mask") -> Column:
    """Count how many of ``date_keys`` are set in a row pivoted by :func:`pivot_blocks`."""
    terms = [
        f"bit_count({mask}_{block} & {filter_mask}L)"
        for block, filter_mask in build_day_masks(date_keys).items()
    ]
    return expr(f"CAST({' + '.join(terms)} AS BIGINT)")
