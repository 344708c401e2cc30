"""Day tables: key columns plus their observed days, encoded as ``day_block`` and ``day_mask``.

A key may have several rows for one block. Its days are then the bitwise OR of their masks, so a
day table supports append-only writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Set

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, explode, expr, lit, sequence, when

from tallystar.functions.day_masks import (
    BITS_PER_MONTH,
    BLOCK_YEAR_FACTOR,
    day_block,
    day_mask,
    bit_to_date_key,
    build_day_masks,
)
from tallystar.operators.calendar import DateRange
from tallystar.operators.joins import union_by_name


def build_day_table(df: DataFrame, *keys: str) -> DataFrame:
    """Build a day table from ``df``. Every ``date_key`` must be a valid date."""
    return merge_day_masks(to_single_day_masks(df, *keys))


def to_single_day_masks(df: DataFrame, *keys: str) -> DataFrame:
    """Return the unmerged rows of :func:`build_day_table`, for callers that aggregate later."""
    return df.select(
        *keys, day_block().alias("day_block"), day_mask().alias("day_mask")
    )


def merge_day_masks(days: DataFrame) -> DataFrame:
    """Merge day masks into one row per key and block."""
    return days.groupBy(*_key_and_block_columns(days)).agg(
        bit_or("day_mask").alias("day_mask")
    )


def filter_days(days: DataFrame, date_keys: Iterable[int]) -> DataFrame:
    """Filter a day table to the given date keys."""
    filter_mask = lit(0).cast("bigint")
    for block, mask in build_day_masks(date_keys).items():
        filter_mask = when(col("day_block") == block, mask).otherwise(filter_mask)
    return days.withColumn("day_mask", col("day_mask").bitwiseAND(filter_mask)).filter(
        "day_mask <> 0"
    )


def find_new_days(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the days in ``incoming`` that are not already in ``existing``."""
    join_keys = _key_and_block_columns(incoming)
    overlap = existing.join(incoming, join_keys, "left_semi").withColumnRenamed(
        "day_mask", "known_mask"
    )
    return (
        union_by_name(incoming, overlap)
        .groupBy(*join_keys)
        .agg(expr("bit_or(day_mask) & ~coalesce(bit_or(known_mask), 0L) AS day_mask"))
        .filter("day_mask <> 0")
    )


def explode_days(days: DataFrame) -> DataFrame:
    """Explode each mask into one row per day, with its ``date_key``."""
    bit_positions = explode(sequence(lit(0), lit(2 * BITS_PER_MONTH - 1)))
    return (
        days.withColumn("day_bit", bit_positions)
        .filter("getbit(day_mask, day_bit) = 1")
        .withColumn("date_key", bit_to_date_key())
        .drop("day_block", "day_mask", "day_bit")
    )


def split_years(days: DataFrame, year_column: str) -> DataFrame:
    """Extract the year into ``year_column``, leaving ``day_block`` as the index within the year."""
    year = expr(f"CAST(day_block div {BLOCK_YEAR_FACTOR} AS INT)")
    block_in_year = col("day_block") % BLOCK_YEAR_FACTOR
    return days.withColumns({year_column: year, "day_block": block_in_year})


def collect_date_keys(days: DataFrame) -> set[int]:
    """Collect the distinct date keys to the driver. The calendar bounds the result size."""
    return {
        key
        for (key,) in explode_days(
            merge_day_masks(days.select("day_block", "day_mask"))
        ).collect()
    }


def filter_ranges_containing_dates(
    date_keys: Set[int], ranges: Iterable[DateRange]
) -> list[DateRange]:
    """Return the ranges that contain at least one of ``date_keys``."""
    return [
        span
        for span in ranges
        if date_keys and not date_keys.isdisjoint(span.date_keys())
    ]


def _key_and_block_columns(days: DataFrame) -> list[str]:
    return [name for name in days.columns if name != "day_mask"]
