"""Pre-aggregate distinct sale days per store, date range and product set.

A product belongs to as many as 32 sets and a day to several ranges, so joining sales to both
would heavily fan out the largest table. Instead, sales are aggregated once into day masks per
store and product. Only the masks are joined to the bridge, and ranges are counted with bitmasks,
without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, expr, inline, lit, struct

from tallystar.functions.day_masks import (
    count_matching_days,
    build_day_masks,
    merge_pivoted_blocks,
    pivot_blocks,
)
from tallystar.operators.calendar import (
    DateRange,
    ranges_to_date_keys,
    is_day_in_ranges,
)
from tallystar.operators.day_tables import build_day_table
from tallystar.operators.joins import lookup, union_by_name

COUNT_KEY = ("date_range_key", "signature_key", "store_key")


def product_days(sales: DataFrame, ranges: Sequence[DateRange]) -> DataFrame:
    """Return the sale days within ``ranges`` per store and product, as one mask per block.

    Products missing from the dimension are kept: they may match a set after the next update.
    """
    return build_day_table(
        sales.filter(is_day_in_ranges(ranges)), "store_key", "product_key"
    )


def preaggregate(
    days: DataFrame, bridge: DataFrame, ranges: Sequence[DateRange]
) -> DataFrame:
    """Compute ``store_day_count`` per store, set and range from product days, omitting zeros."""
    counts = _count_per_range(days, bridge, ranges, {"day_mask": "store_day_count"})
    return counts.filter("store_day_count > 0")


def compute_count_increments(
    new_days: DataFrame,
    existing_days: DataFrame,
    bridge: DataFrame,
    ranges: Sequence[DateRange],
) -> DataFrame:
    """Compute the ``store_day_count`` increments from adding ``new_days`` to ``existing_days``.

    A new product day does not increment a set if another member already sold at that store on that
    day. Only overlapping existing days are aggregated, so the cost scales with the new batch.
    """
    store_block = struct("store_key", "day_block").alias("store_block")
    new_store_days = new_days.groupBy(store_block).agg(
        bit_or("day_mask").alias("new_days")
    )
    overlapping_days = (
        lookup(existing_days.select("*", store_block), new_store_days, "store_block")
        .withColumn("known_mask", expr("day_mask & new_days"))
        .filter("known_mask <> 0")
        .withColumn("day_mask", col("known_mask"))
    )
    days = union_by_name(overlapping_days, new_days.selectExpr("*", "0L AS known_mask"))
    return (
        _count_per_range(
            days, bridge, ranges, {"known_mask": "before", "day_mask": "after"}
        )
        .selectExpr(*COUNT_KEY, "after - before AS store_day_count")
        .filter("store_day_count > 0")
    )


def with_previous_counts(increments: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``previous_count`` and ``added_days`` for each incremented store, set and range."""
    previous_counts = counts.join(increments, list(COUNT_KEY), "left_semi")
    combined = union_by_name(
        previous_counts.withColumnRenamed("store_day_count", "previous_count"),
        increments.withColumnRenamed("store_day_count", "added_days"),
    )
    return combined.groupBy(*COUNT_KEY).agg(
        expr("coalesce(sum(previous_count), 0) AS previous_count"),
        expr("sum(added_days) AS added_days"),
    )


def _count_per_range(
    days: DataFrame,
    bridge: DataFrame,
    ranges: Sequence[DateRange],
    count_aliases: Mapping[str, str],
) -> DataFrame:
    """Count days per store, set and range. ``count_aliases`` maps mask columns to output names.

    Rows are sorted by set so that reports can skip other sets' pages in the stored output. The
    sort runs before the rows are exploded by range.
    """
    blocks = list(build_day_masks(ranges_to_date_keys(ranges)))
    product_masks = (
        days.filter(col("day_block").isin(blocks))
        .groupBy("store_key", "product_key")
        .agg(
            *(column for mask in count_aliases for column in pivot_blocks(blocks, mask))
        )
    )
    set_masks = (
        lookup(product_masks, bridge, "product_key", like=days)
        .groupBy("store_key", "signature_key")
        .agg(
            *(
                column
                for mask in count_aliases
                for column in merge_pivoted_blocks(blocks, mask)
            )
        )
        .sortWithinPartitions("signature_key", "store_key")
    )
    range_counts = [
        struct(
            lit(key).cast("bigint").alias("date_range_key"),
            *(
                count_matching_days(date_keys, mask).alias(name)
                for mask, name in count_aliases.items()
            ),
        )
        for key, date_keys in ((span.key, span.date_keys()) for span in ranges)
    ]
    return set_masks.select("store_key", "signature_key", inline(array(*range_counts)))
