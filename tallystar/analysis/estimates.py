"""Approximate distinct counts using HyperLogLog, for groupings with no stored exact count.

Sketches are fixed-size and mergeable, so tasks shuffle sketches instead of individual store days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    split,
    when,
    xxhash64,
)

from tallystar.functions.dates import date_from_key
from tallystar.functions.keys import RANGE_KEY_FACTOR
from tallystar.operators.calendar import DateRange, Segments, is_within_range_bounds
from tallystar.operators.joins import lookup, spread_join
from tallystar.operators.layout import fits_broadcast
from tallystar.operators.product_sets import SetDefinition, build_group_members
from tallystar.plans.star import Star
from tallystar.session import materialize, overridden

# A sketch has 2 ** 14 registers, for a standard error of about 0.8%.
HLL_PRECISION = 14

# By default Spark falls back to sort-based aggregation above 128 sketches per task, which is
# slower than an exact count. At this threshold the sketches use at most 64 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

# Above this many sketches per sales row, deduplicating the rows first is worth the shuffle.
_SMALL_SKETCH_COUNT = 8


def estimate_store_days(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ``sale_rows`` and a ``store_day_estimate``, grouped by any attributes."""
    estimate = hll_sketch_estimate(_sketch_agg(xxhash64("store_key", "date_key")))
    return _materialize_estimates(
        star.sales_with(*dict.fromkeys([*group_cols, "store_key", "date_key"]))
        .groupBy(*group_cols)
        .agg(count("*").alias("sale_rows"), estimate.alias("store_day_estimate"))
    )


def build_monthly_sketches(star: Star) -> DataFrame:
    """Build one HLL ``sketch`` of store days per product and month."""
    return (
        star.sales.filter(star.calendar.contains())
        .groupBy(
            "product_key",
            expr("CAST(date_key div 10000 AS INT) AS calendar_year"),
            expr("CAST(date_key div 100 % 100 AS INT) AS month_number"),
        )
        .agg(_sketch_agg(xxhash64("store_key", "date_key")).alias("sketch"))
    )


def roll_up_quarters(
    sketches: DataFrame, products: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Roll up monthly sketches to quarterly store-day estimates at each ``depth`` of ``levels``."""
    quarter_cols = ["calendar_year", "quarter_number"]
    leaf_sketches = (
        lookup(sketches, products.select("product_key", *levels), "product_key")
        .withColumn("quarter_number", expr("CAST((month_number + 2) div 3 AS INT)"))
        .groupBy(*quarter_cols, *levels)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    grouping_sets = [
        [*quarter_cols, *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    depth = len(levels) - bit_count(grouping_id())
    return (
        leaf_sketches.groupingSets(grouping_sets, *quarter_cols, *levels)
        .agg(
            depth.alias("depth"), _union_estimate("sketch").alias("store_day_estimate")
        )
        .select(*quarter_cols, "depth", *levels, "store_day_estimate")
    )


def estimate_rolling_active_stores(
    star: Star, group_col: str, weeks: int = 4
) -> DataFrame:
    """Estimate distinct stores with sales per ``group_col`` and day over the trailing ``weeks``.

    Daily sketches are merged into weekly sketches and then into the full window. A four-week
    window takes 11 merges per day instead of 28.
    """

    def merge_trailing_sketches(
        sketches: DataFrame, periods: int, step_days: int
    ) -> DataFrame:
        day_offset = explode(lit([period * step_days for period in range(periods)]))
        return (
            sketches.withColumn("later", day_offset)
            .groupBy(group_col, date_add("as_of", "later").alias("as_of"))
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    daily_sketches = (
        star.sales_with(group_col, "store_key", "date_key")
        .groupBy(group_col, "date_key")
        .agg(_sketch_agg(col("store_key")).alias("sketch"))
        .withColumn("as_of", date_from_key())
    )
    return _materialize_estimates(
        merge_trailing_sketches(
            merge_trailing_sketches(daily_sketches, periods=7, step_days=1),
            periods=weeks,
            step_days=7,
        )
        .filter(col("as_of") <= star.calendar.last)
        .select(
            group_col,
            "as_of",
            hll_sketch_estimate("sketch").alias("active_store_estimate"),
        )
    )


def estimate_stored_rows(
    star: Star, definition: SetDefinition, ranges: DataFrame
) -> DataFrame:
    """Estimate distinct (store, group) pairs with sales per ``group_type`` and ``date_range_key``.

    This is the pre-aggregate row count before identical sets are deduplicated. Only the distinct
    boundary dates are collected to the driver, regardless of the number of ``ranges``.
    """
    last_day = date_from_key(f"(date_range_key div {RANGE_KEY_FACTOR})")
    day_count = (col("date_range_key") % RANGE_KEY_FACTOR).cast("int")
    ranges = ranges.withColumn("ends", array(last_day - day_count + 1, last_day + 1))
    boundaries = sorted(
        day for (day,) in ranges.select(explode("ends")).distinct().collect()
    )
    bounding_ranges = (
        [DateRange(boundaries[0], boundaries[-1] - timedelta(days=1))]
        if boundaries
        else []
    )
    segment_sales = (
        star.sales.filter(is_within_range_bounds(bounding_ranges))
        .join(
            broadcast(Segments(bounding_ranges, boundaries).by_day(star.spark)),
            "date_key",
        )
        .select("segment", "store_key", "product_key")
    )
    if len(definition.groupings) > _SMALL_SKETCH_COUNT or not fits_broadcast(
        star.products
    ):
        segment_sales = segment_sales.distinct()

    # Each sales row updates one sketch per grouping, which is reused for every matching filter.
    sketches = [
        _sketch_agg(expr(f"xxhash64(store_key, ({group_expr}) IS NULL, {group_expr})"))
        for group_expr in definition.groupings.values()
    ]
    segment_sketches = (
        spread_join(segment_sales, star.products, "product_key")
        .groupBy("segment", definition.passed_suffixes().alias("suffixes"))
        .agg(
            map_from_arrays(lit([*definition.groupings]), array(*sketches)).alias(
                "by_name"
            )
        )
        .selectExpr("segment", "suffixes", "explode(by_name) AS (name, sketch)")
        .withColumn("suffix", explode("suffixes"))
        .selectExpr("segment", "concat(name, suffix) AS group_type", "sketch")
    )
    interval_length = explode(
        lit([1 << level for level in range(len(boundaries).bit_length() or 1)])
    )
    interval_sketches = (
        segment_sketches.withColumn("length", interval_length)
        .groupBy("group_type", "length", expr("segment div length AS run"))
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return _materialize_estimates(
        _split_into_dyadic_intervals(
            ranges.withColumn("length", interval_length), boundaries
        )
        .withColumn("group_type", explode(lit(definition.group_types())))
        .join(interval_sketches, ["group_type", "length", "run"], "left")
        .groupBy("group_type", "date_range_key")
        .agg(_union_estimate("sketch").alias("row_estimate"))
    )


def _split_into_dyadic_intervals(
    ranges: DataFrame, boundaries: Sequence[date]
) -> DataFrame:
    """Split each range into aligned intervals of 1, 2, 4, ... segments, at most two per ``length``.

    Each range then merges a logarithmic number of sketches instead of one per segment.
    """
    boundary_array = split(lit(",".join(map(str, boundaries))), ",")
    start, end = (
        array_position(boundary_array, col("ends")[side].cast("string"))
        for side in (0, 1)
    )
    first = ceil(start / col("length"))
    last = floor(end / col("length")) - 1
    # Keep an interval only if its parent (twice the length) extends beyond the range.
    edge_intervals = array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    interval_index = explode(when(first <= last, array_compact(edge_intervals)))
    return ranges.select("date_range_key", "length", interval_index.alias("run"))


def estimate_candidate_sizes(star: Star, definition: SetDefinition) -> DataFrame:
    """Run :func:`estimate_stored_rows` on the calendar ranges and add the exact ``group_count``."""
    groups = (
        build_group_members(star.products, definition)
        .select("group_type", "group_value")
        .distinct()
    )
    group_counts = groups.groupBy("group_type").agg(count("*").alias("group_count"))
    return (
        estimate_stored_rows(star, definition, star.calendar.range_catalog(star.spark))
        .join(group_counts, "group_type", "left")
        .fillna({"group_count": 0})
        .select("group_type", "date_range_key", "group_count", "row_estimate")
    )


def _materialize_estimates(estimates: DataFrame) -> DataFrame:
    with overridden(estimates.sparkSession, _SKETCH_AGG_CONF):
        return materialize(estimates, "estimates")


def _sketch_agg(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_PRECISION)


def _union_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))
