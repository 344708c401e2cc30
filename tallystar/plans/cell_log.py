"""Batch evaluation of a log of report cells.

Cells with identical filters are deduplicated into one query, identified by ``question_id``. Hits
are read from the pre-aggregate. All misses share a single sales scan, which is aggregated to day
masks per store and product before the individual queries' filters are applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat_ws,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
    year,
)

from tallystar.functions.dates import date_key
from tallystar.functions.day_masks import (
    YEAR_BLOCKS,
    merge_pivoted_blocks,
    pivot_blocks,
)
from tallystar.functions.keys import content_hash
from tallystar.operators import cell_selections
from tallystar.operators.calendar import DateRange, is_day_in_ranges
from tallystar.operators.cell_selections import (
    DAY_SELECTION_COLUMNS,
    PRODUCT_FILTER_COLUMNS,
)
from tallystar.operators.day_tables import (
    build_day_table,
    to_single_day_masks,
    split_years,
)
from tallystar.operators.joins import (
    join_null_safe,
    lookup,
    salted_join,
    spread_join,
    union_by_name,
)
from tallystar.operators.layout import small_tasks
from tallystar.plans.build import Build
from tallystar.plans.star import Star
from tallystar.session import run_in_parallel, materialize

# A value is hot if it appears in at least this many multi-value filters among the misses. Only the
# top MAX_HOT_VALUES are split out by _split_by_hot_values; the rest take the regular path.
HOT_VALUE_THRESHOLD = 64
MAX_HOT_VALUES = 32


def answer_cells(
    star: Star, cells: DataFrame, build: Build, hot_threshold: int = HOT_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the exact ``store_day_count`` per ``cell_id``; null if no sales match its filters."""
    enriched_cells = _materialize_described_cells(
        star, cells, build.current_ranges(star.sales)
    )
    star = replace(star, sales=build.without_retracted(star.sales))
    matches = cell_selections.match_filters(
        enriched_cells, star.products, build.catalog
    )
    queries = materialize(
        cell_selections.with_product_set(
            enriched_cells.drop("cell_id").distinct(), matches
        )
        .filter("first_day IS NOT NULL AND key_count IS NOT NULL")
        .withColumn("is_hit", cell_selections.miss_reason().isNull()),
        "questions",
    )
    counts = run_in_parallel(
        star.spark,
        lambda: _count_hits(star, queries.filter("is_hit"), build),
        lambda: _count_misses(star, queries.filter("NOT is_hit"), hot_threshold),
    )
    return _join_answers_to_cells(enriched_cells, union_by_name(*counts))


def answer_cells_from_sales(star: Star, cells: DataFrame) -> DataFrame:
    """Compute the results of :func:`answer_cells` directly from sales, without a pre-aggregate."""
    enriched_cells = _materialize_described_cells(star, cells, [])
    queries = enriched_cells.drop("cell_id").distinct().filter("first_day IS NOT NULL")
    return _join_answers_to_cells(
        enriched_cells, _count_misses(star, queries, HOT_VALUE_THRESHOLD)
    )


def _materialize_described_cells(
    star: Star, cells: DataFrame, ranges: Sequence[DateRange]
) -> DataFrame:
    query_columns = (
        "filter_id",
        *DAY_SELECTION_COLUMNS,
        "store_country",
        "territory_group",
    )
    enriched_cells = cell_selections.enrich_cells(cells, star.calendar, ranges).select(
        "cell_id",
        content_hash(*query_columns).alias("question_id"),
        *query_columns,
        *PRODUCT_FILTER_COLUMNS,
        "date_range_key",
    )
    return materialize(enriched_cells, "cells")


def _join_answers_to_cells(enriched_cells: DataFrame, answers: DataFrame) -> DataFrame:
    cell_keys = enriched_cells.select("cell_id", "question_id")
    return lookup(cell_keys, answers, "question_id", "left").select(
        "cell_id", "store_day_count"
    )


def _count_hits(star: Star, hits: DataFrame, build: Build) -> DataFrame:
    """Look up hits in the set totals, reading store-level counts only for country filters."""
    join_keys = ["date_range_key", "signature_key", "store_country"]
    requested_ranges = (
        hits.selectExpr("date_range_key", "store_country IS NOT NULL")
        .distinct()
        .collect()
    )
    overall_ranges, country_ranges = (
        [
            DateRange.from_key(key)
            for key, has_country in requested_ranges
            if has_country == by_country
        ]
        for by_country in (False, True)
    )
    signature_keys = (
        hits.filter("store_country IS NOT NULL").select("signature_key").distinct()
    )
    per_store = spread_join(
        build.count_parts(country_ranges),
        materialize(signature_keys, "sets"),
        "signature_key",
    )
    countries = star.stores.selectExpr("store_key", "country AS store_country").dropna()
    partial_counts = union_by_name(
        build.total_parts(overall_ranges),
        spread_join(per_store, countries, "store_key"),
    )
    totals = partial_counts.groupBy(*join_keys).agg(
        F.sum("store_day_count").alias("store_day_count")
    )
    return join_null_safe(hits, totals, join_keys, "inner").select(
        "question_id", "store_day_count"
    )


def _count_misses(star: Star, misses: DataFrame, hot_threshold: int) -> DataFrame:
    """Count store days once per distinct *task* (product part, days, country) and sum per query."""
    (first_day, last_day), hot_values = run_in_parallel(
        star.spark,
        misses.selectExpr("min(first_day)", "max(last_day)").first,
        lambda: _find_hot_filter_values(misses, hot_threshold),
    )
    if first_day is None:
        return misses.selectExpr("question_id", "0L AS store_day_count")

    task_columns = ("part_id", *DAY_SELECTION_COLUMNS, "store_country")
    parts = _split_by_hot_values(misses, hot_values).withColumn(
        "task_id", content_hash(*task_columns)
    )
    tasks = (
        parts.select("task_id", "year", *task_columns)
        .distinct()
        .join(_build_requested_days(misses), [*DAY_SELECTION_COLUMNS, "year"])
    )

    with small_tasks(star.spark):
        day_masks = materialize(
            _build_sales_day_masks(star, parts, DateRange(first_day, last_day)),
            "days-sold",
        )
    per_task = (
        salted_join(
            _exclude_counted_days(day_masks) if hot_values else day_masks,
            tasks,
            "part_id",
            like=day_masks,
        )
        .filter("store_country IS NULL OR store_country = country")
        .groupBy("task_id")
        .agg(expr("sum(bit_count(sold[day_block - 1] & day_mask)) AS store_days"))
        .filter("store_days > 0")
    )
    return (
        salted_join(parts.select("question_id", "task_id"), per_task, "task_id")
        .groupBy("question_id")
        .agg(F.sum("store_days").alias("store_day_count"))
    )


def _find_hot_filter_values(misses: DataFrame, hot_threshold: int) -> list[str]:
    """Return the top values that appear in at least ``hot_threshold`` distinct multi-value filters."""
    value_counts = (
        misses.filter("size(anchor_values) > 1")
        .selectExpr("filter_id", "anchor_level", "explode(anchor_values) AS value")
        .groupBy(expr("concat(anchor_level, ':', value) AS anchor"))
        .agg(count_distinct("filter_id").alias("filters"))
    )
    hot_values_df = value_counts.filter(col("filters") >= hot_threshold).orderBy(
        desc("filters"), "anchor"
    )
    return [row.anchor for row in hot_values_df.take(MAX_HOT_VALUES)]


def _split_by_hot_values(misses: DataFrame, hot_values: list[str]) -> DataFrame:
    """Split each query's product filter into a hot part and a remainder, for each ``year``.

    If thousands of filters list one large model alongside a few small ones, merging its sales
    for every filter would take quadratic time. Instead, the hot part is counted once and shared,
    and the remainder adds only the store days missing from the part in ``except_part_id``.
    """
    hot_anchors = lit(hot_values).cast("array<string>")
    matched_hot_values = F.filter(
        "anchor_values",
        lambda value: array_contains(
            hot_anchors, concat_ws(":", "anchor_level", value)
        ),
    )

    def build_part(values: Column, except_part_id: Column) -> Column:
        fields = (values.alias("part_values"), except_part_id.alias("except_part_id"))
        part_id = content_hash(
            *fields, "anchor_level", "coarser_lists", "territory_group", "year"
        )
        return when(size(values) > 0, struct(*fields, part_id.alias("part_id")))

    remainder = build_part(
        array_except("anchor_values", matched_hot_values), col("popular_part.part_id")
    )
    return (
        misses.withColumn(
            "year", explode(sequence(year("first_day"), year("last_day")))
        )
        .withColumn(
            "popular_part", build_part(matched_hot_values, lit(None).cast("string"))
        )
        .select("*", inline(array_compact(array("popular_part", remainder))))
        .withColumn("anchor_values", col("part_values"))
    )


def _build_sales_day_masks(star: Star, parts: DataFrame, span: DateRange) -> DataFrame:
    """Build ``sold`` per part and store: six bitmasks of the days with sales in the part's year."""
    keys = ("store_key", "product_key", "sold_in")
    territory_groups = star.territories.selectExpr(
        "territory_key", "territory_group AS sold_in"
    )
    sales = spread_join(
        star.sales.filter(is_day_in_ranges([span])),
        territory_groups,
        "territory_key",
        "left",
    )
    per_product = (
        split_years(to_single_day_masks(sales, *keys), "sold_year")
        .groupBy(*keys, "sold_year")
        .agg(*pivot_blocks(YEAR_BLOCKS))
    )
    filters = parts.select(
        "part_id", "except_part_id", "year", "territory_group", *PRODUCT_FILTER_COLUMNS
    )
    per_product, members = run_in_parallel(
        star.spark,
        lambda: materialize(per_product, "product-days"),
        lambda: cell_selections.expand_filter_products(
            filters.distinct(), star.products
        ),
    )

    with_country = lookup(
        per_product, star.stores.select("store_key", "country"), "store_key", "left"
    )
    grain = ("part_id", "except_part_id", "store_key", "country")
    masks = array(*(f"day_mask_{block}" for block in YEAR_BLOCKS))
    return (
        salted_join(with_country, members, "product_key", like=per_product)
        .filter(
            "year = sold_year AND (territory_group IS NULL OR territory_group = sold_in)"
        )
        .groupBy(*grain)
        .agg(*merge_pivoted_blocks(YEAR_BLOCKS))
        .select(*grain, masks.alias("sold"))
    )


def _exclude_counted_days(day_masks: DataFrame) -> DataFrame:
    """Clear the days that each part's ``except_part_id`` already counts for the same store."""
    base_parts = day_masks.filter("except_part_id IS NULL")
    counted = base_parts.selectExpr(
        "part_id AS except_part_id", "store_key", "sold AS counted"
    )
    uncounted = expr(
        "coalesce(zip_with(sold, counted, (own, other) -> own & ~other), sold)"
    )
    remainders = day_masks.filter("except_part_id IS NOT NULL")
    remainders = remainders.join(counted, ["except_part_id", "store_key"], "left")
    return base_parts.unionByName(
        remainders.withColumn("sold", uncounted).drop("counted")
    )


def _build_requested_days(misses: DataFrame) -> DataFrame:
    """Build the day table for the distinct date selections, split by ``year``."""
    days = (
        misses.select(*DAY_SELECTION_COLUMNS)
        .distinct()
        .selectExpr("*", "explode(sequence(0, datediff(last_day, first_day))) AS later")
        .withColumn("day", date_add("first_day", "later"))
        .filter("getbit(weekday_bits, dayofweek(day) - 1) = 1")
        .withColumn("date_key", date_key("day"))
    )
    return split_years(build_day_table(days, *DAY_SELECTION_COLUMNS), "year")
