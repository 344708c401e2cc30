"""Resolve the selections of logged report cells and match them exactly against the catalogs.

Filters are stored as data: each query log row has its own. Selected days are computed
arithmetically from a cell's filters. Products are resolved once per distinct filter by an
equi-join on the filter's finest-grained attribute, its *anchor*; the coarser attributes are
applied as a post-join filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, struct, when

from tallystar.functions.dates import date_key
from tallystar.functions.keys import content_hash, range_key
from tallystar.functions.signatures import (
    SIGNATURE_COLUMNS,
    merge_signatures,
    signature_aggregates,
)
from tallystar.operators.calendar import MAX_RANGE_DAYS, Calendar, DateRange
from tallystar.operators.joins import lookup, salted_join
from tallystar.operators.product_sets import EMPTY_SET_KEY
from tallystar.session import materialize

# Filterable product attributes, coarsest first, mapped to the SQL expression for their filter list.
FILTER_LISTS = {
    "finished_goods_flag": "IF(finished_goods_flag IS NULL, NULL, array(finished_goods_flag))",
    "product_line": "product_lines",
    "category_code": "category_codes",
    "color": "colors",
    "subcategory_code": "subcategory_codes",
    "model_name": "model_names",
    "product_code": "product_codes",
}

# A normalized product filter: the anchor's 1-based position among the attributes, the anchor's
# values, and the filter lists of the attributes before it.
PRODUCT_FILTER_COLUMNS = ("anchor_level", "anchor_values", "coarser_lists")
DAY_SELECTION_COLUMNS = ("first_day", "last_day", "weekday_bits")

_COARSER_LISTS_PREDICATE = " AND ".join(
    f"(get(coarser_lists, {index}) IS NULL "
    f"OR array_contains(get(coarser_lists, {index}), get(coarser_values, {index})))"
    for index in range(len(FILTER_LISTS) - 1)
)


def with_day_selection(cells: DataFrame, calendar: Calendar) -> DataFrame:
    """Add columns describing the days that each cell selects.

    Adds ``DAY_SELECTION_COLUMNS``, ``day_count``, ``min_date_key`` and ``max_date_key``. If the
    days are consecutive and number at most ``MAX_RANGE_DAYS``, ``span_key`` is their range key.
    """
    weekday_bits = " + ".join(
        f"IF(weekdays IS NULL OR array_contains(weekdays, {day + 1}), {1 << day}, 0)"
        for day in range(7)
    )
    # Rotate the weekday bitmask to align with the first and last seven days of the window.
    two_week_mask = "(weekday_bits | shiftleft(weekday_bits, 7))"
    first_week_mask = (
        f"(shiftright({two_week_mask}, dayofweek(window_start) - 1) & 127)"
    )
    last_week_mask = f"(shiftright({two_week_mask}, dayofweek(window_end)) & 127)"
    start_offset = f"bit_count(({first_week_mask} & -{first_week_mask}) - 1)"
    end_offset = f"7 - length(bin({last_week_mask}))"
    full_week_days = "window_days div 7 * bit_count(weekday_bits)"
    partial_week_days = (
        f"bit_count({first_week_mask} & (shiftleft(1, window_days % 7) - 1))"
    )

    # Use a generator so the optimizer does not inline these expressions into downstream filters.
    selected_days = f"""inline(array(struct(
        selected AS day_count,
        IF(selected > 0, date_add(window_start, {start_offset}), NULL) AS first_day,
        IF(selected > 0, date_sub(window_end, {end_offset}), NULL) AS last_day)))"""
    is_span = f"day_count = datediff(last_day, first_day) + 1 AND day_count <= {MAX_RANGE_DAYS}"
    return (
        cells.selectExpr(
            "*",
            f"greatest(from_date, DATE '{calendar.first}') AS window_start",
            f"least(to_date, DATE '{calendar.last}') AS window_end",
            f"{weekday_bits} AS weekday_bits",
        )
        .selectExpr(
            "*", "greatest(datediff(window_end, window_start) + 1, 0) AS window_days"
        )
        .selectExpr("*", f"{full_week_days} + {partial_week_days} AS selected")
        .selectExpr("*", selected_days)
        .withColumns(
            {
                "min_date_key": date_key("first_day"),
                "max_date_key": date_key("last_day"),
            }
        )
        .withColumn("span_key", when(expr(is_span), range_key()))
        .drop("window_start", "window_end", "window_days", "selected")
    )


def matched_range(ranges: Sequence[DateRange]) -> Column:
    """Return a cell's ``span_key`` if that range is in the catalog, otherwise null."""
    return when(col("span_key").isin([span.key for span in ranges]), col("span_key"))


def with_product_filter(cells: DataFrame) -> DataFrame:
    """Add ``PRODUCT_FILTER_COLUMNS`` and ``filter_id``, ignoring order, duplicates and nulls."""
    normalized_lists = ", ".join(
        f"sort_array(array_distinct(array_compact(CAST({list_expr} AS ARRAY<STRING>))))"
        for list_expr in FILTER_LISTS.values()
    )
    levels = ", ".join(
        f"IF({list_expr} IS NULL, 0, {level})"
        for level, list_expr in enumerate(FILTER_LISTS.values(), 1)
    )
    return (
        cells.selectExpr(
            "*",
            f"array({normalized_lists}) AS lists",
            f"greatest({levels}) AS anchor_level",
        )
        .selectExpr(
            "* EXCEPT (lists)",
            "coalesce(get(lists, anchor_level - 1), array('')) AS anchor_values",
            "slice(lists, 1, greatest(anchor_level - 1, 0)) AS coarser_lists",
        )
        .withColumn("filter_id", content_hash(*PRODUCT_FILTER_COLUMNS))
    )


def compute_filter_signatures(cells: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the product set signature of each ``filter_id`` that selects at least one product.

    Products with the same anchor and coarser values are pre-aggregated, so a broad filter joins
    to a bounded number of groups. Each distinct combination of anchor value and coarser lists is
    resolved once and reused by all filters that share it.
    """
    group_signatures = (
        _explode_products_by_anchor(products)
        .groupBy("anchor", "coarser_values")
        .agg(*signature_aggregates())
    )
    exploded_filters = _explode_filters_by_anchor(
        cells.select("filter_id", *PRODUCT_FILTER_COLUMNS).distinct()
    )
    exploded_filters = materialize(exploded_filters, "anchored-filters")
    term = struct("anchor", "coarser_lists").alias("term")
    term_signatures = (
        salted_join(
            exploded_filters.drop("filter_id").distinct(), group_signatures, "anchor"
        )
        .filter(_COARSER_LISTS_PREDICATE)
        .groupBy(term)
        .agg(*merge_signatures())
    )
    partial_signatures = salted_join(
        exploded_filters.select("filter_id", term), term_signatures, "term"
    )
    return partial_signatures.groupBy("filter_id").agg(*merge_signatures())


def expand_filter_products(filters: DataFrame, products: DataFrame) -> DataFrame:
    """Expand each row to one row per ``product_key`` matching its ``PRODUCT_FILTER_COLUMNS``."""
    passthrough_columns = [
        name for name in filters.columns if name not in PRODUCT_FILTER_COLUMNS
    ]
    matches = salted_join(
        _explode_products_by_anchor(products),
        _explode_filters_by_anchor(filters),
        "anchor",
    )
    return matches.filter(_COARSER_LISTS_PREDICATE).select(
        "product_key", *passthrough_columns
    )


def match_filters(
    cells: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute filter signatures and add the matching catalog ``signature_key``, or null if none."""
    catalog_signatures = catalog.select("signature_key", *SIGNATURE_COLUMNS)
    return compute_filter_signatures(cells, products).join(
        catalog_signatures, list(SIGNATURE_COLUMNS), "left"
    )


def with_product_set(cells: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the signature and ``signature_key`` of each row's filter, from :func:`match_filters`."""
    signature_key = when(col("key_count").isNull(), EMPTY_SET_KEY).otherwise(
        col("signature_key")
    )
    return lookup(cells, matches, "filter_id", "left").withColumn(
        "signature_key", signature_key
    )


def enrich_cells(
    cells: DataFrame, calendar: Calendar, ranges: Sequence[DateRange]
) -> DataFrame:
    """Add each cell's day selection, normalized product filter and matching date range key."""
    enriched_cells = with_product_filter(with_day_selection(cells, calendar))
    return enriched_cells.withColumn("date_range_key", matched_range(ranges))


def miss_reason() -> Column:
    """Return why an enriched cell with its product set misses the pre-aggregate; null for a hit."""
    return (
        when(col("date_range_key").isNull(), "dates")
        .when(col("signature_key").isNull(), "products")
        .when(col("territory_group").isNotNull(), "territory")
    )


def count_misses(
    enriched_cells: DataFrame, matches: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute ``cell_count``, ``hit_count``, ``miss_count`` and ``miss_ms`` per group of cells.

    Cells with the same filter, range and territory are aggregated before the join, so a frequent
    filter contributes one row per combination instead of one per cell.
    """
    cell_totals = enriched_cells.groupBy(
        *group_columns, "filter_id", "date_range_key", "territory_group"
    ).agg(count("*").alias("cells"), expr("coalesce(sum(duration_ms), 0) AS total_ms"))
    return (
        with_product_set(cell_totals, matches)
        .withColumn("is_hit", miss_reason().isNull())
        .groupBy(*group_columns)
        .agg(
            expr("sum(cells) AS cell_count"),
            expr("sum(IF(is_hit, cells, 0)) AS hit_count"),
            expr("sum(IF(is_hit, 0, cells)) AS miss_count"),
            expr("sum(IF(is_hit, 0, total_ms)) AS miss_ms"),
        )
    )


def _explode_products_by_anchor(products: DataFrame) -> DataFrame:
    """Return one row per product and matching anchor, with its coarser attribute values."""
    values = ", ".join(f"CAST({attribute} AS STRING)" for attribute in FILTER_LISTS)
    return (
        products.selectExpr("product_key", f"array('', {values}) AS attributes")
        .selectExpr("*", "posexplode(attributes) AS (level, value)")
        .filter("value IS NOT NULL")
        .selectExpr(
            "product_key",
            "concat(level, ':', value) AS anchor",
            "slice(attributes, 2, greatest(level - 1, 0)) AS coarser_values",
        )
    )


def _explode_filters_by_anchor(filters: DataFrame) -> DataFrame:
    """Return one row per filter and anchor value."""
    return (
        filters.withColumn("anchor", explode("anchor_values"))
        .withColumn("anchor", expr("concat(anchor_level, ':', anchor)"))
        .drop("anchor_level", "anchor_values")
    )
