"""Every ready-made query with an exact result, against plain SQL on three source folders."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallystar import Build
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.queries import (
    builds,
    builds_sql,
    catalogs,
    catalogs_sql,
    query_log,
    query_log_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

REFERENCE_SQL_BY_QUERY = {
    reports.ytd_store_days_direct: reports_sql.YTD_STORE_DAYS,
    reports.ytd_store_days_pairs: reports_sql.YTD_STORE_DAYS,
    reports.ytd_store_days_routed: reports_sql.YTD_STORE_DAYS_WITH_HITS,
    reports.yoy_change_direct: reports_sql.YOY_CHANGE,
    reports.yoy_change_routed: reports_sql.YOY_CHANGE,
    reports.adhoc_report: reports_sql.FINISHED_GOODS_BY_MONTH,
    reports.mixed_hit_report: reports_sql.STOCKED_MODEL_STORE_DAYS,
    reports.store_yoy_scorecard: reports_sql.STORE_SCORECARD,
    reports.same_store_yoy: reports_sql.SAME_STORE_GROWTH,
    reports.period_comparison: reports_sql.PERIOD_COMPARISON,
    reports.greys_finished_report: reports_sql.GREY_FINISHED_MODELS,
    reports.territory_report: reports_sql.TERRITORY_MEASURES,
    reports.store_days_without_returns: reports_sql.MEASURES_WITHOUT_RETURNS,
    reports.filter_override_report: reports_sql.WEEKEND_MEASURES,
    reports.measure_filter_report: reports_sql.MEASURES_WITH_OWN_FILTERS,
    reports.hit_map: reports_sql.HITS_BY_COLOR_COUNTRY_AND_MONTH,
    reports.weekday_month_report: reports_sql.MONTH_AND_WEEKDAY_MEASURES,
    reports.trading_calendar: reports_sql.TRADING_CALENDAR,
    reports.formatted_report: reports_sql.DAILY_SHEET,
    reports.drill_categories: reports_sql.CATEGORY_HIERARCHY,
    reports.drill_color_models: reports_sql.COLOR_MODEL_HIERARCHY,
    reports.drill_calendar: reports_sql.CALENDAR_HIERARCHY,
    reports.drill_store_areas: reports_sql.STORE_AREA_HIERARCHY,
    reports.subcategory_reach: reports_sql.SUBCATEGORY_REACH,
    reports.subcategory_overlap: reports_sql.SUBCATEGORY_OVERLAP,
    reports.ytd_history: reports_sql.YTD_HISTORY,
    reports.store_day_pairs: reports_sql.STORE_DAY_TOTALS,
    reports.customer_days_by_brand: reports_sql.CUSTOMER_DAYS_BY_BRAND,
    catalogs.product_dimension: catalogs_sql.PRODUCT_DIMENSION,
    catalogs.product_group_members: catalogs_sql.GROUP_MEMBERS,
    catalogs.product_group_signatures: catalogs_sql.GROUP_SIGNATURES,
    catalogs.build_catalogs: catalogs_sql.CONTROL_TOTALS,
    catalogs.catalog_compression: catalogs_sql.COMPRESSION,
    catalogs.signature_provenance: catalogs_sql.PROVENANCE,
    catalogs.signature_collisions: catalogs_sql.COLLISIONS,
    catalogs.catalog_changes: catalogs_sql.CHANGED_SETS,
    builds.preaggregate_range: builds_sql.MONTH_TO_DATE_PREAGGREGATE,
    builds.preaggregate_all_ranges: builds_sql.PREAGGREGATE,
    builds.process_model: builds_sql.LOAD_REPORT,
    builds.build_and_report: builds_sql.CATEGORY_REPORT,
    builds.daily_rebuild: builds_sql.NEXT_DAY_STORE_TOTALS,
    builds.resume_rebuild: builds_sql.RANGE_TOTALS,
    builds.refresh_ranges: builds_sql.PARTLY_REFRESHED_STORE_TOTALS,
    builds.merge_late_sales: builds_sql.CHANGES_FROM_LATE_SALES,
    builds.report_after_new_loads: builds_sql.GROWTH_AS_BUILT_AND_LATEST,
    builds.retract_sales: builds_sql.CHANGES_FROM_RETRACTION,
    builds.nightly_update: builds_sql.MODELS_AFTER_NIGHTLY_UPDATE,
    builds.stale_ranges: builds_sql.STALE_RANGES,
    builds.roll_into_new_year: builds_sql.RANGES_OVER_NEW_YEAR,
    builds.refresh_changed_sets: builds_sql.STORE_TOTALS_OF_UPDATED_PRODUCTS,
    builds.extend_catalog: builds_sql.EXTRA_GROUPING_SETS,
    builds.extend_ranges: builds_sql.RANGES_WITH_MOST_REQUESTED,
    builds.audit_preaggregate: builds_sql.STORE_DAYS_PER_SET_AND_RANGE,
    tables.load_sales: tables_sql.CLASSIFIED_SALES,
    tables.append_sales_loads: tables_sql.TOTALS_PER_LOAD_MONTH,
    tables.distribute_sales_by_store: tables_sql.TOTALS_PER_STORE,
    tables.sales_star_view: tables_sql.SALES_WITH_ATTRIBUTES,
    tables.key_violations: tables_sql.DUPLICATE_IDENTIFIERS,
    tables.orphan_keys: tables_sql.ORPHAN_KEYS,
    tables.upsert_products: tables_sql.PRODUCTS_AFTER_UPDATES,
    query_log.match_cell_ranges: query_log_sql.CELL_RANGES,
    query_log.match_cell_sets: query_log_sql.CELL_SETS,
    query_log.has_preaggregate: query_log_sql.CELL_HITS,
    query_log.answer_report_cells: query_log_sql.CELL_STORE_DAYS,
    query_log.false_hit_cells: query_log_sql.FALSE_HITS,
    query_log.miss_report: query_log_sql.MISSES_PER_REPORT,
    query_log.catalog_usage: query_log_sql.SET_USAGE,
    query_log.recommend_product_sets: query_log_sql.REQUESTED_SETS,
    query_log.recommend_date_ranges: query_log_sql.REQUESTED_RANGES,
    streams.stream_ingest_sales: streams_sql.OUTCOMES_PER_LOAD_DATE,
    streams.stream_daily_store_days: streams_sql.DAILY_STORE_DAYS,
    streams.stream_preaggregate: builds_sql.STORE_TOTALS,
    streams.stream_yoy_change: streams_sql.GROWTH_BY_COUNTRY,
    streams.stream_product_signatures: streams_sql.UPDATED_GROUP_SIGNATURES,
    streams.stream_miss_monitor: query_log_sql.MISSES_PER_HOUR,
}

PREAGGREGATED_QUERIES = [
    reports.ytd_store_days_routed,
    reports.yoy_change_routed,
    reports.adhoc_report,
    reports.mixed_hit_report,
    reports.store_yoy_scorecard,
    reports.same_store_yoy,
    reports.period_comparison,
    reports.greys_finished_report,
    reports.store_days_without_returns,
    reports.measure_filter_report,
    reports.hit_map,
    reports.drill_categories,
    reports.drill_color_models,
    reports.drill_calendar,
    reports.drill_store_areas,
    reports.subcategory_reach,
    reports.customer_days_by_brand,
    builds.build_and_report,
    builds.report_after_new_loads,
]


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_equals_its_sql(spark, any_dir, query):
    rows = query(spark, any_dir)
    plan = get_physical_plan(rows)
    assert_same_rows(rows, run_sql(any_dir, REFERENCE_SQL_BY_QUERY[query]))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


def test_catalog_lists_each_set_under_its_own_positive_key(spark, any_dir):
    catalog = catalogs.signature_catalog(spark, any_dir).toArrow()
    keys = catalog["signature_key"].to_pylist()
    assert len(set(keys)) == len(keys) and min(keys) > 0
    expected = run_sql(any_dir, catalogs_sql.CATALOG_WITHOUT_KEYS)
    assert_same_rows(catalog.drop_columns("signature_key"), expected)


def test_bridge_lists_as_many_members_per_key_as_were_signed(spark, any_dir):
    bridge = catalogs.signature_bridge(spark, any_dir).toArrow()
    sizes = Counter(
        (row["signature_key"], row["key_count"]) for row in bridge.to_pylist()
    )
    assert all(size == key_count for (_, key_count), size in sizes.items())
    expected = run_sql(any_dir, catalogs_sql.BRIDGE_WITHOUT_KEYS)
    assert_same_rows(bridge.drop_columns("signature_key"), expected)


def test_odd_tables_hold_sets_that_share_all_five_values(spark, odd_dir):
    found = {
        tuple(row) for row in catalogs.signature_collisions(spark, odd_dir).collect()
    }
    assert (5, 1, 9, 25, 160, 2, 8) in found


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reports.ytd_store_days_direct, ["subcategory_code"]),
        (reports.ytd_store_days_pairs, ["subcategory_code"]),
        (reports.ytd_store_days_routed, ["subcategory_code"]),
        (reports.weekday_month_report, ["sort_position"]),
        (catalogs.signature_provenance, SIGNATURE_STAT_COLUMNS),
    ],
)
def test_ordered_query_ascends(spark, odd_dir, query, order):
    keys = [
        tuple(row[name] for name in order) for row in query(spark, odd_dir).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("limit", [0, 100, 10_000])
def test_preview_shows_rows_of_the_table(spark, odd_dir, limit):
    table = run_sql(odd_dir, tables_sql.TYPED_SALES)
    shown = tables.preview_sales(spark, odd_dir, limit).toArrow()
    assert shown.schema.types == table.schema.types
    assert shown.num_rows == min(limit, table.num_rows)
    held, seen = (
        Counter(tuple(row.values()) for row in t.to_pylist()) for t in (table, shown)
    )
    assert seen <= held


def test_unknown_range_name_gives_no_rows(spark, odd_dir):
    assert builds.preaggregate_range(spark, odd_dir, "Fortnight").isEmpty()


def test_timing_confirms_that_all_methods_agree(spark, odd_dir):
    timings = reports.time_direct_against_routed(spark, odd_dir).collect()
    assert [row.report_name for row in timings] == ["ytd_store_days"] * 3 + [
        "yoy_change"
    ] * 2
    assert [row.method for row in timings] == [
        "direct",
        "routed",
        "pairs",
        "direct",
        "routed",
    ]
    for row in timings:
        assert row.matches_direct and row.row_count > 0
        assert min(row.seconds, row.speedup, row.build_seconds) > 0


@pytest.mark.parametrize(
    "query", PREAGGREGATED_QUERIES, ids=lambda query: query.__name__
)
def test_query_depends_on_the_stored_counts(spark, odd_dir, build, monkeypatch, query):
    def raised(read):
        one_more = col("store_day_count") + 1
        return lambda *arguments: read(*arguments).withColumn(
            "store_day_count", one_more
        )

    for name in ("count_parts", "total_parts"):
        monkeypatch.setattr(Build, name, raised(getattr(Build, name)))
    rows = query(spark, odd_dir).toArrow()
    expected = run_sql(odd_dir, REFERENCE_SQL_BY_QUERY[query])
    assert rows.num_rows == expected.num_rows
    with pytest.raises(AssertionError):
        assert_same_rows(rows, expected)
