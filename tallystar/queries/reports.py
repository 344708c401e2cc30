"""Standard report queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tallystar import retail
from tallystar.analysis import timing, trading
from tallystar.functions.dates import date_key
from tallystar.jobs.rebuild import rebuild
from tallystar.operators.calendar import PERIOD_FLAGS, Calendar
from tallystar.operators.joins import lookup
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.answer import answer
from tallystar.plans.report import Between, Report
from tallystar.plans.star import Star
from tallystar.queries.workspace import (
    get_or_create_build,
    direct,
    create_warehouse,
    run_routed_report,
)
from tallystar.retail import (
    CALENDAR,
    HIERARCHIES,
    SALES_MEASURES,
    YOY_MEASURES,
    measures,
)
from tallystar.sources.folder import Source

YTD = {"ytd_flag": True}

YTD_STORE_DAYS = Report(
    measures("store_day_count"), ["subcategory_code"], YTD, ordered=True
)
YOY_CHANGE = Report(measures("yoy_change"), ["subcategory_code"])

COMPARED_MEASURES = {
    "per_day_greys": {"color": ["Black", "Grey"]},
    "per_day_unfinished": {"finished_goods_flag": False},
    "per_day_home": {"country": "Brevonia"},
    "per_day_same_store": {"same_store_sales_flag": True},
    "per_day_territory": {"territory_group": "Amber Reach"},
}


def ytd_store_days_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count YTD store days per subcategory directly from the sales fact table."""
    return direct(spark, source_dir, YTD_STORE_DAYS)


def ytd_store_days_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count YTD store days per subcategory from distinct (store, day) pairs, without bitmasks."""
    star = retail.load_star(Source(spark, source_dir), ["subcategory_code"])
    return trading.count_pairs(star, "subcategory_code", CALENDAR.named_ranges()["YTD"])


def ytd_store_days_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return YTD store days per subcategory from the pre-aggregate, without scanning sales."""
    report = replace(YTD_STORE_DAYS, measures=measures("store_day_count", "is_hit"))
    return run_routed_report(spark, source_dir, report)


def yoy_change_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YoY change in amount per store day by subcategory from the sales fact table."""
    return direct(spark, source_dir, YOY_CHANGE)


def yoy_change_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YoY change by subcategory using pre-aggregated store days for both years."""
    return run_routed_report(spark, source_dir, YOY_CHANGE)


def adhoc_report(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("country", "category_name", "month_name"),
    measure_names: Sequence[str] = (*SALES_MEASURES, "is_hit"),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute standard measures by the given columns. Filters default to YTD finished goods."""
    filters = {**YTD, "finished_goods_flag": True} if filters is None else filters
    return run_routed_report(
        spark, source_dir, Report(measures(*measure_names), by, filters, ordered=True)
    )


def mixed_hit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count YTD store days per model for products with a safety stock level of at least 20.

    A model hits the pre-aggregate only if its filtered products match a catalogued set.
    """
    filters = {**YTD, "safety_stock_level": Between(low=20)}
    report = Report(
        measures("is_hit", "store_day_count"), ["model_name"], filters, keep_empty=True
    )
    return run_routed_report(spark, source_dir, report)


def store_yoy_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each store's YTD trading days and amount per day with the prior YTD."""
    report_measures = measures("store_days_ytd", "store_days_prior", *YOY_MEASURES)
    return run_routed_report(
        spark,
        source_dir,
        Report(report_measures, ["store_key", "store_number", "country"]),
    )


def same_store_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YoY growth by country and category for stores flagged for same-store sales."""
    by = ["country", "category_code"]
    filters = {"same_store_sales_flag": True}
    return run_routed_report(
        spark, source_dir, Report(measures(*YOY_MEASURES), by, filters)
    )


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare all six standard periods with the prior year, per category."""
    source = Source(spark, source_dir)
    star = retail.load_star(source, ["category_code"])
    return trading.compare_periods(star, "category_code", get_or_create_build(source))


def greys_finished_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YTD measures per model for black or grey finished goods (a catalogued filter)."""
    filters = {**YTD, "color": ["Black", "Grey"], "finished_goods_flag": True}
    return run_routed_report(
        spark, source_dir, Report(measures(*SALES_MEASURES), ["model_name"], filters)
    )


def territory_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YTD measures by territory and category, which requires the sales fact table."""
    by = ["territory_group", "territory_country", "territory_region", "category_code"]
    return direct(spark, source_dir, Report(measures(*SALES_MEASURES), by, YTD))


def store_days_without_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YTD measures for positive-quantity lines, alongside store days for all lines."""
    all_lines_report = Report(
        {"all_store_days": retail.MEASURES["store_days_ytd"]}, ["subcategory_code"]
    )
    no_returns_report = Report(
        measures(*SALES_MEASURES),
        ["subcategory_code"],
        {**YTD, "order_quantity": Between(low=1)},
    )
    return run_routed_report(spark, source_dir, all_lines_report).join(
        run_routed_report(spark, source_dir, no_returns_report),
        "subcategory_code",
        "left",
    )


def filter_override_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekend sales by category and YTD flag, alongside measures with period overrides."""
    report_measures = measures("amount_per_store_day", "per_day_ytd", "per_day_prior")
    weekend_filter = {"day_name": ["Saturday", "Sunday"]}
    return direct(
        spark,
        source_dir,
        Report(report_measures, ["category_code", "ytd_flag"], weekend_filter),
    )


def measure_filter_report(
    spark: SparkSession,
    source_dir: str,
    filter_overrides: Mapping[str, Mapping] = COMPARED_MEASURES,
) -> DataFrame:
    """Compute YTD amount per store day for finished goods by color and country.

    Each entry in ``filter_overrides`` adds a variant of the measure with those filters overridden.
    """
    base_measure = retail.MEASURES["amount_per_store_day"]
    variants = {
        name: base_measure.during(**filters)
        for name, filters in filter_overrides.items()
    }
    report_measures = {"amount_per_store_day": base_measure, **variants}
    filters = {"finished_goods_flag": True}
    return run_routed_report(
        spark, source_dir, Report(report_measures, ["color", "country"], YTD | filters)
    )


def hit_map(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("color", "finished_goods_flag", "country", "month_number"),
) -> DataFrame:
    """Return the hit flag and store days per cell for the reporting year, including empty cells."""
    report_measures = measures("is_hit", "store_day_count")
    year_filter = {"calendar_year": CALENDAR.as_of.year}
    return run_routed_report(
        spark, source_dir, Report(report_measures, by, year_filter, keep_empty=True)
    )


def weekday_month_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by month and weekday over all years, in calendar order (at most 84 rows)."""
    by = ["month_name", "day_name", "month_number", "day_number_of_week"]
    sort_position = row_number().over(
        Window.orderBy("month_number", "day_number_of_week")
    )
    return (
        direct(spark, source_dir, Report(measures(*SALES_MEASURES), by))
        .select(
            "month_name",
            "day_name",
            sort_position.alias("sort_position"),
            *SALES_MEASURES,
        )
        .orderBy("sort_position")
    )


def trading_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return date attributes, period flags and measures per day, including days without sales."""
    by = [
        "date_key",
        "full_date",
        "day_number_of_week",
        "day_name",
        "month_number",
        "month_name",
    ]
    by += ["calendar_year", *PERIOD_FLAGS]
    return direct(
        spark, source_dir, Report(measures(*SALES_MEASURES), by, keep_empty=True)
    )


def formatted_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reporting year's daily sales by finished goods flag, formatted for display."""
    star = retail.load_star(Source(spark, source_dir), [])
    return trading.build_daily_report(star, "finished_goods_flag", CALENDAR.as_of.year)


def drill_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up YTD measures by category and subcategory, with a grand total."""
    report = Report(
        measures(*SALES_MEASURES), HIERARCHIES["categories"], YTD, subtotals_from=0
    )
    return run_routed_report(spark, source_dir, report)


def drill_color_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up YoY measures by color and model, keeping groups with sales in either YTD period."""
    output_measure_names = (
        "store_days_ytd",
        "per_day_ytd",
        "per_day_prior",
        "yoy_change",
    )
    report_measures = measures(*output_measure_names, "store_days_prior")
    report = Report(report_measures, HIERARCHIES["color_models"], subtotals_from=0)
    return run_routed_report(spark, source_dir, report).drop("store_days_prior")


def drill_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up measures by year and month, using pre-aggregated monthly counts where available."""
    report_measures = measures(*SALES_MEASURES, "is_hit")
    report = Report(
        report_measures, HIERARCHIES["calendar"], subtotals_from=0, keep_empty=True
    )
    return run_routed_report(spark, source_dir, report)


def drill_store_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up YTD measures by country, zone and district, with a grand total."""
    report = Report(
        measures(*SALES_MEASURES), HIERARCHIES["store_areas"], YTD, subtotals_from=0
    )
    return run_routed_report(spark, source_dir, report)


def subcategory_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each subcategory's share of district store days over the last three full months."""
    source = Source(spark, source_dir)
    star = retail.load_star(source, ["district", "subcategory_code"])
    filters = {"completed_three_months_flag": True}
    return trading.compute_reach(
        star, "district", "subcategory_code", filters, get_or_create_build(source)
    )


def subcategory_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count YTD store days shared by each subcategory pair, which summing would double-count."""
    star = retail.load_star(Source(spark, source_dir), ["subcategory_code"])
    return trading.compute_pairwise_overlap(
        star, "subcategory_code", CALENDAR.named_ranges()["YTD"]
    )


def ytd_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute YTD measures per category as of each day in the reporting year."""
    star = retail.load_star(Source(spark, source_dir), ["category_code"])
    return trading.compute_ytd_history(star, "category_code", CALENDAR.as_of.year)


def store_day_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales to one row per store and day."""
    return trading.compute_store_day_totals(
        retail.load_star(Source(spark, source_dir), [])
    )


def time_direct_against_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark the YTD and YoY reports by execution method, along with the pre-aggregate build."""
    star = retail.load_product_star(Source(spark, source_dir))
    reports = {"ytd_store_days": YTD_STORE_DAYS, "yoy_change": YOY_CHANGE}
    count_pairs = partial(
        trading.count_pairs, star, "subcategory_code", CALENDAR.named_ranges()["YTD"]
    )
    extra_methods = {"ytd_store_days": {"pairs": count_pairs}}
    return timing.benchmark_reports(
        star, create_warehouse(spark), retail.PRODUCT_SETS, reports, extra_methods
    )


def customer_days_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer days per brand by mapping order customers to stores and parts to products."""
    source = Source(spark, source_dir)
    orders = (
        source.table("orders")
        .filter("o_custkey IS NOT NULL")
        .select("o_orderkey", "o_custkey", date_key("o_orderdate").alias("date_key"))
        .toDF("order_key", "store_key", "date_key")
    )
    line_items = source.table("lineitem").selectExpr(
        "l_orderkey order_key", "l_partkey product_key"
    )
    star = Star(
        lookup(line_items, orders, "order_key"),
        Calendar(
            first=date(1999, 1, 1), last=date(2000, 12, 31), as_of=date(2000, 12, 17)
        ),
        source.table("part").withColumnRenamed("p_partkey", "product_key"),
    )
    build = rebuild(
        create_warehouse(spark), star, SetDefinition({"All": "''", "Brand": "p_brand"})
    )
    report_measures = measures("store_days_ytd", "store_days_prior")
    return answer(
        star, Report(report_measures, ["p_brand"], subtotals_from=0), build
    ).selectExpr(
        "depth = 0 AS is_total",
        "p_brand",
        "store_days_ytd AS customer_days_ytd",
        "store_days_prior AS customer_days_prior",
    )
