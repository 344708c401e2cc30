"""Approximate aggregations, forecasting and clustering on sales data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallystar import retail
from tallystar.analysis import estimates, forecast, peer_groups
from tallystar.operators.calendar import DateRange
from tallystar.operators.product_sets import SetDefinition
from tallystar.queries.workspace import create_warehouse
from tallystar.retail import CALENDAR
from tallystar.sources.folder import Source

CANDIDATE_COLUMNS = (
    "color",
    "model_name",
    "product_line",
    "size_range",
    "product_code",
)


def approx_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate store days by year, subcategory and territory group (never pre-aggregated)."""
    by = ["calendar_year", "subcategory_code", "territory_group"]
    return estimates.estimate_store_days(
        retail.load_star(Source(spark, source_dir), by), by
    )


def approx_any_set_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish monthly product sketches and roll them up by quarter, product line and size range."""
    star = retail.load_star(Source(spark, source_dir), [])
    sketches = estimates.build_monthly_sketches(star)
    published = create_warehouse(spark).publish_table("monthly_sketches", sketches)
    return estimates.roll_up_quarters(
        published, star.products, ["product_line", "size_range"]
    )


def approx_rolling_active_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct selling stores per category and day over a rolling 28-day window."""
    star = retail.load_star(Source(spark, source_dir), ["category_code"])
    return estimates.estimate_rolling_active_stores(star, "category_code", weeks=4)


def estimate_preaggregate_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the pre-aggregate row count for each candidate grouping column and date range."""
    star = retail.load_star(Source(spark, source_dir), [])
    candidates = SetDefinition({column: column for column in CANDIDATE_COLUMNS})
    sizes = estimates.estimate_candidate_sizes(star, candidates)
    return sizes.withColumnRenamed("group_type", "grouping_name")


def forecast_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast daily store days per category for the reporting month, using earlier months."""
    month_start = CALENDAR.as_of.replace(day=1)
    month_end = (month_start + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    star = retail.load_star(Source(spark, source_dir), ["category_code"])
    return forecast.forecast_store_days(
        star, "category_code", DateRange(month_start, month_end)
    )


def cluster_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stores into five peer groups by year-to-date sales frequency per category."""
    star = retail.load_star(Source(spark, source_dir), ["category_code"])
    profiles = peer_groups.build_store_profiles(
        star, "category_code", {"ytd_flag": True}
    )
    return peer_groups.peer_groups(profiles, clusters=5)
