"""Catalog matching, evaluation and workload analysis for logged report cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar import retail
from tallystar.analysis import budget, demand, durations, false_hits
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.operators import cell_selections
from tallystar.operators.product_sets import build_product_sets
from tallystar.plans.cell_log import answer_cells
from tallystar.queries.workspace import get_or_create_build
from tallystar.retail import CALENDAR, PRODUCT_SETS
from tallystar.sources.folder import Source

CANDIDATE_SETS = PRODUCT_SETS.extended(
    {
        "ProductLine": "product_line",
        "SizeRange": "size_range",
        "ProductCode": "product_code",
    }
)

# Default storage and build budgets, as ratios of the sales row count.
STORED_ROWS_PER_SALE = 0.25
BUILD_ROWS_PER_SALE = 1.0


def match_cell_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each logged cell's date selection and the exactly matching catalog range, if any."""
    cells = cell_selections.with_day_selection(
        Source(spark, source_dir).table("report_cells"), CALENDAR
    )
    range_key = cell_selections.matched_range(CALENDAR.ranges()).alias("date_range_key")
    return cells.select(
        "cell_id", "day_count", "min_date_key", "max_date_key", range_key
    )


def match_cell_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each logged cell's product set signature and whether that exact set is catalogued."""
    return _load_matched_cells(spark, source_dir).selectExpr(
        "cell_id", *SIGNATURE_STAT_COLUMNS, "signature_key IS NOT NULL AS is_catalogued"
    )


def has_preaggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each logged cell's pre-aggregate hit flag and miss reason without scanning sales."""
    reason = cell_selections.miss_reason()
    return _load_matched_cells(spark, source_dir).select(
        "cell_id", reason.isNull().alias("is_hit"), reason.alias("miss_reason")
    )


def answer_report_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact store days per logged cell from the pre-aggregate, falling back to sales."""
    source = Source(spark, source_dir)
    cells = source.table("report_cells")
    return answer_cells(retail.load_star(source), cells, get_or_create_build(source))


def false_hit_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cells falsely matched by the five signature statistics, with their store-day error."""
    source = Source(spark, source_dir)
    cells = source.table("report_cells")
    return false_hits.find_false_hits(retail.load_star(source), cells, PRODUCT_SETS)


def miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and total latency of pre-aggregate misses per report."""
    enriched_cells, matches = _load_described_cells(spark, source_dir)
    return cell_selections.count_misses(enriched_cells, matches, "report_name")


def catalog_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the request count and last request date for each catalogued product set."""
    return demand.compute_set_usage(*_load_log_and_catalog(spark, source_dir))


def recommend_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return repeatedly requested product sets that are missing from the catalog."""
    return demand.find_missing_sets(*_load_log_and_catalog(spark, source_dir))


def recommend_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return requested contiguous date ranges that are missing from the catalog."""
    return demand.find_missing_ranges(
        Source(spark, source_dir).table("report_cells"), CALENDAR
    )


def choose_aggregates_greedy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greedily select the 20 product sets and date ranges that turn the most misses into hits."""
    return demand.recommend_aggregates(
        *_load_log_and_catalog(spark, source_dir), CALENDAR
    )


def fit_catalog_to_budget(
    spark: SparkSession, source_dir: str, limits: budget.Budget | None = None
) -> DataFrame:
    """Select group types and ranges that reduce latency most within storage and build budgets."""
    source = Source(spark, source_dir)
    star = retail.load_product_star(source)
    cells = source.table("report_cells")
    if limits is None:
        sales_count = star.sales.count()
        limits = budget.Budget(
            int(sales_count * STORED_ROWS_PER_SALE),
            int(sales_count * BUILD_ROWS_PER_SALE),
        )
    return budget.select_aggregates_within_budget(
        star, cells, PRODUCT_SETS, CANDIDATE_SETS, limits
    )


def predict_cell_duration(
    spark: SparkSession, source_dir: str, split_at: datetime = datetime(2018, 12, 28)
) -> DataFrame:
    """Predict durations of cells requested at or after ``split_at``, training on earlier cells."""
    cells = Source(spark, source_dir).table("report_cells")
    return durations.predict_durations(cells, CALENDAR, split_at)


def _load_log_and_catalog(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, ...]:
    source = Source(spark, source_dir)
    products = retail.load_products(source)
    return (
        source.table("report_cells"),
        products,
        build_product_sets(products, PRODUCT_SETS),
    )


def _load_described_cells(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    cells, products, catalog = _load_log_and_catalog(spark, source_dir)
    enriched_cells = cell_selections.enrich_cells(cells, CALENDAR, CALENDAR.ranges())
    return enriched_cells, cell_selections.match_filters(
        enriched_cells, products, catalog
    )


def _load_matched_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return cell_selections.with_product_set(*_load_described_cells(spark, source_dir))
