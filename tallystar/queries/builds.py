"""Queries that build and maintain the pre-aggregate. Each run starts from an empty warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from tallystar import retail
from tallystar.analysis.demand import find_missing_ranges
from tallystar.analysis.trading import aggregate_by_range
from tallystar.functions.dates import is_loaded_before, is_in_loads
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.jobs import audit, catalogs, maintenance, model
from tallystar.jobs.rebuild import Rebuild, rebuild
from tallystar.operators.calendar import DateRange, is_within_range_bounds
from tallystar.operators.joins import union_by_name
from tallystar.operators.layout import materialize_in_small_tasks
from tallystar.operators.product_updates import apply_updates
from tallystar.plans.answer import answer
from tallystar.plans.build import Build
from tallystar.plans.measures import Total
from tallystar.plans.report import Report
from tallystar.plans.star import Star
from tallystar.queries.workspace import create_warehouse
from tallystar.retail import CALENDAR, PRODUCT_SETS
from tallystar.sources.folder import Source
from tallystar.sources.frames import Frames
from tallystar.sources.warehouse import Warehouse

# The nightly build runs at the end of the reporting day. Sales loaded from then on are late-arriving.
BUILT_AT = datetime.combine(CALENDAR.as_of + timedelta(days=1), datetime.min.time())

EXTRA_GROUPINGS = {"ProductLine": "product_line", "SizeRange": "size_range"}

_SIGNATURE_COUNT_COLUMNS = (
    "store_key",
    "date_range_key",
    *SIGNATURE_STAT_COLUMNS,
    "store_day_count",
)


def preaggregate_range(
    spark: SparkSession, source_dir: str, range_name: str = "MTD"
) -> DataFrame:
    """Publish the catalogs, then count days with sales per store and product set for one range."""
    star = _load_star(spark, source_dir)
    build = catalogs.build_catalogs(
        create_warehouse(spark), star.products, PRODUCT_SETS, CALENDAR
    )
    counts = catalogs.count_range(build, star.sales, range_name)
    return build.with_signatures(counts).select(*_SIGNATURE_COUNT_COLUMNS)


def preaggregate_all_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full pre-aggregate and return it with each product set identified by signature."""
    build = model.rebuild_from_source(
        Source(spark, source_dir), create_warehouse(spark)
    )
    return build.with_signatures(build.counts()).select(*_SIGNATURE_COUNT_COLUMNS)


def process_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all eight model tables and return their row counts."""
    build = model.process_model(Source(spark, source_dir), create_warehouse(spark))
    return model.build_load_report(build.version)


def build_and_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build from the raw tables and store a report of all measures by category and subcategory."""
    return model.build_and_report(Source(spark, source_dir), create_warehouse(spark))


def daily_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build for the reporting day and then the next day, and summarize the latest build."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    for as_of in (CALENDAR.as_of, CALENDAR.as_of + timedelta(days=1)):
        model.rebuild_from_source(source, warehouse, CALENDAR.on(as_of))
    return Build.latest(warehouse).store_totals()


def resume_rebuild(
    spark: SparkSession, source_dir: str, stop_after: int = 5
) -> DataFrame:
    """Stop a build after ``stop_after`` ranges, resume it in a second run, and summarize it."""
    star = _load_star(spark, source_dir)
    warehouse = create_warehouse(spark)
    Rebuild.start(warehouse, star, PRODUCT_SETS).step(stop_after)
    return rebuild(warehouse, star, PRODUCT_SETS).range_totals()


def refresh_ranges(
    spark: SparkSession, source_dir: str, range_names: Sequence[str] = ("YTD", "MTD")
) -> DataFrame:
    """Run the nightly build, then refresh only the named ranges with late-arriving sales."""
    star = _load_star(spark, source_dir)
    return maintenance.refresh_ranges(
        _run_nightly_build(star), star.sales, range_names
    ).store_totals()


def merge_late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nightly build, merge late-arriving sales, and summarize the inserts and updates."""
    star = _load_star(spark, source_dir)
    return (
        maintenance.merge_new_loads(_run_nightly_build(star), star.sales)
        .groupBy("store_key", "date_range_key")
        .agg(
            expr("count_if(previous_count = 0) AS inserted_rows"),
            expr("count_if(previous_count > 0) AS updated_rows"),
            expr("sum(added_days) AS added_days"),
        )
    )


def report_after_new_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return year-over-year measures both as of the nightly build and with late-arriving sales."""
    star = _load_star(spark, source_dir)
    build = Build.latest(_run_nightly_build(star))
    measure_names = (
        "store_days_ytd",
        "store_days_prior",
        "per_day_ytd",
        "per_day_prior",
        "yoy_change",
    )
    report = Report(retail.measures(*measure_names), ["subcategory_code"])
    snapshots = {
        "build": replace(star, sales=build.covered(star.sales)),
        "latest": star,
    }
    results = (
        answer(snapshot, report, build).select(lit(basis).alias("basis"), "*")
        for basis, snapshot in snapshots.items()
    )
    return union_by_name(*results)


def retract_sales(
    spark: SparkSession,
    source_dir: str,
    loads: Sequence[datetime | date] = (date(2018, 12, 1),),
) -> DataFrame:
    """Build, retract ``loads``, and summarize the changes for each affected store and range."""
    star = _load_star(spark, source_dir)
    warehouse = create_warehouse(spark)
    rebuild(warehouse, star, PRODUCT_SETS)
    count_deltas = maintenance.retract_loads(warehouse, star.sales, loads)

    retracted_star = replace(star, sales=star.sales.filter(is_in_loads(loads)))
    range_keys = array(
        *(when(is_within_range_bounds([span]), span.key) for span in CALENDAR.ranges())
    )
    retracted_sales = retracted_star.sales_with("store_key", "date_key").withColumn(
        "date_range_key", explode(array_compact(range_keys))
    )
    changes = (
        union_by_name(retracted_sales, count_deltas, Build.latest(warehouse).counts())
        .groupBy("store_key", "date_range_key")
        .agg(
            expr("count_if(previous_count + added_days = 0) AS deleted_rows"),
            expr("count_if(previous_count + added_days > 0) AS lowered_rows"),
            expr("coalesce(-sum(added_days), 0) AS removed_days"),
            expr("coalesce(sum(store_day_count), 0) AS store_day_sum"),
            expr("count(date_key) AS retracted_sales"),
        )
        .filter("retracted_sales > 0")
        .drop("retracted_sales")
    )
    return materialize_in_small_tasks(changes, "store-changes")


def nightly_update(
    spark: SparkSession, source_dir: str, as_of: date = CALENDAR.last
) -> DataFrame:
    """Process the model, apply all later changes, and report by date range and product model."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    tables = {name: source.table(name) for name in model.SOURCE_TABLES}
    tables["fact_sales"] = tables["fact_sales"].filter(is_loaded_before(BUILT_AT))
    initial_build = model.process_model(Frames(spark, tables), warehouse)
    build = model.update_model(source, warehouse, as_of)
    star = model.open_model(build.version)

    def with_row_counter(sales: DataFrame) -> Star:
        return replace(star, sales=sales.selectExpr("*", "1 AS sale"))

    measures = {
        "sale_rows": Total("sale"),
        **retail.measures("sales_amount", "store_day_count"),
    }
    previously_rejected = with_row_counter(initial_build.version.read("rejected_sales"))
    partial_totals = union_by_name(
        aggregate_by_range(with_row_counter(star.sales), measures, "model_name", build),
        aggregate_by_range(
            previously_rejected, {"readmitted": Total("sale")}, "model_name"
        ),
    )
    return partial_totals.groupBy("date_range_key", "model_name").agg(
        expr("sum(sale_rows) AS sale_rows"),
        expr("coalesce(sum(readmitted), 0) AS readmitted_rows"),
        expr("sum(sales_amount) AS sales_amount"),
        expr("sum(store_day_count) AS store_day_count"),
    )


def stale_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which ranges are stale because of sales loaded since the nightly build."""
    star = retail.load_star(Source(spark, source_dir), [])
    return audit.compute_staleness(star, CALENDAR.ranges(), BUILT_AT)


def roll_into_new_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build as of the previous year end, roll forward one day, and report each range's status."""
    star = _load_star(spark, source_dir)
    warehouse = create_warehouse(spark)
    new_year = date(CALENDAR.as_of.year, 1, 1)
    year_end_calendar = CALENDAR.on(new_year - timedelta(days=1))
    old_build = rebuild(
        warehouse, replace(star, calendar=year_end_calendar), PRODUCT_SETS
    )
    new_build = maintenance.roll_forward(warehouse, star.sales, CALENDAR.on(new_year))
    old_ranges = old_build.range_catalog.selectExpr("date_range_key", "true AS existed")
    status_expr = "IF(stored_rows IS NULL, 'dropped', IF(existed, 'kept', 'built'))"
    return old_ranges.join(
        new_build.range_totals(), "date_range_key", "full"
    ).selectExpr(
        "date_range_key",
        f"{status_expr} AS range_status",
        "coalesce(stored_rows, 0) AS stored_rows",
    )


def refresh_changed_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, apply the product updates by counting only the new sets, and summarize the result."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    model.rebuild_from_source(source, warehouse)
    updated_products = apply_updates(
        source.table("products"), source.table("product_updates")
    )
    return maintenance.update_sets(
        warehouse, retail.load_products(source, updated_products)
    ).store_totals()


def extend_catalog(
    spark: SparkSession, source_dir: str, groupings: Mapping[str, str] = EXTRA_GROUPINGS
) -> DataFrame:
    """Build, add ``groupings`` to the live catalog, and list the new sets with their store days."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    old_build = model.rebuild_from_source(source, warehouse)
    definition = old_build.definition.extended(groupings)
    new_build = maintenance.update_sets(
        warehouse, retail.load_products(source), definition
    )

    named_ranges = CALENDAR.named_ranges()
    periods = {
        "store_days_ytd": named_ranges["YTD"],
        "store_days_prior": named_ranges["PriorYTD"],
    }
    agg_exprs = [
        expr(
            f"sum(IF(date_range_key = {date_range.key}, store_day_count, NULL)) AS {name}"
        )
        for name, date_range in periods.items()
    ]
    counts = (
        new_build.count_parts(periods.values()).groupBy("signature_key").agg(*agg_exprs)
    )
    new_sets = new_build.catalog.join(old_build.catalog, "signature_key", "left_anti")
    return new_sets.join(counts, "signature_key", "left").select(
        *SIGNATURE_STAT_COLUMNS, *periods
    )


def extend_ranges(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Build, add the query log's most requested missing ranges, and return every range's size."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    model.rebuild_from_source(source, warehouse)
    missing_ranges = find_missing_ranges(source.table("report_cells"), CALENDAR)
    keys = [
        row.date_range_key
        for row in missing_ranges.sort("demand_rank", "date_range_key").take(count)
    ]
    extra_ranges = {f"Requested-{key}": DateRange.from_key(key) for key in keys}
    calendar = replace(CALENDAR, extra_ranges=extra_ranges)
    build = maintenance.roll_forward(warehouse, source.table("fact_sales"), calendar)
    return build.range_catalog.drop("all_names").join(
        build.range_totals(), "date_range_key"
    )


def audit_preaggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, then reconcile every stored total against the fact table. Raises on a mismatch."""
    source = Source(spark, source_dir)
    build = model.rebuild_from_source(source, create_warehouse(spark))
    return audit.audit(build, source.table("fact_sales"))


def _load_star(spark: SparkSession, source_dir: str) -> Star:
    return retail.load_product_star(Source(spark, source_dir))


def _run_nightly_build(star: Star) -> Warehouse:
    warehouse = create_warehouse(star.spark)
    on_time_sales = star.sales.filter(is_loaded_before(BUILT_AT))
    rebuild(warehouse, replace(star, sales=on_time_sales), PRODUCT_SETS)
    return warehouse
