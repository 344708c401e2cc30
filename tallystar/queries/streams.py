"""Queries that run each streaming job until it has processed all available source data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, when

from tallystar import retail
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.jobs.catalogs import stage_signature_catalog
from tallystar.operators.product_sets import GROUP_COLUMNS, build_product_sets
from tallystar.operators.validation import BAD_DATE, UNLISTED_PRODUCT
from tallystar.plans.build import Build
from tallystar.plans.star import Star
from tallystar.queries.workspace import create_warehouse
from tallystar.retail import CALENDAR, PRODUCT_SETS, MONITORED_GROUPS
from tallystar.sources.folder import Source
from tallystar.streaming import catalog, sales


def stream_ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and append incoming sales, then summarize validation outcomes per load date."""
    warehouse = create_warehouse(spark)
    sales.ingest(_load_streaming_star(spark, source_dir), warehouse).awaitTermination()
    outcomes = (sales.ACCEPTED, BAD_DATE, UNLISTED_PRODUCT)
    accepted_amount = F.sum(
        when(col("outcome") == sales.ACCEPTED, col("extended_amount"))
    )
    return (
        sales.read_ingested_sales(warehouse)
        .groupBy(to_date("loaded_at").alias("load_date"))
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"{name}_rows")
                for name in outcomes
            ),
            accepted_amount.cast("decimal(38,4)").alias("accepted_amount"),
        )
    )


def stream_daily_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count stores with sales, and those that reported late, per day and subcategory."""
    star = _load_streaming_star(spark, source_dir, "subcategory_code")
    warehouse = create_warehouse(spark)
    sales.maintain_daily_store_days(star, warehouse).awaitTermination()
    return warehouse.latest().read(sales.DAILY_STORE_DAYS)


def stream_preaggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally pre-aggregate the sales stream and return totals per store and date range."""
    star = _load_streaming_star(spark, source_dir, "category_code")
    warehouse = create_warehouse(spark)
    sales.maintain_preaggregate(star, warehouse, PRODUCT_SETS).awaitTermination()
    return Build.latest(warehouse).store_totals()


def stream_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each country's year-to-date amount per store day with the prior year's."""
    star = _load_streaming_star(spark, source_dir, "country")
    warehouse = create_warehouse(spark)
    sales.maintain_yoy(star, warehouse).awaitTermination()
    return warehouse.latest().read(sales.YOY_BY_COUNTRY)


def stream_product_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the color and model group signatures after applying all product updates."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    updates = source.stream("product_updates")
    products = source.table("products")
    catalog.maintain_signatures(
        updates, products, MONITORED_GROUPS, warehouse
    ).awaitTermination()
    return (
        warehouse.latest()
        .read(catalog.GROUP_SIGNATURES)
        .select(*GROUP_COLUMNS, *SIGNATURE_STAT_COLUMNS)
    )


def stream_miss_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count logged report cells and pre-aggregate misses per hour."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    products = retail.load_products(source)
    draft = warehouse.latest().draft()
    product_sets = stage_signature_catalog(
        draft, build_product_sets(products, PRODUCT_SETS)
    )
    draft.publish()
    cells = source.stream("report_cells")
    catalog.monitor_misses(
        cells, products, product_sets, CALENDAR, warehouse
    ).awaitTermination()
    return warehouse.latest().read(catalog.HOURLY_MISSES)


def _load_streaming_star(spark: SparkSession, source_dir: str, *columns: str) -> Star:
    source = Source(spark, source_dir)
    return replace(retail.load_star(source, columns), sales=source.stream("fact_sales"))
