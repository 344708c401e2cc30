"""Queries for table loading, storage layout and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, trunc

from tallystar import retail
from tallystar.functions.dates import is_loaded_before
from tallystar.jobs import loading
from tallystar.operators import validation
from tallystar.operators.joins import attribute_join, union_by_name
from tallystar.queries.workspace import create_warehouse
from tallystar.retail import CALENDAR
from tallystar.sources.folder import Source
from tallystar.sources.statistics import read_statistics

# Primary and business keys, each expected to be unique within its table.
IDENTIFIERS = {
    "products": ("product_key", "product_code"),
    "subcategories": ("subcategory_key", "subcategory_code"),
    "categories": ("category_key", "category_code"),
    "stores": ("store_key", "store_number"),
    "territories": ("territory_key", "territory_alternate_key"),
}

VIEW_ATTRIBUTES = (
    "calendar_year",
    "month_number",
    "color",
    "model_name",
    "subcategory_name",
    "category_name",
    "country",
    "district",
    "territory_region",
    "territory_group",
)


def load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales and return the union of accepted and rejected rows."""
    snapshot = loading.load_sales(
        Source(spark, source_dir), create_warehouse(spark), CALENDAR
    )
    return union_by_name(snapshot.read("sales"), snapshot.read("rejected_sales")).drop(
        "loaded_at"
    )


def append_sales_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append prior years' loads, then the rest, to a new table and return totals per load month."""
    sales = Source(spark, source_dir).table("fact_sales")
    warehouse = create_warehouse(spark)
    is_historical = is_loaded_before(datetime(CALENDAR.as_of.year, 1, 1))
    loading.create_sales_table(warehouse)
    loading.append_delivery(warehouse, sales.filter(is_historical), "history")
    snapshot = loading.append_delivery(
        warehouse, sales.filter(~is_historical), "recent"
    )
    return (
        snapshot.read(loading.RAW_SALES)
        .groupBy(trunc(to_date("loaded_at"), "month").alias("load_month"))
        .agg(count("*").alias("row_count"), _sum_quantity(), _sum_amount())
    )


def distribute_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales distributed by store and return per-store totals from the written table."""
    sales = Source(spark, source_dir).table("fact_sales")
    distributed_sales = loading.distribute_by_store(create_warehouse(spark), sales)
    return (
        _union_distinct_values(
            distributed_sales, "store_key", "date_key", "product_key"
        )
        .groupBy("store_key")
        .agg(
            count("is_sale").alias("row_count"),
            count("date_key").alias("date_key_count"),
            count("product_key").alias("product_count"),
            _sum_amount(),
        )
    )


def aggregate_by_date_key(sales: DataFrame) -> DataFrame:
    """Aggregate rows, stores, quantity and amount by date key to reconcile a rewritten table."""
    counts = count("is_sale").alias("row_count"), count("store_key").alias(
        "store_count"
    )
    combined_df = _union_distinct_values(sales, "date_key", "store_key")
    return combined_df.groupBy("date_key").agg(*counts, _sum_quantity(), _sum_amount())


def key_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales with join key statistics and return the statistics."""
    sales = Source(spark, source_dir).table("fact_sales")
    snapshot = loading.store_with_statistics(create_warehouse(spark), sales)
    return read_statistics(snapshot, loading.RAW_SALES)


def sales_star_view(
    spark: SparkSession, source_dir: str, name: str = "sales_star"
) -> DataFrame:
    """Register and return a temp view of the sales joined to attributes of all four dimensions."""
    star = retail.load_star(Source(spark, source_dir))
    enriched_sales = star.sales_with(
        *star.sales.columns, *VIEW_ATTRIBUTES, join=attribute_join
    )
    _cast_to_model_types(enriched_sales).createOrReplaceTempView(name)
    return spark.table(name)


def preview_sales(
    spark: SparkSession, source_dir: str, num_rows: int = 100
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary sales for model design. Pass 0 for the schema only."""
    return _cast_to_model_types(Source(spark, source_dir).table("fact_sales")).limit(
        num_rows
    )


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate primary and business key values in the dimension tables."""
    source = Source(spark, source_dir)
    return union_by_name(
        *(
            validation.find_duplicate_values(source.table(name), name, columns)
            for name, columns in IDENTIFIERS.items()
        )
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales foreign keys with no matching dimension row, with their row counts and amounts."""
    source = Source(spark, source_dir)
    dimensions = map(source.table, ("products", "stores", "territories"))
    return validation.find_orphan_keys(
        source.table("fact_sales"), CALENDAR, *dimensions
    )


def upsert_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the products table, apply the change feed and return the updated table."""
    source = Source(spark, source_dir)
    warehouse = create_warehouse(spark)
    warehouse.publish_table("products", source.table("products"))
    return loading.upsert_products(warehouse, source.table("product_updates"))


def _union_distinct_values(sales: DataFrame, key: str, *columns: str) -> DataFrame:
    """Union the sales measures with the distinct values of each of ``columns`` per ``key``.

    This avoids a distinct count in the same aggregation as the sums, which would keep a separate
    set of partial sums for every distinct value.
    """
    measures = sales.selectExpr(
        key, "order_quantity", "extended_amount", "true AS is_sale"
    )
    return union_by_name(
        measures, *(sales.select(key, column).distinct() for column in columns)
    )


def _cast_to_model_types(sales: DataFrame) -> DataFrame:
    quantity = col("order_quantity").cast("bigint")
    return sales.withColumn("order_quantity", quantity).drop("loaded_at")


def _sum_quantity() -> Column:
    return F.sum("order_quantity").alias("sales_quantity")


def _sum_amount() -> Column:
    return F.sum("extended_amount").cast("decimal(38,4)").alias("sales_amount")
