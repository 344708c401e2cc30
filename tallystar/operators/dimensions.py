"""Build the product and store dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    substring,
)

from tallystar.functions.keys import key_checksum
from tallystar.operators.joins import lookup

# Default values for a product with no subcategory or category.
MISSING_NAME = "Unknown"
MISSING_CODE = 99

# Each web customer is replicated into three stores, which are included in same-store sales
# comparisons if the customer has fewer than four children.
STORE_COPIES = 3
SAME_STORE_CHILDREN_THRESHOLD = 4


def build_product_dimension(
    products: DataFrame,
    subcategories: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return one row per product, with its parents' names and codes and its key checksum.

    Omitting a parent table skips its join and its columns.
    """
    product_columns = [name for name in products.columns if name != "subcategory_key"]
    parent_columns = []
    for level, parents in (("subcategory", subcategories), ("category", categories)):
        if parents is not None:
            products = lookup(products, parents, f"{level}_key", "left")
            parent_columns += [
                coalesce(f"{level}_name", lit(MISSING_NAME)).alias(f"{level}_name"),
                coalesce(f"{level}_code", lit(MISSING_CODE)).alias(f"{level}_code"),
            ]
    checksum = key_checksum("product_key").alias("key_checksum")
    return products.select(*product_columns, *parent_columns, checksum)


def replicate_per_store(
    df: DataFrame, customer_count: int, copies: int = STORE_COPIES
) -> DataFrame:
    """Replicate each customer's rows once per store, adding ``copy_number`` and ``store_key``."""
    replicated = df.withColumn("copy_number", explode(sequence(lit(1), lit(copies))))
    offset = (col("copy_number") - 1).cast("bigint") * customer_count
    return replicated.withColumn("store_key", col("customer_key") + offset)


def build_store_dimension(
    customers: DataFrame, geographies: DataFrame, copies: int = STORE_COPIES
) -> DataFrame:
    """Build the store dimension from web customers that have a matching geography."""
    stores = replicate_per_store(
        lookup(customers, geographies, "geography_key"), customers.count(), copies
    )
    zone = concat("country_code", "gender")
    is_same_store = col("total_children") < SAME_STORE_CHILDREN_THRESHOLD
    return stores.select(
        "customer_key",
        "copy_number",
        "store_key",
        concat("customer_code", col("copy_number").cast("string")).alias(
            "store_number"
        ),
        col("country_name").alias("country"),
        zone.alias("store_zone"),
        concat(zone, substring("first_name", 1, 1)).alias("district"),
        coalesce(is_same_store, lit(False)).alias("same_store_sales_flag"),
    )
