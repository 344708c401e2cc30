"""Check uniqueness and referential integrity, and classify raw sales as accepted or rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tallystar.functions.keys import store_day_key
from tallystar.operators.calendar import Calendar
from tallystar.operators.joins import flag_matched_rows, union_by_name

BAD_DATE = "bad_date"
UNLISTED_PRODUCT = "unlisted_product"


class DuplicateKeyError(ValueError):
    """Raised when a column that must be unique contains duplicate values."""


def find_duplicate_values(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Find the duplicate non-null values in each of ``columns``, in a single pass."""
    key_structs = [
        struct(
            lit(f"{table_name}.{column}").alias("key_name"),
            col(column).cast("string").alias("key_value"),
        )
        for column in columns
    ]
    return (
        df.select(inline(array(*key_structs)))
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def require_unique(*constraints: tuple[DataFrame, str, str]) -> None:
    """Raise with sample duplicates if any (DataFrame, table name, column) key is not unique."""
    checks = [
        find_duplicate_values(df, table_name, [column])
        for df, table_name, column in constraints
    ]
    sample_duplicates = union_by_name(*checks).take(5)
    if sample_duplicates:
        details = ", ".join(
            f"{row.key_name} = {row.key_value}" for row in sample_duplicates
        )
        raise DuplicateKeyError(
            f"keys must be unique, but some occur more than once: {details}"
        )


def classify_sales(
    sales: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add ``store_date``, and a ``reject_reason`` for rows with an invalid date or unknown product.

    Each input row appears exactly once in the output.
    """
    is_valid_date = coalesce(calendar.contains(), lit(False))
    reason = when(~is_valid_date, BAD_DATE).when(~col("is_listed"), UNLISTED_PRODUCT)
    return flag_matched_rows(sales, products, "product_key").select(
        *sales.columns,
        store_day_key().alias("store_date"),
        reason.alias("reject_reason"),
    )


def find_orphan_keys(
    sales: DataFrame,
    calendar: Calendar,
    products: DataFrame,
    stores: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return each relationship's orphan foreign keys, with their row counts and sales amounts."""
    dimensions = {"product": products, "store": stores, "territory": territories}
    flagged = sales.withColumn("has_date", calendar.contains())
    for name, dimension in dimensions.items():
        flagged = flag_matched_rows(flagged, dimension, f"{name}_key", f"has_{name}")

    relationships = ("date", *dimensions)
    stack_args = ", ".join(
        f"'{name}', CAST({name}_key AS BIGINT), has_{name}" for name in relationships
    )
    return (
        flagged.filter(" OR ".join(f"has_{name} IS NOT TRUE" for name in relationships))
        .selectExpr(
            "*",
            f"stack({len(relationships)}, {stack_args}) AS (relationship, orphan_key, is_listed)",
        )
        .filter("is_listed IS NOT TRUE")
        .groupBy("relationship", "orphan_key")
        .agg(
            count("*").alias("row_count"),
            F.sum("extended_amount").cast("decimal(38,4)").alias("sales_amount"),
        )
    )
