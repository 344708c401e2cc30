"""Schemas for the source tables and job output tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

_PRODUCT_ATTRIBUTES = """
    product_code STRING, product_name STRING, finished_goods_flag BOOLEAN, color STRING,
    safety_stock_level INT, size_range STRING, product_line STRING, model_name STRING"""

SOURCE_SCHEMAS = {
    "fact_sales": """
        store_key BIGINT, date_key INT, product_key BIGINT, territory_key BIGINT,
        order_quantity INT, extended_amount DECIMAL(19,4), loaded_at TIMESTAMP_NTZ""",
    "stores": """
        store_key BIGINT, store_number STRING, country STRING, store_zone STRING,
        district STRING, same_store_sales_flag BOOLEAN""",
    "products": f"product_key BIGINT, {_PRODUCT_ATTRIBUTES}, subcategory_key BIGINT",
    "subcategories": """
        subcategory_key BIGINT, subcategory_code INT, subcategory_name STRING,
        category_key BIGINT""",
    "categories": "category_key BIGINT, category_code INT, category_name STRING",
    "territories": """
        territory_key BIGINT, territory_alternate_key BIGINT, territory_region STRING,
        territory_country STRING, territory_group STRING""",
    "product_updates": f"""
        update_id BIGINT, product_key BIGINT, changed_at TIMESTAMP_NTZ, is_deleted BOOLEAN,
        {_PRODUCT_ATTRIBUTES}, subcategory_key BIGINT""",
    "report_cells": """
        cell_id BIGINT, report_name STRING, asked_at TIMESTAMP_NTZ, duration_ms INT,
        from_date DATE, to_date DATE, weekdays ARRAY<INT>, category_codes ARRAY<INT>,
        subcategory_codes ARRAY<INT>, colors ARRAY<STRING>, model_names ARRAY<STRING>,
        product_lines ARRAY<STRING>, product_codes ARRAY<STRING>, finished_goods_flag BOOLEAN,
        store_country STRING, territory_group STRING""",
    "web_order_lines": """
        order_number STRING, order_date_key INT, customer_key BIGINT, product_key BIGINT,
        territory_key BIGINT, order_quantity INT, unit_price DECIMAL(19,4)""",
    "web_customers": """
        customer_key BIGINT, customer_code STRING, geography_key BIGINT, gender STRING,
        first_name STRING, total_children INT""",
    "geographies": "geography_key BIGINT, city STRING, country_code STRING, country_name STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "part": "p_partkey BIGINT, p_brand STRING",
}

_SALES = """
    store_key BIGINT, date_key INT, product_key BIGINT, territory_key BIGINT,
    order_quantity BIGINT, extended_amount DECIMAL(19,4), loaded_at TIMESTAMP_NTZ,
    store_date BIGINT"""

MODEL_SCHEMAS = {
    "date": """
        date_key INT, full_date DATE, day_number_of_week INT, day_name STRING, month_number INT,
        month_name STRING, calendar_year INT, ytd_flag BOOLEAN, prior_ytd_flag BOOLEAN,
        mtd_flag BOOLEAN, prior_mtd_flag BOOLEAN, completed_three_months_flag BOOLEAN,
        prior_completed_three_months_flag BOOLEAN""",
    "product": f"""
        product_key BIGINT, {_PRODUCT_ATTRIBUTES}, subcategory_name STRING, subcategory_code INT,
        category_name STRING, category_code INT, key_checksum BIGINT""",
    "store": SOURCE_SCHEMAS["stores"],
    "territory": SOURCE_SCHEMAS["territories"],
    "sales": _SALES,
    "rejected_sales": f"{_SALES}, reject_reason STRING",
    "range_catalog": """
        date_range_key BIGINT, min_date_key INT, max_date_key INT, range_name STRING,
        all_names ARRAY<STRING>""",
    "signature_catalog": """
        signature_key BIGINT, key_count BIGINT, key_min BIGINT, key_max BIGINT,
        key_sum DECIMAL(38,0), checksum_sum BIGINT, digest_high BIGINT, digest_low BIGINT,
        group_type STRING, group_value STRING""",
    "signature_bridge": "product_key BIGINT, signature_key BIGINT",
    "vanished_sets": "signature_key BIGINT",
    "product_days": "store_key BIGINT, product_key BIGINT, day_mask BIGINT, day_block INT",
    "preaggregate": """
        store_key BIGINT, signature_key BIGINT, store_day_count BIGINT, date_range_key BIGINT""",
    "set_totals": "signature_key BIGINT, store_day_count BIGINT, date_range_key BIGINT",
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a column required by its schema."""


def get_source_columns(table_name: str) -> list[str]:
    """Return the column names in a source table's schema."""
    return StructType.fromDDL(SOURCE_SCHEMAS[table_name]).names


def conform_to_schema(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, select and cast columns to match ``schema``, raising if any are missing."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    target_schema = StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"missing columns {missing} in a table with {df.columns}"
        )
    return df.select(
        *(
            expr(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
            for field in target_schema
        )
    )
