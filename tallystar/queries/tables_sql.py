"""DuckDB reference SQL for :mod:`tallystar.queries.tables`."""

from tallystar.queries.shared_sql import DAYS, MODEL_CTES, STORE_DATE, UPDATED_PRODUCTS
from tallystar.queries.tables import IDENTIFIERS

_SALE = """
    store_key, date_key, product_key, territory_key, order_quantity::BIGINT AS order_quantity,
    extended_amount"""

REJECT_REASON = """
    CASE WHEN date_key NOT IN (SELECT date_key FROM days) THEN 'bad_date'
         WHEN product_key NOT IN (SELECT product_key FROM products) THEN 'unlisted_product' END"""

TYPED_SALES = f"SELECT {_SALE} FROM fact_sales"

CLASSIFIED_SALES = f"""
WITH {DAYS}
SELECT {_SALE}, {STORE_DATE} AS store_date, {REJECT_REASON} AS reject_reason FROM fact_sales"""

TOTALS_PER_LOAD_MONTH = """
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
       sum(order_quantity)::BIGINT AS sales_quantity, sum(extended_amount) AS sales_amount
FROM fact_sales GROUP BY 1"""

TOTALS_PER_STORE = """
SELECT store_key, count(*) AS row_count, count(DISTINCT date_key) AS date_key_count,
       count(DISTINCT product_key) AS product_count, sum(extended_amount) AS sales_amount
FROM fact_sales GROUP BY 1"""

EXACT_KEY_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, count(*) AS row_count, count(*) - count({key}) AS null_count,
           min({key})::BIGINT AS min_value, max({key})::BIGINT AS max_value,
           count(DISTINCT {key}) AS distinct_estimate
    FROM fact_sales""" for key in ("date_key", "product_key", "store_key"))

SALES_WITH_ATTRIBUTES = f"""
WITH {MODEL_CTES}
SELECT {_SALE}, year(full_date)::INT AS calendar_year, month(full_date)::INT AS month_number,
       color, model_name, subcategory_name, category_name, country, district, territory_region,
       territory_group
FROM sales LEFT JOIN stores USING (store_key) LEFT JOIN territories USING (territory_key)"""

DUPLICATE_IDENTIFIERS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS key_name, {column}::VARCHAR AS key_value, count(*) AS row_count
    FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, columns in IDENTIFIERS.items()
    for column in columns
)

_PARENTS = {
    "product": "products",
    "store": "stores",
    "territory": "territories",
    "date": "days",
}

ORPHAN_KEYS = f"WITH {DAYS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relationship, {name}_key::BIGINT AS orphan_key, count(*) AS row_count,
           sum(extended_amount) AS sales_amount
    FROM fact_sales ANTI JOIN {table} USING ({name}_key) GROUP BY {name}_key"""
    for name, table in _PARENTS.items()
)

PRODUCTS_AFTER_UPDATES = f"WITH {UPDATED_PRODUCTS} SELECT * FROM updated_products"
