"""DuckDB reference SQL for :mod:`tallystar.queries.web_shop`."""

from tallystar.queries.shared_sql import (
    MODEL_CTES,
    STORE_DATE,
    STORE_DAYS,
    YEAR_OVER_YEAR,
    YTD,
    store_days,
)

_COPIES = """
copies AS (
    SELECT (index + 1)::INT AS copy_number, index * (SELECT count(*) FROM web_customers) AS shift
    FROM range(3) AS t(index))"""

_EXPANDED = f"""
{_COPIES},
expanded AS (
    SELECT product_key, date_key, customer_key + shift AS store_key, {STORE_DATE} AS store_date,
           territory_key, quantity AS order_quantity,
           (unit_price::DECIMAL(38,4) * quantity)::DECIMAL(38,4) AS extended_amount
    FROM (
        SELECT *, IF(year(full_date) = 2018 AND product_key > 376, 16, 10) AS tenths,
               order_quantity::BIGINT * copy_number * tenths // 10 AS quantity
        FROM web_order_lines, copies, days))"""

STORE_DIMENSION = f"""
WITH {_COPIES}
SELECT customer_key, copy_number, customer_key + shift AS store_key,
       customer_code || copy_number AS store_number, country_name AS country,
       country_code || gender AS store_zone, store_zone || first_name[1] AS district,
       (total_children < 4) IS TRUE AS same_store_sales_flag
FROM web_customers JOIN geographies USING (geography_key), copies"""

EXPANDED_SALES = f"WITH {MODEL_CTES}, {_EXPANDED} SELECT * FROM expanded"

TOTALS_BY_YEAR_AND_CATEGORY = f"""
WITH {MODEL_CTES}, {_EXPANDED}
SELECT date_key // 10000 AS calendar_year, category_code, count(*) AS fact_rows,
       sum(order_quantity)::BIGINT AS sales_quantity, sum(extended_amount) AS sales_amount,
       {STORE_DAYS} AS store_day_count
FROM expanded LEFT JOIN dim_product USING (product_key) GROUP BY 1, 2"""

SUBCATEGORY_GROWTH = f"""
WITH {MODEL_CTES}, {_EXPANDED}
SELECT * EXCLUDE (yoy_delta) FROM (
    SELECT subcategory_code, {store_days(YTD)} AS store_days_ytd, {YEAR_OVER_YEAR}
    FROM expanded JOIN dim_product USING (product_key) GROUP BY 1)"""
