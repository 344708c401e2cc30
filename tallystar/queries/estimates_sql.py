"""DuckDB reference queries for the exact values :mod:`tallystar.queries.estimates` approximates."""

from tallystar.queries.estimates import CANDIDATE_COLUMNS
from tallystar.queries.shared_sql import MODEL_CTES, STORE_DAYS, YTD

STORE_DAYS_BY_TERRITORY_GROUP = f"""
WITH {MODEL_CTES}
SELECT year(full_date)::INT AS calendar_year, subcategory_code, territory_group,
       count(*) AS sale_rows, {STORE_DAYS} AS store_day_estimate
FROM sales LEFT JOIN territories USING (territory_key) GROUP BY 1, 2, 3"""

STORE_DAYS_BY_QUARTER = f"""
WITH {MODEL_CTES}
SELECT year(full_date)::INT AS calendar_year, quarter(full_date)::INT AS quarter_number,
       (2 - grouping(product_line) - grouping(size_range))::INT AS depth, product_line, size_range,
       {STORE_DAYS} AS store_day_estimate
FROM sales GROUP BY 1, 2, ROLLUP (product_line, size_range)"""

ROLLING_ACTIVE_STORES = f"""
WITH {MODEL_CTES}
SELECT category_code, full_date + later::INT AS as_of,
       count(DISTINCT store_key) AS active_store_estimate
FROM (SELECT DISTINCT category_code, full_date, store_key FROM sales), range(28) AS t(later)
WHERE as_of <= DATE '2018-12-31' GROUP BY 1, 2"""

CANDIDATE_SIZES = f"WITH {MODEL_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS grouping_name, date_range_key,
           (SELECT count(*) FROM (SELECT DISTINCT {column} FROM products)) AS group_count,
           count(DISTINCT (store_key, {column})) FILTER (store_key IS NOT NULL) AS row_estimate
    FROM ranges LEFT JOIN sales ON date_key BETWEEN low AND high GROUP BY date_range_key"""
    for column in CANDIDATE_COLUMNS
)

DAILY_STORE_DAYS = f"""
WITH {MODEL_CTES}
SELECT category_code, date_key, count(DISTINCT store_key) AS store_days FROM sales GROUP BY 1, 2"""

STORE_PROFILES = f"""
WITH {MODEL_CTES},
totals AS (SELECT store_key, {STORE_DAYS} AS store_day_count FROM sales WHERE {YTD} GROUP BY 1)
SELECT store_key, store_day_count, category_code, {STORE_DAYS} / store_day_count AS share
FROM sales JOIN totals USING (store_key) WHERE {YTD} GROUP BY 1, 2, 3"""
