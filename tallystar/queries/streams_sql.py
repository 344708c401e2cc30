"""DuckDB reference SQL for the final results of :mod:`tallystar.queries.streams`."""

from tallystar.queries.shared_sql import (
    DAYS,
    MODEL_CTES,
    PRIOR_YTD,
    SIGNATURE_AGGREGATES,
    UPDATED_PRODUCTS,
    YEAR_OVER_YEAR,
    YTD,
)
from tallystar.queries.tables_sql import REJECT_REASON

OUTCOMES_PER_LOAD_DATE = f"""
WITH {DAYS}
SELECT loaded_at::DATE AS load_date, count(*) - count(reason) AS accepted_rows,
       count(*) FILTER (reason = 'bad_date') AS bad_date_rows,
       count(*) FILTER (reason = 'unlisted_product') AS unlisted_product_rows,
       sum(extended_amount) FILTER (reason IS NULL) AS accepted_amount
FROM (SELECT *, {REJECT_REASON} AS reason FROM fact_sales) GROUP BY 1"""

DAILY_STORE_DAYS = f"""
WITH {MODEL_CTES}
SELECT date_key, subcategory_code, count(*) AS store_day_count,
       count(*) FILTER (delay >= 2) AS late_store_days
FROM (
    SELECT date_key, subcategory_code, store_key, min(loaded_at::DATE - full_date) AS delay
    FROM sales GROUP BY ALL)
GROUP BY 1, 2"""

GROWTH_BY_COUNTRY = f"""
WITH {MODEL_CTES}
SELECT country, {YEAR_OVER_YEAR}
FROM sales LEFT JOIN stores USING (store_key) WHERE {YTD} OR {PRIOR_YTD}
GROUP BY 1 HAVING count(extended_amount) > 0"""

UPDATED_GROUP_SIGNATURES = f"""
WITH {UPDATED_PRODUCTS}
SELECT group_type, group_value, {SIGNATURE_AGGREGATES}
FROM updated_products,
     LATERAL (VALUES ('Color', color), ('ModelName', model_name)) AS g(group_type, group_value)
GROUP BY 1, 2"""
