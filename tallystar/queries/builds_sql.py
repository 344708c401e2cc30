"""DuckDB reference SQL for :mod:`tallystar.queries.builds`."""

from tallystar.queries.query_log_sql import REQUESTED_RANGES
from tallystar.queries.shared_sql import (
    DAYS,
    FILTERS,
    MODEL_CTES,
    PRIOR_YTD,
    SALES,
    SALES_MEASURES,
    SIGNATURE_AGGREGATES,
    SIGNATURE,
    STORE_DAYS,
    UPDATED_PRODUCTS,
    YEAR_OVER_YEAR,
    YTD,
    counts,
    december_ranges_cte,
    product_ctes,
    ranges,
    store_days,
)

_LOADED_ON_TIME = "loaded_at < TIMESTAMP '2018-12-18'"

_SUMMARY = """
SELECT store_key, date_range_key, count(*) AS set_count,
       sum(store_day_count)::BIGINT AS store_day_sum
FROM counts GROUP BY 1, 2"""

_RANGE_SIZES = """
    count(set_id) AS stored_rows, count(DISTINCT store_key) AS store_count,
    coalesce(sum(store_day_count), 0)::BIGINT AS store_day_sum"""

PREAGGREGATE = f"""
WITH {MODEL_CTES}, {counts()}
SELECT store_key, date_range_key, {SIGNATURE}, store_day_count FROM counts JOIN sets USING (set_id)
"""

MONTH_TO_DATE_PREAGGREGATE = f"{PREAGGREGATE} WHERE date_range_key = 20181217017"

STORE_TOTALS = f"WITH {MODEL_CTES}, {counts()} {_SUMMARY}"

NEXT_DAY_STORE_TOTALS = f"""
WITH {DAYS}, {product_ctes()}, {december_ranges_cte(20181218)}, {SALES}, {counts()} {_SUMMARY}"""

PARTLY_REFRESHED_STORE_TOTALS = f"""
WITH {MODEL_CTES}, {counts(f"{_LOADED_ON_TIME} OR high = 20181217")} {_SUMMARY}"""

STORE_TOTALS_OF_UPDATED_PRODUCTS = f"""
WITH {DAYS}, {UPDATED_PRODUCTS}, {product_ctes("updated_products")}, {december_ranges_cte(20181217)},
{SALES}, {counts()} {_SUMMARY}"""

RANGE_TOTALS = f"""
WITH {MODEL_CTES}, {counts()}
SELECT date_range_key, {_RANGE_SIZES}
FROM ranges LEFT JOIN counts USING (date_range_key) GROUP BY 1"""

LOAD_REPORT = f"""
WITH {MODEL_CTES}, {counts()}
SELECT 'sales' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM fact_sales) - count(*) AS rejected_rows FROM sales
UNION ALL SELECT 'date', count(*), 0 FROM days
UNION ALL SELECT 'product', count(*), 0 FROM products
UNION ALL SELECT 'store', count(*), 0 FROM stores
UNION ALL SELECT 'territory', count(*), 0 FROM territories
UNION ALL SELECT 'range_catalog', count(*), 0 FROM ranges
UNION ALL SELECT 'signature_catalog', count(*) + 1, 0 FROM sets
UNION ALL SELECT 'preaggregate', count(*), 0 FROM counts"""

CATEGORY_REPORT = f"""
WITH {MODEL_CTES}
SELECT category_name, subcategory_name, {SALES_MEASURES}, {YEAR_OVER_YEAR}
FROM sales GROUP BY 1, 2"""

CHANGES_FROM_LATE_SALES = f"""
WITH {MODEL_CTES}, {counts()}, {counts(_LOADED_ON_TIME, "earlier")}
SELECT store_key, date_range_key, count(*) - count(earlier.store_day_count) AS inserted_rows,
       count(earlier.store_day_count) AS updated_rows,
       sum(counts.store_day_count - coalesce(earlier.store_day_count, 0))::BIGINT AS added_days
FROM counts LEFT JOIN earlier USING (store_key, date_range_key, set_id)
WHERE counts.store_day_count IS DISTINCT FROM earlier.store_day_count GROUP BY 1, 2"""

STALE_RANGES = f"""
WITH {MODEL_CTES},
combinations AS (
    SELECT store_key, date_key, count(*) FILTER (NOT {_LOADED_ON_TIME}) AS late, late = count(*) AS is_new
    FROM sales GROUP BY store_key, date_key, product_key)
SELECT date_range_key, coalesce(sum(late), 0)::BIGINT AS late_rows,
       count(*) FILTER (is_new) AS new_combinations,
       count(DISTINCT store_key) FILTER (is_new) AS affected_stores,
       new_combinations > 0 AS needs_refresh
FROM ranges LEFT JOIN combinations ON date_key BETWEEN low AND high GROUP BY 1"""

_LAST_MONTHS = [(20171001, 20171031), (20171101, 20171130), (20171201, 20171231)]
_YEAR_END = [
    (20170101, 20171231),
    (20170901, 20170930),
    (20170901, 20171130),
    *_LAST_MONTHS,
]
_NEW_YEAR = [(20180101, 20180101), (20171001, 20171231), *_LAST_MONTHS]

RANGES_OVER_NEW_YEAR = f"""
WITH {DAYS}, {product_ctes()}, {ranges(_NEW_YEAR)}, {ranges(_YEAR_END, "earlier")}, {SALES},
{counts()}
SELECT date_range_key,
       CASE WHEN ranges.low IS NULL THEN 'dropped' WHEN earlier.low IS NULL THEN 'built'
            ELSE 'kept' END AS range_status,
       count(set_id) AS stored_rows
FROM ranges FULL JOIN earlier USING (date_range_key) LEFT JOIN counts USING (date_range_key)
GROUP BY 1, 2"""

EXTRA_GROUPING_SETS = f"""
WITH {MODEL_CTES},
further AS (
    SELECT DISTINCT list(product_key ORDER BY product_key) AS keys, {SIGNATURE_AGGREGATES}
    FROM dim_product, LATERAL (VALUES (1, product_line), (2, size_range)) AS g(name, value),
    {FILTERS}
    GROUP BY g.name, g.value, f.suffix),
added AS MATERIALIZED (
    SELECT row_number() OVER () AS set_id, * FROM further ANTI JOIN sets USING (keys)),
sold AS (
    SELECT set_id, {store_days(YTD)} AS store_days_ytd, {store_days(PRIOR_YTD)} AS store_days_prior
    FROM (SELECT set_id, unnest(keys) AS product_key FROM added) JOIN sales USING (product_key)
    GROUP BY 1)
SELECT {SIGNATURE}, store_days_ytd, store_days_prior FROM added LEFT JOIN sold USING (set_id)"""

RANGES_WITH_MOST_REQUESTED = f"""
WITH {DAYS}, {product_ctes()}, {SALES},
ranges AS (
    SELECT date_range_key, low, high,
           IF(low < 20180000, 'Prior', '') || CASE
               WHEN low % 10000 = 101 THEN 'YTD' WHEN low % 10000 = 1201 THEN 'MTD'
               WHEN high - low > 100 THEN 'CompletedThreeMonths-Total'
               ELSE 'CompletedThreeMonths-' || (12 - low // 100 % 100) END AS range_name
    FROM (WITH {december_ranges_cte(20181217)} SELECT * FROM ranges)
    UNION ALL (
        SELECT date_range_key, min_date_key, max_date_key, 'Requested-' || date_range_key
        FROM ({REQUESTED_RANGES}) ORDER BY cell_count DESC, date_range_key LIMIT 3)),
{counts()}
SELECT date_range_key, low AS min_date_key, high AS max_date_key, range_name, {_RANGE_SIZES}
FROM ranges LEFT JOIN counts USING (date_range_key) GROUP BY ALL"""

STORE_DAYS_PER_SET_AND_RANGE = f"""
WITH {MODEL_CTES},
sold AS (
    SELECT set_id, date_range_key, {STORE_DAYS} AS store_days
    FROM sales JOIN bridge USING (product_key) JOIN ranges ON date_key BETWEEN low AND high
    GROUP BY 1, 2)
SELECT date_range_key, {SIGNATURE}, coalesce(store_days, 0) AS direct_store_days,
       direct_store_days AS stored_store_days
FROM (SELECT * FROM sets, ranges) LEFT JOIN sold USING (set_id, date_range_key)"""

GROWTH_AS_BUILT_AND_LATEST = f"""
WITH {MODEL_CTES}
SELECT * EXCLUDE (yoy_delta) FROM (
    SELECT basis, subcategory_code, {store_days(YTD)} AS store_days_ytd,
           {store_days(PRIOR_YTD)} AS store_days_prior, {YEAR_OVER_YEAR}
    FROM sales, (VALUES ('build'), ('latest')) AS b(basis)
    WHERE ({YTD} OR {PRIOR_YTD}) AND (basis = 'latest' OR {_LOADED_ON_TIME}) GROUP BY 1, 2)"""

_RETRACTED = "loaded_at::DATE = DATE '2018-12-01'"

CHANGES_FROM_RETRACTION = f"""
WITH {MODEL_CTES}, {counts(f"NOT {_RETRACTED}")}, {counts(name="earlier")},
compared AS (
    SELECT store_key, date_range_key, earlier.store_day_count AS was,
           coalesce(counts.store_day_count, 0) AS stays
    FROM earlier LEFT JOIN counts USING (store_key, date_range_key, set_id))
SELECT store_key, date_range_key, count(*) FILTER (stays = 0) AS deleted_rows,
       count(*) FILTER (stays > 0 AND stays < was) AS lowered_rows,
       sum(was - stays)::BIGINT AS removed_days, sum(stays)::BIGINT AS store_day_sum
FROM compared SEMI JOIN (
    SELECT * FROM sales JOIN ranges ON date_key BETWEEN low AND high WHERE {_RETRACTED}
) USING (store_key, date_range_key) GROUP BY 1, 2"""

MODELS_AFTER_NIGHTLY_UPDATE = f"""
WITH {DAYS}, {UPDATED_PRODUCTS}, {product_ctes("updated_products")}, {december_ranges_cte(20181231)},
{SALES}
SELECT date_range_key, model_name, count(*) AS sale_rows,
       count(*) FILTER ({_LOADED_ON_TIME} AND product_key NOT IN (SELECT product_key FROM products))
           AS readmitted_rows,
       sum(extended_amount) AS sales_amount, {STORE_DAYS} AS store_day_count
FROM sales JOIN ranges ON date_key BETWEEN low AND high GROUP BY 1, 2"""
