"""DuckDB reference queries for :mod:`tallystar.queries.reports`."""

from tallystar.queries.shared_sql import (
    MODEL_CTES,
    PRIOR_YTD,
    SALES_MEASURES,
    STORE_DATE,
    STORE_DAYS,
    YEAR_OVER_YEAR,
    YTD,
    amount_per_store_day,
    store_days,
)

YTD_STORE_DAYS = f"""
WITH {MODEL_CTES}
SELECT subcategory_code, {STORE_DAYS} AS store_day_count
FROM sales WHERE {YTD} GROUP BY 1 ORDER BY 1"""

YTD_STORE_DAYS_WITH_HITS = (
    f"SELECT *, true AS is_hit FROM ({YTD_STORE_DAYS}) ORDER BY 1"
)

YOY_CHANGE = f"""
WITH {MODEL_CTES}
SELECT subcategory_code, yoy_change
FROM (SELECT subcategory_code, {YEAR_OVER_YEAR} FROM sales GROUP BY 1)
WHERE yoy_change IS NOT NULL"""

FINISHED_GOODS_BY_MONTH = f"""
WITH {MODEL_CTES}
SELECT country, category_name, monthname(full_date) AS month_name, {SALES_MEASURES},
       month_name IN ('September', 'October', 'November', 'December') AS is_hit
FROM sales LEFT JOIN stores USING (store_key)
WHERE {YTD} AND finished_goods_flag GROUP BY 1, 2, 3"""

STOCKED_MODEL_STORE_DAYS = f"""
WITH {MODEL_CTES},
cells AS (
    SELECT model_name, list(product_key ORDER BY product_key) AS keys
    FROM dim_product WHERE safety_stock_level >= 20 GROUP BY 1),
sold AS (
    SELECT model_name, {STORE_DAYS} AS store_day_count
    FROM sales WHERE safety_stock_level >= 20 AND {YTD} GROUP BY 1)
SELECT cells.model_name, set_id IS NOT NULL AS is_hit, store_day_count
FROM cells LEFT JOIN sets USING (keys)
LEFT JOIN sold ON sold.model_name IS NOT DISTINCT FROM cells.model_name"""

STORE_SCORECARD = f"""
WITH {MODEL_CTES}
SELECT store_key, store_number, country, {store_days(YTD)} AS store_days_ytd,
       {store_days(PRIOR_YTD)} AS store_days_prior, {YEAR_OVER_YEAR}
FROM sales LEFT JOIN stores USING (store_key) WHERE {YTD} OR {PRIOR_YTD} GROUP BY 1, 2, 3"""

SAME_STORE_GROWTH = f"""
WITH {MODEL_CTES}
SELECT country, category_code, {YEAR_OVER_YEAR}
FROM sales JOIN stores USING (store_key)
WHERE same_store_sales_flag AND ({YTD} OR {PRIOR_YTD})
GROUP BY 1, 2 HAVING count(extended_amount) > 0"""

PERIOD_COMPARISON = f"""
WITH {MODEL_CTES},
periods(range_name, first_day, last_day) AS (VALUES
    ('YTD', 101, 1217), ('MTD', 1201, 1217), ('CompletedThreeMonths-Total', 901, 1130),
    ('CompletedThreeMonths-1', 1101, 1130), ('CompletedThreeMonths-2', 1001, 1031),
    ('CompletedThreeMonths-3', 901, 930))
SELECT range_name, category_code,
       {store_days("year(full_date) = 2018")} AS store_days_current,
       {store_days("year(full_date) = 2017")} AS store_days_prior,
       {amount_per_store_day("year(full_date) = 2018")} AS per_day_current,
       {amount_per_store_day("year(full_date) = 2017")} AS per_day_prior,
       (coalesce(per_day_current, 0) - per_day_prior) / nullif(per_day_prior, 0) AS yoy_change
FROM sales JOIN periods ON date_key % 10000 BETWEEN first_day AND last_day
WHERE year(full_date) >= 2017 GROUP BY 1, 2"""

GREY_FINISHED_MODELS = f"""
WITH {MODEL_CTES}
SELECT model_name, {SALES_MEASURES}
FROM sales WHERE {YTD} AND color IN ('Black', 'Grey') AND finished_goods_flag GROUP BY 1"""

TERRITORY_MEASURES = f"""
WITH {MODEL_CTES}
SELECT territory_group, territory_country, territory_region, category_code, {SALES_MEASURES}
FROM sales LEFT JOIN territories USING (territory_key) WHERE {YTD} GROUP BY 1, 2, 3, 4"""

MEASURES_WITHOUT_RETURNS = f"""
WITH {MODEL_CTES}
SELECT *
FROM (SELECT subcategory_code, {STORE_DAYS} AS all_store_days FROM sales WHERE {YTD} GROUP BY 1)
LEFT JOIN (
    SELECT subcategory_code, {SALES_MEASURES}
    FROM sales WHERE {YTD} AND order_quantity > 0 GROUP BY 1) USING (subcategory_code)"""

WEEKEND_MEASURES = f"""
WITH {MODEL_CTES}
SELECT category_code, ytd_flag, {amount_per_store_day(f"({YTD}) = ytd_flag")} AS amount_per_store_day,
       {amount_per_store_day(YTD)} AS per_day_ytd, {amount_per_store_day(f"{PRIOR_YTD} AND NOT ytd_flag")} AS per_day_prior
FROM sales, (VALUES (true), (false)) AS flags(ytd_flag)
WHERE dayofweek(full_date) IN (0, 6) GROUP BY 1, 2
HAVING coalesce(amount_per_store_day, per_day_ytd, per_day_prior) IS NOT NULL"""

MONTH_AND_WEEKDAY_MEASURES = f"""
WITH {MODEL_CTES}
SELECT monthname(full_date) AS month_name, dayname(full_date) AS day_name,
       (row_number() OVER (ORDER BY min(month(full_date)), min(dayofweek(full_date))))::INT
           AS sort_position,
       {SALES_MEASURES}
FROM sales GROUP BY 1, 2 ORDER BY sort_position"""

TRADING_CALENDAR = f"""
WITH {MODEL_CTES}
SELECT date_key, full_date, (dayofweek(full_date) + 1)::INT AS day_number_of_week,
       dayname(full_date) AS day_name, month(full_date)::INT AS month_number,
       monthname(full_date) AS month_name, year(full_date)::INT AS calendar_year,
       {YTD} AS ytd_flag, {PRIOR_YTD} AS prior_ytd_flag,
       ytd_flag AND month_number = 12 AS mtd_flag,
       prior_ytd_flag AND month_number = 12 AS prior_mtd_flag,
       ytd_flag AND month_number IN (9, 10, 11) AS completed_three_months_flag,
       prior_ytd_flag AND month_number IN (9, 10, 11) AS prior_completed_three_months_flag,
       sold.* EXCLUDE (date_key)
FROM days
LEFT JOIN (SELECT date_key, {SALES_MEASURES} FROM sales GROUP BY 1) AS sold USING (date_key)"""

DAILY_SHEET = f"""
WITH {MODEL_CTES},
daily AS (
    SELECT date_key, full_date, finished_goods_flag, count(DISTINCT store_key) AS stores,
           (sum(extended_amount) * 10000)::HUGEINT AS units
    FROM sales GROUP BY ALL),
figures AS (
    SELECT now.*, coalesce(now.units, 0) - earlier.units AS change, earlier.units AS base,
           (abs(now.units) + 50) // 100 AS cents,
           (abs(change) * 20000 + abs(base)) // nullif(abs(base) * 2, 0) AS points,
           format('${{:,}}.{{:02d}}', (cents // 100)::BIGINT, (cents % 100)::INT) AS dollars
    FROM daily AS now
    LEFT JOIN daily AS earlier ON earlier.date_key = now.date_key - 10000
        AND earlier.finished_goods_flag IS NOT DISTINCT FROM now.finished_goods_flag
    WHERE year(now.full_date) = 2018)
SELECT date_key, finished_goods_flag, strftime(full_date, '%-m/%-d/%Y') AS date_text,
       upper(finished_goods_flag::VARCHAR) AS flag_text,
       format('{{:,}}', stores) AS store_days_text,
       IF(units < 0 AND cents > 0, '(' || dollars || ')', dollars) AS amount_text,
       IF(sign(change) * sign(base) < 0 AND points > 0, '-', '')
           || (points // 100) || '.' || lpad((points % 100)::VARCHAR, 2, '0') || '%' AS change_text
FROM figures"""

CATEGORY_HIERARCHY = f"""
WITH {MODEL_CTES}
SELECT (2 - grouping(category_name) - grouping(subcategory_name))::INT AS depth,
       category_name, subcategory_name, {SALES_MEASURES}
FROM sales WHERE {YTD} GROUP BY ROLLUP (category_name, subcategory_name) HAVING count(*) > 0"""

COLOR_MODEL_HIERARCHY = f"""
WITH {MODEL_CTES}
SELECT * EXCLUDE (yoy_delta) FROM (
    SELECT (2 - grouping(color) - grouping(model_name))::INT AS depth, color, model_name,
           {store_days(YTD)} AS store_days_ytd, {YEAR_OVER_YEAR}
    FROM sales WHERE {YTD} OR {PRIOR_YTD} GROUP BY ROLLUP (color, model_name) HAVING count(*) > 0)"""

CALENDAR_HIERARCHY = f"""
WITH {MODEL_CTES},
nodes AS (
    SELECT (2 - grouping(calendar_year) - grouping(month_number))::INT AS depth,
           calendar_year, month_number, month_name,
           sum(order_quantity)::BIGINT AS sales_quantity, sum(extended_amount) AS sales_amount,
           {store_days("store_key IS NOT NULL")} AS store_day_count
    FROM (
        SELECT date_key, year(full_date)::INT AS calendar_year,
               month(full_date)::INT AS month_number, monthname(full_date) AS month_name
        FROM days)
    LEFT JOIN sales USING (date_key)
    GROUP BY GROUPING SETS ((), (calendar_year), (calendar_year, month_number, month_name)))
SELECT *, sales_amount::DOUBLE / store_day_count AS amount_per_store_day,
       depth = 2 AND calendar_year >= 2017 AND month_number IN (9, 10, 11) AS is_hit
FROM nodes"""

STORE_AREA_HIERARCHY = f"""
WITH {MODEL_CTES}
SELECT (3 - grouping(country) - grouping(store_zone) - grouping(district))::INT AS depth,
       country, store_zone, district, {SALES_MEASURES}
FROM sales LEFT JOIN stores USING (store_key) WHERE {YTD}
GROUP BY ROLLUP (country, store_zone, district) HAVING count(*) > 0"""

SUBCATEGORY_REACH = f"""
WITH {MODEL_CTES},
autumn AS (
    SELECT * FROM sales LEFT JOIN stores USING (store_key)
    WHERE date_key BETWEEN 20180901 AND 20181130),
districts AS (SELECT district, {STORE_DAYS} AS district_store_days FROM autumn GROUP BY 1)
SELECT autumn.district, subcategory_code, count(DISTINCT store_key) AS selling_stores,
       {STORE_DAYS} AS store_day_count, district_store_days,
       store_day_count / district_store_days AS reach
FROM autumn JOIN districts ON districts.district IS NOT DISTINCT FROM autumn.district
GROUP BY 1, 2, district_store_days"""

SUBCATEGORY_OVERLAP = f"""
WITH {MODEL_CTES},
sold AS (SELECT DISTINCT subcategory_code AS code, store_key, date_key FROM sales WHERE {YTD}),
totals AS (SELECT code, count(*) AS total FROM sold GROUP BY 1),
shared AS (
    SELECT a.code AS low_code, b.code AS high_code, count(*) AS together
    FROM sold a JOIN sold b USING (store_key, date_key) GROUP BY 1, 2)
SELECT a.code AS code_a, b.code AS code_b, coalesce(together, 0) AS both_days,
       a.total + b.total - both_days AS either_days
FROM totals a JOIN totals b ON a.code < b.code
LEFT JOIN shared ON low_code = a.code AND high_code = b.code"""

YTD_HISTORY = f"""
WITH {MODEL_CTES},
daily AS (
    SELECT category_code, year(full_date) = 2018 AS is_current, date_key % 10000 AS month_day,
           count(DISTINCT store_key) AS stores, sum(extended_amount) AS amount
    FROM sales WHERE year(full_date) >= 2017 GROUP BY ALL),
reached AS (
    SELECT *, month_day <= date_key % 10000 AND is_current AS in_ytd,
           month_day <= date_key % 10000 AND NOT is_current AS in_prior
    FROM daily, days WHERE year(full_date) = 2018)
SELECT full_date AS as_of, category_code,
       (sum(stores) FILTER (in_ytd))::BIGINT AS store_days_ytd,
       (sum(stores) FILTER (in_prior))::BIGINT AS store_days_prior,
       (sum(amount) FILTER (in_ytd))::DOUBLE / store_days_ytd AS per_day_ytd,
       (sum(amount) FILTER (in_prior))::DOUBLE / store_days_prior AS per_day_prior,
       (coalesce(per_day_ytd, 0) - per_day_prior) / nullif(per_day_prior, 0) AS yoy_change
FROM reached GROUP BY 1, 2"""

STORE_DAY_TOTALS = f"""
WITH {MODEL_CTES}
SELECT store_key, date_key, {STORE_DATE} AS store_date, count(*) AS sale_rows,
       count(DISTINCT product_key) AS product_count,
       sum(order_quantity)::BIGINT AS sales_quantity, sum(extended_amount) AS sales_amount
FROM sales GROUP BY 1, 2"""

CUSTOMER_DAYS_BY_BRAND = f"""
SELECT grouping(p_brand) = 1 AS is_total, p_brand,
       {store_days("date_key > 20000000")} AS customer_days_ytd,
       {store_days("date_key < 20000000")} AS customer_days_prior
FROM (
    SELECT p_brand, o_custkey AS store_key, strftime(o_orderdate, '%Y%m%d')::INT AS date_key
    FROM lineitem JOIN part ON p_partkey = l_partkey JOIN orders ON o_orderkey = l_orderkey)
WHERE store_key IS NOT NULL
  AND (date_key BETWEEN 20000101 AND 20001217 OR date_key BETWEEN 19990101 AND 19991217)
GROUP BY ROLLUP (p_brand) HAVING count(*) > 0"""

_COUNTRIES = "countries AS (SELECT country FROM stores UNION SELECT NULL)"

HITS_BY_COLOR_COUNTRY_AND_MONTH = f"""
WITH {MODEL_CTES}, {_COUNTRIES},
kinds AS (
    SELECT color, finished_goods_flag, list(product_key ORDER BY product_key) AS keys
    FROM dim_product GROUP BY ALL),
sold AS (
    SELECT (color, finished_goods_flag, country, month(full_date)) AS cell, {STORE_DAYS} AS days
    FROM sales LEFT JOIN stores USING (store_key) WHERE year(full_date) = 2018 GROUP BY 1)
SELECT color, finished_goods_flag, country, month::INT AS month_number,
       month IN (9, 10, 11) AND set_id IS NOT NULL AS is_hit, days AS store_day_count
FROM (SELECT * FROM kinds LEFT JOIN sets USING (keys), countries, range(1, 13) AS m(month))
LEFT JOIN sold ON cell IS NOT DISTINCT FROM (color, finished_goods_flag, country, month)"""

_COLOR_MATCH = "s.color IS NOT DISTINCT FROM c.color"
_COUNTRY_MATCH = "s.country IS NOT DISTINCT FROM c.country"
_CELL_PREDICATE = f"{_COLOR_MATCH} AND {_COUNTRY_MATCH} AND finished_goods_flag"

MEASURES_WITH_OWN_FILTERS = f"""
WITH {MODEL_CTES}, {_COUNTRIES},
cells AS (SELECT DISTINCT color, country FROM dim_product, countries WHERE finished_goods_flag),
sold AS (
    SELECT * FROM sales LEFT JOIN stores USING (store_key)
    LEFT JOIN territories USING (territory_key) WHERE {YTD})
SELECT c.color, c.country, {amount_per_store_day(_CELL_PREDICATE)} AS amount_per_store_day,
       {amount_per_store_day(f"s.color IN ('Black', 'Grey') AND {_COUNTRY_MATCH} AND finished_goods_flag")}
           AS per_day_greys,
       {amount_per_store_day(f"{_COLOR_MATCH} AND {_COUNTRY_MATCH} AND NOT finished_goods_flag")} AS per_day_unfinished,
       {amount_per_store_day(f"{_COLOR_MATCH} AND s.country = 'Brevonia' AND finished_goods_flag")} AS per_day_home,
       {amount_per_store_day(f"{_CELL_PREDICATE} AND same_store_sales_flag")} AS per_day_same_store,
       {amount_per_store_day(f"{_CELL_PREDICATE} AND territory_group = 'Amber Reach'")} AS per_day_territory
FROM cells AS c, sold AS s GROUP BY 1, 2
HAVING coalesce(amount_per_store_day, per_day_greys, per_day_unfinished, per_day_home) IS NOT NULL
"""
