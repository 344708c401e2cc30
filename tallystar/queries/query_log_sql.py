"""DuckDB reference queries for :mod:`tallystar.queries.query_log`.

Cell filters are evaluated by cross joining the cells with the calendar and with the products.
"""

from tallystar.queries.shared_sql import MODEL_CTES, SIGNATURE_AGGREGATES, SIGNATURE

_DATE_PREDICATE = """
    (from_date IS NULL OR full_date >= from_date) AND (to_date IS NULL OR full_date <= to_date)
    AND (weekdays IS NULL OR list_contains(weekdays, dayofweek(full_date) + 1))"""

_CELLS = f"""
{MODEL_CTES},
cell_days AS (
    SELECT cell_id, count(*) AS day_count, min(date_key) AS min_date_key,
           max(date_key) AS max_date_key,
           IF(max(full_date) - min(full_date) + 1 = day_count AND day_count < 1000,
              max_date_key::BIGINT * 1000 + day_count, NULL) AS span_key
    FROM report_cells, days WHERE {_DATE_PREDICATE} GROUP BY 1),
cell_products AS (
    SELECT cell_id, product_key
    FROM report_cells AS c, dim_product AS p
    WHERE (category_codes IS NULL OR list_contains(category_codes, category_code))
      AND (subcategory_codes IS NULL OR list_contains(subcategory_codes, subcategory_code))
      AND (colors IS NULL OR list_contains(colors, color))
      AND (model_names IS NULL OR list_contains(model_names, model_name))
      AND (product_lines IS NULL OR list_contains(product_lines, product_line))
      AND (product_codes IS NULL OR list_contains(product_codes, product_code))
      AND (c.finished_goods_flag IS NULL OR c.finished_goods_flag = p.finished_goods_flag)),
cell_sets AS (
    SELECT cell_id, list(product_key ORDER BY product_key) AS keys, {SIGNATURE_AGGREGATES}
    FROM cell_products GROUP BY 1),
cells AS (
    SELECT *, keys IS NULL OR set_id IS NOT NULL AS is_catalogued,
           CASE WHEN date_range_key IS NULL THEN 'dates' WHEN NOT is_catalogued THEN 'products'
                WHEN territory_group IS NOT NULL THEN 'territory' END AS miss_reason
    FROM report_cells
    LEFT JOIN cell_days USING (cell_id) LEFT JOIN cell_sets USING (cell_id)
    LEFT JOIN (SELECT keys, set_id FROM sets) USING (keys)
    LEFT JOIN ranges ON date_range_key = span_key)"""

CELL_RANGES = f"""
WITH {_CELLS}
SELECT cell_id, coalesce(day_count, 0) AS day_count, min_date_key, max_date_key, date_range_key
FROM cells"""

CELL_SETS = f"WITH {_CELLS} SELECT cell_id, {SIGNATURE}, is_catalogued FROM cells"

CELL_HITS = f"WITH {_CELLS} SELECT cell_id, miss_reason IS NULL AS is_hit, miss_reason FROM cells"

CELL_SELECTIONS = f"""
WITH {_CELLS}
SELECT cell_id, keys, is_catalogued, span_key, date_range_key, territory_group FROM cells"""

CELL_STORE_DAYS = f"""
WITH {_CELLS},
examples AS (
    SELECT *, min(cell_id) OVER (
        PARTITION BY from_date, to_date, weekdays, category_codes, subcategory_codes, colors,
            model_names, product_lines, product_codes, finished_goods_flag, store_country,
            territory_group) AS example_id
    FROM report_cells),
asked AS MATERIALIZED (
    SELECT example_id, product_key, from_date, to_date, weekdays, store_country,
           territory_group AS wanted_group
    FROM examples JOIN cell_products USING (cell_id) WHERE cell_id = example_id),
sold AS MATERIALIZED (
    SELECT DISTINCT product_key, store_key, full_date, country, territory_group
    FROM sales LEFT JOIN stores USING (store_key) LEFT JOIN territories USING (territory_key)),
answers AS (
    SELECT example_id, count(*) AS store_day_count
    FROM (
        SELECT DISTINCT example_id, store_key, full_date
        FROM asked JOIN sold USING (product_key)
        WHERE {_DATE_PREDICATE}
          AND (store_country IS NULL OR store_country = country)
          AND (wanted_group IS NULL OR wanted_group = territory_group))
    GROUP BY 1)
SELECT cell_id, store_day_count FROM examples LEFT JOIN answers USING (example_id)"""

MISSES_PER_REPORT = f"""
WITH {_CELLS}
SELECT report_name, count(*) AS cell_count, count(*) - count(miss_reason) AS hit_count,
       count(miss_reason) AS miss_count,
       coalesce(sum(duration_ms) FILTER (miss_reason IS NOT NULL), 0)::BIGINT AS miss_ms
FROM cells GROUP BY 1"""

MISSES_PER_HOUR = f"""
WITH {_CELLS}
SELECT asked_at::DATE AS asked_date, hour(asked_at)::INT AS asked_hour, count(*) AS cell_count,
       count(miss_reason) AS miss_count
FROM cells GROUP BY 1, 2"""

SET_USAGE = f"""
WITH {_CELLS}
SELECT {SIGNATURE}, count(asked_at) AS cell_count, max(asked_at)::DATE AS last_asked
FROM sets LEFT JOIN (SELECT set_id, asked_at FROM cells) USING (set_id)
GROUP BY set_id, {SIGNATURE}"""

REQUESTED_SETS = f"""
WITH {_CELLS}
SELECT min(cell_id) AS first_cell_id, len(keys) AS product_count, count(*) AS cell_count,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM cells WHERE NOT is_catalogued GROUP BY keys HAVING count(*) >= 2"""

REQUESTED_RANGES = f"""
WITH {_CELLS}
SELECT span_key AS date_range_key, min_date_key, max_date_key, count(*) AS cell_count,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms,
       (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS demand_rank
FROM cells WHERE span_key IS NOT NULL AND cells.date_range_key IS NULL GROUP BY 1, 2, 3"""

FALSE_HITS = f"""
WITH {_CELLS},
suspects AS MATERIALIZED (
    SELECT cell_id, list_distinct(flatten(list(sets.keys))) AS matched_keys
    FROM cell_sets JOIN sets USING ({SIGNATURE})
    GROUP BY 1 HAVING bool_or(sets.keys <> cell_sets.keys)),
sold AS (
    SELECT product_key, store_key, full_date, country, territory_group AS sold_in
    FROM sales LEFT JOIN stores USING (store_key) LEFT JOIN territories USING (territory_key)),
asked AS MATERIALIZED (
    SELECT *, unnest(keys || matched_keys) AS product_key FROM cells JOIN suspects USING (cell_id)),
counted AS (
    SELECT cell_id,
           count(DISTINCT (store_key, full_date)) FILTER (product_key IN keys) AS own,
           count(DISTINCT (store_key, full_date)) FILTER (product_key IN matched_keys) AS matched
    FROM asked JOIN sold USING (product_key)
    WHERE {_DATE_PREDICATE} AND (store_country IS NULL OR store_country = country)
      AND (territory_group IS NULL OR territory_group = sold_in)
    GROUP BY 1)
SELECT cell_id, key_count AS product_count, len(matched_keys) AS matched_product_count,
       date_range_key IS NOT NULL AND territory_group IS NULL AS would_hit,
       coalesce(own, 0) AS true_store_days,
       coalesce(IF(would_hit, matched, own), 0) AS matched_store_days,
       matched_store_days - true_store_days AS store_day_error
FROM cells JOIN suspects USING (cell_id) LEFT JOIN counted USING (cell_id)"""
