"""Shared DuckDB SQL fragments for the ``_sql`` modules.

The SQL is deliberately independent of the Spark implementation. It uses ``count(DISTINCT ...)``
directly on the sales and compares product sets by their sorted member lists.
"""

YTD = "date_key BETWEEN 20180101 AND 20181217"
PRIOR_YTD = "date_key BETWEEN 20170101 AND 20171217"
STORE_DAYS = "count(DISTINCT (store_key, date_key))"
SIGNATURE = "key_count, key_min, key_max, key_sum, checksum_sum"
CHECKSUM = "((product_key::HUGEINT * product_key % 77) * 100 % 77)::BIGINT"
STORE_DATE = "TRY_CAST(store_key::HUGEINT * 100000000 + date_key AS BIGINT)"

SIGNATURE_AGGREGATES = f"""
    count(*) AS key_count, min(product_key) AS key_min, max(product_key) AS key_max,
    sum(product_key)::DECIMAL(38,0) AS key_sum, sum({CHECKSUM})::BIGINT AS checksum_sum"""

SALES_MEASURES = f"""
    sum(order_quantity)::BIGINT AS sales_quantity, sum(extended_amount) AS sales_amount,
    {STORE_DAYS} AS store_day_count,
    sum(extended_amount)::DOUBLE / {STORE_DAYS} AS amount_per_store_day"""

DAYS = """
days AS (
    SELECT day::DATE AS full_date, strftime(day, '%Y%m%d')::INT AS date_key
    FROM generate_series(DATE '2013-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS t(day))"""

UPDATED_PRODUCTS = """
updated_products AS (
    SELECT * FROM products WHERE product_key NOT IN (SELECT product_key FROM product_updates)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, is_deleted)
    FROM (
        SELECT * FROM product_updates
        QUALIFY row_number() OVER (
            PARTITION BY product_key ORDER BY changed_at DESC, update_id DESC) = 1)
    WHERE NOT is_deleted)"""


def store_days(predicate: str) -> str:
    """Return SQL counting the store days of sales matching ``predicate``, or null if none match."""
    return f"nullif({STORE_DAYS} FILTER ({predicate}), 0)"


def amount_per_store_day(predicate: str) -> str:
    """Return SQL for the amount per store day of sales matching ``predicate``."""
    return (
        f"(sum(extended_amount) FILTER ({predicate}))::DOUBLE / {store_days(predicate)}"
    )


def product_ctes(products_table: str = "products", prefix: str = "") -> str:
    """Return CTEs for ``dim_product``, ``members``, ``product_groups``, ``sets`` and ``bridge``."""
    return f"""
{prefix}dim_product AS (
    SELECT p.* EXCLUDE (subcategory_key),
           coalesce(subcategory_name, 'Unknown') AS subcategory_name,
           coalesce(subcategory_code, 99) AS subcategory_code,
           coalesce(category_name, 'Unknown') AS category_name,
           coalesce(category_code, 99) AS category_code
    FROM {products_table} p
    LEFT JOIN subcategories USING (subcategory_key)
    LEFT JOIN categories USING (category_key)),
{prefix}members AS (
    SELECT g.name || f.suffix AS group_type, g.value AS group_value, product_key
    FROM {prefix}dim_product,
    LATERAL (VALUES
        ('All', '--GrandTotal--'), ('Color', color), ('ModelName', model_name),
        ('ProductSubcategoryCode', subcategory_code::VARCHAR),
        ('ProductSubcategory', subcategory_name),
        ('ProductCategoryCode', category_code::VARCHAR), ('ProductCategory', category_name),
        ('ModelName-Color', concat(model_name, '-', color))) AS g(name, value),
    {FILTERS}),
{prefix}product_groups AS (
    SELECT group_type, group_value, list(product_key ORDER BY product_key) AS keys, {SIGNATURE_AGGREGATES}
    FROM {prefix}members GROUP BY ALL),
{prefix}sets AS MATERIALIZED (
    SELECT row_number() OVER () AS set_id, *
    FROM (SELECT DISTINCT keys, {SIGNATURE} FROM {prefix}product_groups)),
{prefix}bridge AS (SELECT set_id, unnest(keys) AS product_key FROM {prefix}sets)"""


def ranges(date_key_bounds: list[tuple[int, int]], name: str = "ranges") -> str:
    """Return a CTE of the given date ranges and their prior-year equivalents."""
    return f"""
{name} AS (
    SELECT low, high, high::BIGINT * 1000 + count(*) AS date_range_key
    FROM (
        SELECT first_key - back AS low, last_key - back AS high
        FROM (VALUES {", ".join(map(str, date_key_bounds))}) AS s(first_key, last_key),
             (VALUES (0), (10000)) AS b(back))
    JOIN days ON date_key BETWEEN low AND high
    GROUP BY low, high)"""


def december_ranges_cte(as_of_key: int) -> str:
    """Return a CTE of the twelve standard ``ranges`` for an as-of date in December 2018."""
    months = [(20180901, 20180930), (20181001, 20181031), (20181101, 20181130)]
    return ranges(
        [(20180101, as_of_key), (20181201, as_of_key), (20180901, 20181130), *months]
    )


def counts(sales_filter: str = "true", name: str = "counts") -> str:
    """Return a CTE that pre-aggregates store-day counts for sales matching ``sales_filter``."""
    return f"""
{name} AS (
    SELECT store_key, date_range_key, set_id, count(DISTINCT date_key) AS store_day_count
    FROM sales JOIN bridge USING (product_key) JOIN ranges ON date_key BETWEEN low AND high
    WHERE {sales_filter} GROUP BY ALL)"""


FILTERS = """
    LATERAL (VALUES
        ('', true), ('-Greys', color IN ('Black', 'Grey')), ('-FinishedGoods', finished_goods_flag),
        ('-Greys-FinishedGoods', color IN ('Black', 'Grey') AND finished_goods_flag)
    ) AS f(suffix, passes)
    WHERE passes"""

SALES = """
sales AS (
    SELECT * FROM fact_sales JOIN dim_product USING (product_key) JOIN days USING (date_key))"""

YEAR_OVER_YEAR = f"""
    {amount_per_store_day(YTD)} AS per_day_ytd, {amount_per_store_day(PRIOR_YTD)} AS per_day_prior,
    CASE WHEN per_day_ytd IS NOT NULL OR per_day_prior IS NOT NULL
         THEN coalesce(per_day_ytd, 0) - coalesce(per_day_prior, 0) END AS yoy_delta,
    yoy_delta / nullif(per_day_prior, 0) AS yoy_change"""

MODEL_CTES = f"{DAYS}, {product_ctes()}, {december_ranges_cte(20181217)}, {SALES}"
