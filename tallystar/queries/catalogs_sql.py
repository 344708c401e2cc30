"""DuckDB reference queries for :mod:`tallystar.queries.catalogs`."""

from tallystar.queries.shared_sql import (
    CHECKSUM,
    MODEL_CTES,
    SIGNATURE,
    UPDATED_PRODUCTS,
    product_ctes,
)

PRODUCT_DIMENSION = (
    f"WITH {MODEL_CTES} SELECT *, {CHECKSUM} AS key_checksum FROM dim_product"
)

GROUP_MEMBERS = f"WITH {MODEL_CTES} SELECT * FROM members"

GROUP_SIGNATURES = (
    f"WITH {MODEL_CTES} SELECT group_type, group_value, {SIGNATURE} FROM product_groups"
)

# Surrogate key assignment is arbitrary, so the next two queries omit signature_key.
CATALOG_WITHOUT_KEYS = f"""
WITH {MODEL_CTES} SELECT {SIGNATURE} FROM sets UNION ALL BY NAME SELECT NULL AS key_count"""

BRIDGE_WITHOUT_KEYS = (
    f"WITH {MODEL_CTES} SELECT unnest(keys) AS product_key, {SIGNATURE} FROM sets"
)

CONTROL_TOTALS = f"""
WITH {MODEL_CTES}
SELECT 'signature_catalog' AS table_name, count(*) + 1 AS row_count,
       coalesce(sum(key_count), 0)::DECIMAL(38,0) AS control_total FROM sets
UNION ALL
SELECT 'signature_bridge', count(*), coalesce(sum(product_key), 0)::DECIMAL(38,0) FROM bridge
UNION ALL
SELECT 'range_catalog', count(*), sum(date_range_key)::DECIMAL(38,0) FROM ranges"""

COMPRESSION = f"""
WITH {MODEL_CTES}
SELECT group_count, set_count, group_member_rows, bridge_rows,
       group_count / nullif(set_count, 0) AS groups_per_set
FROM (SELECT count(*) AS group_count FROM product_groups), (SELECT count(*) AS set_count FROM sets),
     (SELECT count(*) AS group_member_rows FROM members),
     (SELECT count(*) AS bridge_rows FROM bridge)"""

PROVENANCE = f"""
WITH {MODEL_CTES}
SELECT group_type, {SIGNATURE}
FROM (SELECT DISTINCT * EXCLUDE (group_value) FROM product_groups) ORDER BY {SIGNATURE}"""

COLLISIONS = f"""
WITH {MODEL_CTES}
SELECT {SIGNATURE}, count(DISTINCT set_id) AS set_count, count(DISTINCT product_key) AS union_size
FROM sets JOIN bridge USING (set_id) GROUP BY ALL HAVING set_count > 1"""

CHANGED_SETS = f"""
WITH {MODEL_CTES}, {UPDATED_PRODUCTS}, {product_ctes("updated_products", "new_")}
SELECT 'added' AS set_status, {SIGNATURE} FROM new_sets ANTI JOIN sets USING (keys)
UNION ALL
SELECT 'removed', {SIGNATURE} FROM sets ANTI JOIN new_sets USING (keys)"""
