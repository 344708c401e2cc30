"""False positives from matching product sets on their five signature statistics alone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallystar.functions.keys import content_hash
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.operators.cell_selections import enrich_cells, compute_filter_signatures
from tallystar.operators.joins import lookup, union_by_name
from tallystar.operators.product_sets import (
    SetDefinition,
    build_group_members,
    build_product_sets,
    signature_bridge,
)
from tallystar.plans.cell_log import answer_cells_from_sales
from tallystar.plans.star import Star
from tallystar.session import run_in_parallel, materialize

_NON_PRODUCT_FILTERS = (
    "from_date",
    "to_date",
    "weekdays",
    "store_country",
    "territory_group",
)


def find_false_hits(
    star: Star, cells: DataFrame, definition: SetDefinition
) -> DataFrame:
    """Find logged cells whose five signature statistics collide with a different catalogued set.

    Without the digest, such a cell would resolve to its *matched* products: the union of all sets
    with those statistics. Each row reports store days for both the requested and matched products.
    """
    stats_hash = content_hash(*SIGNATURE_STAT_COLUMNS)
    digest = struct("digest_high", "digest_low")
    sets = materialize(
        build_product_sets(star.products, definition).withColumn(
            "values_id", stats_hash
        ),
        "sets",
    )
    digest_aggs = F.min(digest).alias("low"), F.max(digest).alias("high")
    digest_bounds = sets.groupBy("values_id").agg(*digest_aggs)
    enriched_cells = enrich_cells(cells, star.calendar, star.calendar.ranges())
    filter_signatures = materialize(
        compute_filter_signatures(enriched_cells, star.products), "signed-filters"
    )
    colliding_filters = (
        lookup(
            filter_signatures.withColumn("values_id", stats_hash),
            digest_bounds,
            "values_id",
        )
        .filter((digest != col("low")) | (digest != col("high")))
        .select("filter_id", "values_id", "key_count")
    )
    would_hit = expr(
        "date_range_key IS NOT NULL AND territory_group IS NULL AS would_hit"
    )
    affected_cells = lookup(
        enriched_cells, materialize(colliding_filters, "confused-filters"), "filter_id"
    )
    affected_cells = affected_cells.select(
        *cells.columns, "values_id", "key_count", would_hit
    )
    affected_cells = materialize(affected_cells, "suspect-cells")

    # Use the statistics hash as the product code so a regular filter selects the matched products.
    colliding_sets = sets.join(
        affected_cells.select("values_id").distinct(), "values_id"
    )
    bridge = signature_bridge(
        build_group_members(star.products, definition),
        colliding_sets.withColumn("signature_key", col("values_id")),
    )
    matched_products = materialize(
        bridge.toDF("product_key", "product_code").distinct(), "matched-products"
    )
    rewritten_cells = affected_cells.filter("would_hit").selectExpr(
        "cell_id", *_NON_PRODUCT_FILTERS, "array(values_id) AS product_codes"
    )
    matched_star = replace(
        star, products=union_by_name(matched_products, star.products.limit(0))
    )
    true_days, matched_days = run_in_parallel(
        star.spark,
        lambda: answer_cells_from_sales(star, affected_cells.select(*cells.columns)),
        lambda: answer_cells_from_sales(
            matched_star, union_by_name(rewritten_cells, cells.limit(0))
        ),
    )

    matched_counts = (
        matched_products.groupBy("product_code")
        .count()
        .toDF("values_id", "matched_product_count")
    )
    return (
        lookup(affected_cells, matched_counts, "values_id")
        .join(true_days.toDF("cell_id", "own"), "cell_id", "left")
        .join(matched_days.toDF("cell_id", "matched"), "cell_id", "left")
        .selectExpr(
            "cell_id",
            "key_count AS product_count",
            "matched_product_count",
            "would_hit",
            "coalesce(own, 0) AS true_store_days",
            "coalesce(IF(would_hit, matched, own), 0) AS matched_store_days",
        )
        .selectExpr("*", "matched_store_days - true_store_days AS store_day_error")
    )
