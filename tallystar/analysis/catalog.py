"""Product set catalog diagnostics. These read only the product dimension, never sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tallystar.functions.signatures import SIGNATURE_COLUMNS, SIGNATURE_STAT_COLUMNS
from tallystar.operators.product_sets import (
    SetDefinition,
    build_group_members,
    compute_group_signatures,
    build_product_sets,
    signature_bridge,
)
from tallystar.session import materialize


def summarize_compression(products: DataFrame, definition: SetDefinition) -> DataFrame:
    """Return one row comparing group and member counts before and after set deduplication."""
    groups = compute_group_signatures(build_group_members(products, definition))
    return (
        groups.groupBy(*SIGNATURE_COLUMNS)
        .agg(count("*").alias("equal_groups"))
        .selectExpr(
            "coalesce(sum(equal_groups), 0) AS group_count",
            "count(*) AS set_count",
            "coalesce(sum(equal_groups * key_count), 0) AS group_member_rows",
            "coalesce(sum(key_count), 0) AS bridge_rows",
            "try_divide(sum(equal_groups), count(*)) AS groups_per_set",
        )
    )


def get_set_provenance(products: DataFrame, definition: SetDefinition) -> DataFrame:
    """Return every ``group_type`` that yields each set, ordered by signature."""
    groups = compute_group_signatures(build_group_members(products, definition))
    return groups.select("group_type", *SIGNATURE_STAT_COLUMNS).orderBy(
        *SIGNATURE_STAT_COLUMNS
    )


def find_signature_collisions(
    products: DataFrame, definition: SetDefinition
) -> DataFrame:
    """Find collisions on the five signature statistics, with set and distinct product counts."""
    sets = materialize(build_product_sets(products, definition), "sets")
    collisions = (
        sets.groupBy(*SIGNATURE_STAT_COLUMNS)
        .agg(
            count("*").alias("set_count"), F.min("signature_key").alias("signature_key")
        )
        .filter("set_count > 1")
    )
    colliding_sets = sets.drop("signature_key").join(
        collisions, list(SIGNATURE_STAT_COLUMNS)
    )
    union_sizes = (
        signature_bridge(build_group_members(products, definition), colliding_sets)
        .groupBy("signature_key")
        .agg(count_distinct("product_key").alias("union_size"))
    )
    return collisions.join(union_sizes, "signature_key").select(
        *SIGNATURE_STAT_COLUMNS, "set_count", "union_size"
    )


def diff_product_sets(
    before: DataFrame, after: DataFrame, definition: SetDefinition
) -> DataFrame:
    """Return the sets ``added`` or ``removed`` between two versions of the product dimension."""

    def tag_signatures(products: DataFrame, is_after: bool) -> DataFrame:
        groups = compute_group_signatures(build_group_members(products, definition))
        return groups.select(*SIGNATURE_COLUMNS, lit(is_after).alias("is_after"))

    return (
        tag_signatures(before, is_after=False)
        .unionByName(tag_signatures(after, is_after=True))
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(
            expr("bool_or(is_after) AS after"), expr("bool_or(NOT is_after) AS before")
        )
        .filter("after <> before")
        .selectExpr(
            "IF(after, 'added', 'removed') AS set_status", *SIGNATURE_STAT_COLUMNS
        )
    )
