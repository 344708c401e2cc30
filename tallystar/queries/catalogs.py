"""Queries that build the product set catalog and report diagnostics on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar import retail
from tallystar.analysis import catalog as diagnostics
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.jobs import catalogs
from tallystar.operators.product_sets import (
    GROUP_COLUMNS,
    build_group_members,
    compute_group_signatures,
    build_product_sets,
)
from tallystar.operators.product_updates import apply_updates
from tallystar.plans.build import Catalogs
from tallystar.queries.workspace import create_warehouse
from tallystar.retail import CALENDAR, PRODUCT_SETS
from tallystar.sources.folder import Source


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products denormalized with their subcategory and category."""
    return retail.load_products(Source(spark, source_dir))


def product_group_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the members of each product group, across eight groupings and four filters."""
    return build_group_members(product_dimension(spark, source_dir), PRODUCT_SETS)


def product_group_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five signature statistics for each product group."""
    signatures = compute_group_signatures(product_group_members(spark, source_dir))
    return signatures.select(*GROUP_COLUMNS, *SIGNATURE_STAT_COLUMNS)


def signature_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the catalog of distinct product sets and return the published rows."""
    draft = create_warehouse(spark).latest().draft()
    product_sets = build_product_sets(
        product_dimension(spark, source_dir), PRODUCT_SETS
    )
    catalogs.stage_signature_catalog(draft, product_sets)
    return Catalogs(draft.publish()).catalog.select(
        "signature_key", *SIGNATURE_STAT_COLUMNS
    )


def signature_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the catalog and bridge tables and return each set's members with its signature."""
    draft = create_warehouse(spark).latest().draft()
    catalogs.stage_product_sets(
        draft, product_dimension(spark, source_dir), PRODUCT_SETS
    )
    published = Catalogs(draft.publish())
    members = published.with_signatures(published.bridge)
    return members.select("product_key", "signature_key", *SIGNATURE_STAT_COLUMNS)


def build_catalogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all three catalog tables and return their control totals."""
    products = product_dimension(spark, source_dir)
    published = catalogs.build_catalogs(
        create_warehouse(spark), products, PRODUCT_SETS, CALENDAR
    )
    return catalogs.compute_control_totals(published)


def catalog_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how much deduplicating product groups shrinks the catalog and bridge tables."""
    return diagnostics.summarize_compression(
        product_dimension(spark, source_dir), PRODUCT_SETS
    )


def signature_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the groupings and filters that produce each product set."""
    return diagnostics.get_set_provenance(
        product_dimension(spark, source_dir), PRODUCT_SETS
    )


def signature_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find signatures shared by distinct sets, which would match falsely without the digest."""
    return diagnostics.find_signature_collisions(
        product_dimension(spark, source_dir), PRODUCT_SETS
    )


def catalog_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sets that pending product updates will add to or remove from the catalog."""
    source = Source(spark, source_dir)
    updated_products = apply_updates(
        source.table("products"), source.table("product_updates")
    )
    before = retail.load_products(source)
    after = retail.load_products(source, updated_products)
    return diagnostics.diff_product_sets(before, after, PRODUCT_SETS)
