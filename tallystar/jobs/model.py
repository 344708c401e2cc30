"""End-to-end jobs that load the retail model from a source folder into a published warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallystar import retail
from tallystar.jobs.loading import SALES_TABLES, append_sales, clear_sales, stage_sales
from tallystar.jobs.maintenance import (
    ChangedSalesError,
    stage_merge,
    stage_ranges,
    stage_sets,
)
from tallystar.jobs.rebuild import rebuild, record_coverage, stage_counts, stage_inputs
from tallystar.operators.calendar import Calendar
from tallystar.operators.joins import union_by_name
from tallystar.operators.product_sets import SetDefinition
from tallystar.operators.product_updates import apply_updates
from tallystar.operators.validation import require_unique
from tallystar.plans.answer import answer
from tallystar.plans.build import Build
from tallystar.plans.coverage import Coverage
from tallystar.plans.report import Report
from tallystar.plans.star import Star
from tallystar.session import run_in_parallel, materialize
from tallystar.sources.database import Database
from tallystar.sources.folder import Source
from tallystar.sources.frames import Frames
from tallystar.sources.schemas import MODEL_SCHEMAS, SOURCE_SCHEMAS, conform_to_schema
from tallystar.sources.warehouse import Draft, Version, Warehouse

SOURCE_TABLES = (*retail.BUILD_TABLES, "stores", "territories")
DIMENSION_TABLES = ("date", "product", "store", "territory")

# Reconciliation columns per model table: (numeric column to sum, text whose length is summed).
_CONTROL_COLUMNS = {
    "date": ("date_key", "''"),
    "product": ("product_key", "product_name"),
    "store": ("store_key", "country"),
    "territory": ("territory_key", "territory_region"),
    "sales": ("extended_amount", "''"),
    "range_catalog": ("date_range_key", "''"),
    "signature_catalog": ("key_count", "''"),
    "preaggregate": ("store_day_count", "''"),
}
MODEL_TABLES = tuple(_CONTROL_COLUMNS)

CATEGORY_REPORT = Report(
    retail.measures(*retail.SALES_MEASURES, *retail.YOY_MEASURES),
    by=retail.HIERARCHIES["categories"],
)


def rebuild_from_source(
    source: Source,
    warehouse: Warehouse,
    calendar: Calendar = retail.CALENDAR,
    definition: SetDefinition = retail.PRODUCT_SETS,
    ranges_per_step: int | None = None,
) -> Build:
    """Run the nightly job: validate source schemas, then rebuild the catalogs and pre-aggregate."""
    source.verify(*retail.BUILD_TABLES)
    star = retail.load_product_star(source, calendar)
    return rebuild(warehouse, star, definition, ranges_per_step)


def build_and_report(
    source: Source,
    warehouse: Warehouse,
    calendar: Calendar = retail.CALENDAR,
    definition: SetDefinition = retail.PRODUCT_SETS,
    report: Report = CATEGORY_REPORT,
) -> DataFrame:
    """Rebuild, run ``report`` on the new build, and publish the result as the ``report`` table."""
    build = rebuild_from_source(source, warehouse, calendar, definition)
    star = retail.load_star(source, report.columns, calendar)
    return warehouse.publish_table("report", answer(star, report, build))


def process_model(
    source: Source | Frames,
    warehouse: Warehouse,
    calendar: Calendar = retail.CALENDAR,
    definition: SetDefinition = retail.PRODUCT_SETS,
) -> Build:
    """Load all model tables. Nothing is published if a column is missing or a key is duplicated."""
    source.verify(*SOURCE_TABLES)
    source_star = retail.load_star(source, calendar=calendar)
    draft = warehouse.latest().draft()
    source_coverage, *_ = run_in_parallel(
        source.spark,
        partial(Coverage.of, source_star.sales),
        partial(stage_sales, draft, source, calendar),
        partial(_stage_dimensions, draft, source_star),
    )
    stage_inputs(
        draft, Star(_read_all_sales(draft), calendar, draft.read("product")), definition
    )
    stage_counts(draft, calendar.ranges(), draft.read("product_days"))
    return _publish_model(draft, source_coverage)


def load_model_from_database(
    database: Database,
    queries: Mapping[str, str],
    warehouse: Warehouse,
    partition_columns: Mapping[str, str] | None = None,
    calendar: Calendar = retail.CALENDAR,
) -> Build:
    """Run :func:`process_model` on a SQL database, given a query for each of ``SOURCE_TABLES``.

    Each query runs once and is materialized in the shared folder, so all model tables are built
    from the same rows even if the database changes. ``partition_columns`` maps large tables to the
    column used to partition their reads.
    """

    def extract_table(name: str) -> DataFrame:
        df = database.read(
            warehouse.spark, queries[name], (partition_columns or {}).get(name)
        )
        return materialize(conform_to_schema(df, SOURCE_SCHEMAS[name]), name)

    tables = run_in_parallel(
        warehouse.spark, *(partial(extract_table, name) for name in SOURCE_TABLES)
    )
    source = Frames(warehouse.spark, dict(zip(SOURCE_TABLES, tables)))
    return process_model(source, warehouse, calendar)


def update_model(source: Source | Frames, warehouse: Warehouse, as_of: date) -> Build:
    """Run the nightly incremental update: apply new loads, product changes and the reporting day.

    Only loads missing from the model are read from the source. Rejected sales are accepted once
    their product exists in the dimension. Accepted sales are rewritten only if a product was
    removed, in order to reject its sales. All changes are published atomically; if there are none,
    no version is published.
    """
    source.verify(*SOURCE_TABLES, "product_updates")
    build = Build.latest(warehouse)
    updated_products = apply_updates(
        source.table("products"), source.table("product_updates")
    )
    source_star = retail.load_star(source, calendar=build.calendar.on(as_of))
    source_star = replace(
        source_star, products=retail.load_products(source, updated_products)
    )
    source_coverage = Coverage(**build.version.properties["loads"])
    if source_coverage.days_added(source_star.sales, []) is None:
        raise ChangedSalesError(
            "earlier loads have changed at the source; process the model again"
        )

    draft = build.version.draft()
    new_sales = source_coverage.newer(source_star.sales)
    _stage_dimensions(draft, source_star)
    if new_sales.isEmpty() and _dimensions_equal(draft, build.version):
        return build

    products = draft.read("product")
    removed_products = build.version.read("product").join(
        products, "product_key", "left_anti"
    )
    affected_tables = ["rejected_sales"] if removed_products.isEmpty() else SALES_TABLES
    sales_to_validate = union_by_name(new_sales, *map(draft.read, affected_tables))
    clear_sales(draft, affected_tables)
    append_sales(draft, sales_to_validate, products, source_star.calendar)
    stage_ranges(draft, _read_all_sales(draft), source_star.calendar)
    stage_sets(draft, products, build.definition)
    stage_merge(draft, new_sales)
    return _publish_model(draft, source_coverage.extended_to(source_star.sales))


def open_model(version: Version) -> Star:
    """Return the star schema published by :func:`process_model`."""
    sales, *dimensions = (
        version.read(name) for name in ("sales", "product", "store", "territory")
    )
    return Star(sales, Build(version).calendar, *dimensions)


def build_load_report(version: Version) -> DataFrame:
    """Return the loaded and rejected row counts for each model table."""

    def count_rows(name: str, table_name: str, column: str) -> DataFrame:
        row_count = count("*").alias(column)
        return version.read(name).select(lit(table_name).alias("table_name"), row_count)

    counts = union_by_name(
        *(count_rows(name, name, "row_count") for name in MODEL_TABLES),
        count_rows("rejected_sales", "sales", "rejected_rows"),
    )
    return counts.groupBy("table_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("coalesce(sum(rejected_rows), 0) AS rejected_rows"),
    )


def build_reconciliation_report(version: Version) -> DataFrame:
    """Extend :func:`build_load_report` with a ``control_total`` and ``text_length`` per table."""

    def compute_totals(name: str, numeric_column: str, text_expr: str) -> DataFrame:
        return version.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"coalesce(sum(CAST({numeric_column} AS DECIMAL(28,4))), 0) AS control_total",
            f"coalesce(sum(length({text_expr})), 0) AS text_length",
        )

    totals = union_by_name(
        *(compute_totals(name, *columns) for name, columns in _CONTROL_COLUMNS.items())
    )
    return build_load_report(version).join(totals, "table_name")


def _stage_dimensions(draft: Draft, star: Star) -> None:
    dimensions = (star.days.coalesce(1), star.products, star.stores, star.territories)
    writes = (
        partial(draft.write, name, df, MODEL_SCHEMAS[name])
        for name, df in zip(DIMENSION_TABLES, dimensions)
    )
    run_in_parallel(draft.spark, *writes)
    require_unique(
        *((draft.read(name), name, f"{name}_key") for name in DIMENSION_TABLES)
    )


def _dimensions_equal(left: Version, right: Version) -> bool:
    pairs = [(left.read(name), right.read(name)) for name in DIMENSION_TABLES]
    return all(a.exceptAll(b).union(b.exceptAll(a)).isEmpty() for a, b in pairs)


def _read_all_sales(draft: Draft) -> DataFrame:
    """Read both accepted and rejected sales.

    Sales of unknown products do not affect the counts yet, but a later update may add the products.
    """
    return union_by_name(*map(draft.read, SALES_TABLES))


def _publish_model(draft: Draft, source_coverage: Coverage) -> Build:
    """Record the ingested source loads and the sales covered by the counts, then publish."""
    draft.properties["loads"] = asdict(source_coverage)
    record_coverage(
        draft, dict.fromkeys(Build(draft).ranges, Coverage.of(draft.read("sales")))
    )
    return Build(draft.publish())
