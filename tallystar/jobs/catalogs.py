"""Jobs that write the three catalog tables: product sets, their bridge table, and date ranges."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallystar.operators import product_sets
from tallystar.operators.calendar import Calendar
from tallystar.operators.joins import union_by_name
from tallystar.operators.preaggregate import preaggregate, product_days
from tallystar.operators.product_sets import SetDefinition
from tallystar.operators.validation import require_unique
from tallystar.plans.build import Catalogs
from tallystar.session import run_in_parallel, create_local_df
from tallystar.sources.schemas import MODEL_SCHEMAS
from tallystar.sources.statistics import analyze_keys
from tallystar.sources.warehouse import Draft, Warehouse


def stage_signature_catalog(draft: Draft, sets: DataFrame) -> DataFrame:
    """Overwrite the signature catalog with ``sets`` and validate that its keys are unique."""
    table_name = "signature_catalog"
    catalog = draft.write(
        table_name, product_sets.signature_catalog(sets), MODEL_SCHEMAS[table_name]
    )
    require_unique((catalog, table_name, "signature_key"))
    return catalog


def stage_product_sets(
    draft: Draft,
    products: DataFrame,
    definition: SetDefinition,
    sets: DataFrame | None = None,
) -> None:
    """Overwrite the signature catalog, then its bridge in evenly sized files sorted by product.

    Pass ``sets`` to store the definition's sets under preassigned keys instead of new ones.
    """
    sets = (
        product_sets.build_product_sets(products, definition) if sets is None else sets
    )
    catalog = stage_signature_catalog(draft, sets)
    bridge = (
        product_sets.signature_bridge(
            product_sets.build_group_members(products, definition), catalog
        )
        .hint("rebalance", "product_key")
        .sortWithinPartitions("product_key")
    )
    draft.write("signature_bridge", bridge, MODEL_SCHEMAS["signature_bridge"])
    draft.properties["definition"] = asdict(definition)


def stage_range_catalog(draft: Draft, calendar: Calendar) -> None:
    """Overwrite the range catalog with the date ranges for the calendar's reporting date."""
    if not calendar.first <= calendar.as_of <= calendar.last:
        raise ValueError(
            f"extend the calendar to include the reporting day {calendar.as_of}"
        )
    table_name = "range_catalog"
    ranges = draft.write(
        table_name,
        calendar.range_catalog(draft.spark).coalesce(1),
        MODEL_SCHEMAS[table_name],
    )
    require_unique((ranges, table_name, "date_range_key"))
    draft.properties["calendar"] = calendar.to_record()


def build_catalogs(
    warehouse: Warehouse,
    products: DataFrame,
    definition: SetDefinition,
    calendar: Calendar,
) -> Catalogs:
    """Rebuild and publish only the three catalog tables, with statistics for the bridge table."""
    draft = warehouse.latest().draft()
    if "preaggregate" in draft.tables:
        raise ValueError(
            "new catalogs would not match the counts stored here; rebuild instead"
        )
    run_in_parallel(
        draft.spark,
        lambda: stage_product_sets(draft, products, definition),
        lambda: stage_range_catalog(draft, calendar),
    )
    analyze_keys(draft, "signature_bridge", ["product_key", "signature_key"])
    return Catalogs(draft.publish())


def compute_control_totals(catalogs: Catalogs) -> DataFrame:
    """Return a row count and one column's sum per catalog table, for reconciling runs."""
    control_columns = {
        "signature_catalog": "key_count",
        "signature_bridge": "product_key",
        "range_catalog": "date_range_key",
    }
    totals = [
        catalogs.version.read(table_name).select(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            expr(f"coalesce(sum(CAST({column} AS DECIMAL(28,0))), 0) AS control_total"),
        )
        for table_name, column in control_columns.items()
    ]
    return union_by_name(*totals)


def count_range(catalogs: Catalogs, sales: DataFrame, range_name: str) -> DataFrame:
    """Compute the pre-aggregate for one catalog range; the result is empty for an unknown name."""
    date_range = catalogs.named_ranges().get(range_name)
    if date_range is None:
        return create_local_df(sales.sparkSession, [], MODEL_SCHEMAS["preaggregate"])
    return preaggregate(
        product_days(sales, [date_range]), catalogs.bridge, [date_range]
    )
