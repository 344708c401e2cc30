"""Retail model definition: calendar, product sets, hierarchies, measures and loaders."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallystar.functions import formats
from tallystar.functions.arithmetic import blank_subtract, relative_change, safe_divide
from tallystar.operators.calendar import Calendar
from tallystar.operators.dimensions import build_product_dimension
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.measures import Formula, IsHit, Measure, StoreDays, Total
from tallystar.plans.star import Star
from tallystar.sources.folder import Source
from tallystar.sources.schemas import get_source_columns

CALENDAR = Calendar(
    first=date(2013, 1, 1), last=date(2018, 12, 31), as_of=date(2018, 12, 17)
)

# Product groupings, and the filters that users commonly combine with any of them.
_GREYS_PREDICATE = "color IN ('Black', 'Grey')"
PRODUCT_SETS = SetDefinition(
    groupings={
        "All": "'--GrandTotal--'",
        "Color": "color",
        "ModelName": "model_name",
        "ProductSubcategoryCode": "subcategory_code",
        "ProductSubcategory": "subcategory_name",
        "ProductCategoryCode": "category_code",
        "ProductCategory": "category_name",
        "ModelName-Color": "concat(coalesce(model_name, ''), '-', coalesce(color, ''))",
    },
    filters={
        "": "true",
        "-Greys": _GREYS_PREDICATE,
        "-FinishedGoods": "finished_goods_flag",
        "-Greys-FinishedGoods": f"{_GREYS_PREDICATE} AND finished_goods_flag",
    },
)

# Product groups whose signatures are tracked between builds.
MONITORED_GROUPS = SetDefinition({"Color": "color", "ModelName": "model_name"})

HIERARCHIES = {
    "calendar": ("calendar_year", ("month_number", "month_name")),
    "categories": ("category_name", "subcategory_name"),
    "color_models": ("color", "model_name"),
    "store_areas": ("country", "store_zone", "district"),
}

_AMOUNT = Total("extended_amount")
_PER_DAY = Formula(safe_divide, (_AMOUNT, StoreDays()))
_PER_DAY_BOTH_YEARS = (
    _PER_DAY.during(ytd_flag=True),
    _PER_DAY.during(prior_ytd_flag=True),
)

MEASURES: dict[str, Measure] = {
    "sales_quantity": Total("order_quantity"),
    "sales_amount": _AMOUNT,
    "store_day_count": StoreDays(),
    "amount_per_store_day": _PER_DAY,
    "store_days_ytd": StoreDays().during(ytd_flag=True),
    "store_days_prior": StoreDays().during(prior_ytd_flag=True),
    "per_day_ytd": _PER_DAY_BOTH_YEARS[0],
    "per_day_prior": _PER_DAY_BOTH_YEARS[1],
    "yoy_delta": Formula(blank_subtract, _PER_DAY_BOTH_YEARS),
    "yoy_change": Formula(relative_change, _PER_DAY_BOTH_YEARS),
    "is_hit": IsHit(),
}

FORMATS = {
    "sales_quantity": formats.whole_number,
    "sales_amount": formats.currency,
    "store_day_count": formats.whole_number,
    "amount_per_store_day": formats.currency,
    "store_days_ytd": formats.whole_number,
    "store_days_prior": formats.whole_number,
    "per_day_ytd": formats.currency,
    "per_day_prior": formats.currency,
    "yoy_delta": formats.currency,
    "yoy_change": formats.fraction,
    "is_hit": formats.true_or_false,
    "full_date": formats.short_date,
}

SALES_MEASURES = (
    "sales_quantity",
    "sales_amount",
    "store_day_count",
    "amount_per_store_day",
)
YOY_MEASURES = ("per_day_ytd", "per_day_prior", "yoy_delta", "yoy_change")

PRODUCT_TABLES = ("products", "subcategories", "categories")
BUILD_TABLES = ("fact_sales", *PRODUCT_TABLES)


def measures(*names: str) -> dict[str, Measure]:
    """Return the named standard measures as a mapping for use in a report."""
    return {name: MEASURES[name] for name in names}


def load_products(source: Source, products: DataFrame | None = None) -> DataFrame:
    """Build the product dimension from ``source``, optionally overriding its ``products`` table."""
    products = source.table("products") if products is None else products
    return build_product_dimension(
        products, source.table("subcategories"), source.table("categories")
    )


def load_product_star(source: Source, calendar: Calendar = CALENDAR) -> Star:
    """Load the subset of the star schema that a build needs: sales, calendar and products."""
    return Star(source.table("fact_sales"), calendar, load_products(source))


def load_star(
    source: Source,
    columns: Collection[str] | None = None,
    calendar: Calendar = CALENDAR,
) -> Star:
    """Load the star schema. Given ``columns``, skip optional tables that provide none of them."""

    def read_if_needed(name: str, *parent_tables: str) -> DataFrame | None:
        available = {
            column
            for table in (name, *parent_tables)
            for column in get_source_columns(table)
        }
        return (
            source.table(name)
            if columns is None or available.intersection(columns)
            else None
        )

    products = build_product_dimension(
        source.table("products"),
        read_if_needed("subcategories", "categories"),
        read_if_needed("categories"),
    )
    return Star(
        source.table("fact_sales"),
        calendar,
        products,
        read_if_needed("stores"),
        read_if_needed("territories"),
    )
