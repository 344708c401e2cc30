"""Query routing: determine which report cells can be served from the pre-aggregate.

A cell is a *hit* if its selected days equal a stored range and its selected products equal a set
in the catalog. Matching depends only on the selected members, not on how the filter was written.
Counts are stored per store and are additive across stores, so any grouping or filter by store is
supported. They have no territory or sale-level detail, so grouping or filtering by either makes
every cell a *miss*.

Days and products are matched separately, so their cross product is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tallystar.functions.signatures import SIGNATURE_COLUMNS, signature_aggregates
from tallystar.operators.calendar import DateRange
from tallystar.operators.joins import join_in_one_task, join_null_safe, lookup
from tallystar.operators.layout import fits_broadcast
from tallystar.plans.build import Build
from tallystar.plans.date_cells import DateCells, match_dates
from tallystar.plans.report import Report, build_filter_condition
from tallystar.plans.star import TableRole, Star
from tallystar.session import create_local_df, materialize

# Maximum number of product cells to inline in the query plan. Larger results are materialized.
MAX_INLINE_CELLS = 2000


@dataclass(frozen=True)
class ProductCells:
    """A report's product selections, matched against the catalog.

    Attributes:
        columns: The product grouping columns.
        members: One row per ``depth``, cell and selected product (``member_key``).
        matches: The matched ``signature_key`` for each ``depth`` and cell; null for a miss.
        signature_keys: The matched keys, if there are few enough to use as a scan filter.
    """

    columns: list[str]
    members: DataFrame
    matches: DataFrame
    any_hit: bool
    any_miss: bool
    signature_keys: list[int] | None

    @property
    def joinable_matches(self) -> DataFrame:
        """The ``matches`` DataFrame, with a broadcast hint if it is known to be small."""
        return self.matches if self.signature_keys is None else broadcast(self.matches)

    def missed_products(self) -> DataFrame:
        """Return the distinct keys of the products in a missed cell at any depth."""
        cell_key = struct("depth", *self.columns).alias("cell")
        misses = self.matches.filter("signature_key IS NULL").select(cell_key)
        members = lookup(
            self.members.select(cell_key, "member_key"), misses, "cell", "left_semi"
        )
        return members.selectExpr("member_key AS product_key").distinct()


@dataclass(frozen=True)
class Routes:
    """Date and product routing for a report. ``products`` is None when no cell can hit."""

    dates: DateCells
    products: ProductCells | None = None

    @property
    def some_products_miss(self) -> bool:
        """Whether the product cells include both hits and misses."""
        return self.products is not None and self.products.any_miss

    def mark_hits(self, cells: DataFrame, column: str) -> DataFrame:
        """Add ``column``, a bitmask of the periods in which each cell is a hit."""
        dates, products = self.dates, self.products
        if dates.columns and dates.hits:
            date_groups = broadcast(
                dates.heading_table().withColumnRenamed("hit_periods", column)
            )
            cells = join_null_safe(cells, date_groups, ["depth", *dates.columns])
        else:
            period_mask = sum({period for _, period in dates.hits})
            cells = cells.selectExpr("*", f"{period_mask}L AS {column}")
        if not self.some_products_miss:
            return cells
        cells = join_null_safe(
            cells, products.joinable_matches, ["depth", *products.columns]
        )
        flagged_cells = cells.withColumn(
            column, expr(f"nvl2(signature_key, {column}, 0)")
        )
        return flagged_cells.drop("signature_key")


def route_report(
    star: Star, report: Report, build: Build | None, ranges: Sequence[DateRange]
) -> Routes:
    """Match report cells against a build's catalog and the given ``ranges``, without reading sales."""
    roles = {star.role(column) for column in report.columns}
    can_hit = roles <= {TableRole.DATE, TableRole.PRODUCT, TableRole.STORE}
    dates = match_dates(star, report, ranges if can_hit else [])
    if not dates.hits:
        return Routes(dates)
    products = match_products(star, report, build.catalog)
    if products.any_miss and not products.any_hit:
        return Routes(replace(dates, ranges=[]))
    return Routes(dates, products)


def match_products(star: Star, report: Report, catalog: DataFrame) -> ProductCells:
    """Compute the signature of each cell's products, sold or not, and look it up in the catalog."""
    columns = star.columns_of(TableRole.PRODUCT, report.group_columns)
    selected_products = star.products.filter(
        build_filter_condition(
            report.filters, star.columns_of(TableRole.PRODUCT, report.filters)
        )
    )
    members = report.at_every_depth(
        selected_products.selectExpr("product_key AS member_key", *columns)
    )
    # Use a single task for small tables, where extra stages would cost more than the work itself.
    is_small = fits_broadcast(star.products) and fits_broadcast(catalog)
    grouped = (members.coalesce(1) if is_small else members).groupBy("depth", *columns)
    join = join_in_one_task if is_small else DataFrame.join
    matches = join(
        grouped.agg(*signature_aggregates("member_key")),
        catalog,
        list(SIGNATURE_COLUMNS),
        "left",
    )
    matches = matches.select("depth", *columns, "signature_key")

    cells = matches.take(MAX_INLINE_CELLS + 1)
    if len(cells) <= MAX_INLINE_CELLS:
        keys = {cell.signature_key for cell in cells}
        hit_keys = sorted(keys - {None})
        local_matches = create_local_df(star.spark, cells, matches.schema)
        return ProductCells(
            columns, members, local_matches, bool(hit_keys), None in keys, hit_keys
        )

    matches = materialize(matches, "product-cells")
    cell_count, hit_count = matches.selectExpr(
        "count(*)", "count(signature_key)"
    ).first()
    return ProductCells(
        columns, members, matches, hit_count > 0, hit_count < cell_count, None
    )
