"""Compute a report's sums, and store-day counts for its missed cells, in a single sales scan."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    lit,
    when,
)

from tallystar.functions.day_masks import day_block, day_mask
from tallystar.operators.calendar import DAY_COLUMNS, is_within_range_bounds
from tallystar.operators.joins import filter_matched_rows, shuffle_join, spread_join
from tallystar.operators.layout import (
    columns_fit_broadcast,
    fits_broadcast,
    values_fit_broadcast,
)
from tallystar.plans.date_cells import DayClasses, DateSelection, get_period_spans
from tallystar.plans.measures import StoreDays, Total
from tallystar.plans.report import Report, build_filter_condition
from tallystar.plans.routing import Routes
from tallystar.plans.star import TableRole, Star
from tallystar.session import materialize

_CALENDAR_LABELS = ("day_class", "day_missed", "day_block")


@dataclass(frozen=True)
class SalesScan:
    """The fact table scan for the parts of a report that the pre-aggregate cannot serve."""

    star: Star
    report: Report
    routes: Routes

    @cached_property
    def selections(self) -> list[DateSelection]:
        """The date selections to scan. Empty if the pre-aggregate serves the whole report."""
        period_mask = self.report.period_bits(Total)
        if self.routes.some_products_miss:
            period_mask |= self.report.period_bits(StoreDays)
        dates = self.routes.dates
        return [
            sel
            for sel in dates.selections
            if sel.period & period_mask or dates.is_missed(sel)
        ]

    def rows(self) -> DataFrame:
        """Return each ``total_<column>`` and ``scanned_days`` by ``depth``, cell and ``periods``."""
        report, df = self.report, self._sales
        roles = (TableRole.PRODUCT, TableRole.TERRITORY, TableRole.STORE)
        for role in sorted(roles, key=self._filters_cheaply, reverse=True):
            df = self._apply_dimension(df, role)

        cell_columns = [name for name in report.group_columns if name in df.columns]
        if self._miss_flags and self._is_daily:
            df = self._combine_apart(df, cell_columns)
        else:
            df = self._combine_by_class(df, cell_columns)

        df = df.join(broadcast(self._day_classes.headings), "day_class").drop(
            "day_class"
        )
        df = report.blank_below_depth(df)
        if not self._miss_flags:
            return df
        if len(report.depths) > 1 and not self._days_add_up:
            df = self._combine(df)
        scanned_days = bit_count("day_mask").alias("scanned_days")
        return df.select(
            "depth", *report.group_columns, "periods", *self._totals, scanned_days
        )

    @cached_property
    def _totals(self) -> dict[str, Column]:
        sum_columns = (
            agg.column for agg in self.report.aggregates if isinstance(agg, Total)
        )
        return {f"total_{column}": col(column) for column in sum_columns}

    @cached_property
    def _miss_flags(self) -> list[str]:
        """The columns that flag a sale as part of a missed cell; empty if no days need counting."""
        flags = {
            "day_missed": any(map(self.routes.dates.is_missed, self.selections)),
            "product_missed": self.routes.some_products_miss
            and self.report.period_bits(StoreDays),
        }
        return [flag for flag, is_needed in flags.items() if is_needed]

    @cached_property
    def _values(self) -> dict[str, str]:
        """The value columns, each mapped to its aggregate function."""
        mask_aggs = {"day_mask": "bit_or"} if self._miss_flags else {}
        return dict.fromkeys(self._totals, "sum") | mask_aggs

    @property
    def _feeds_miss(self) -> Column:
        return expr(" OR ".join(self._miss_flags))

    @property
    def _is_daily(self) -> bool:
        """Whether consecutive days fall in different cells."""
        return not DAY_COLUMNS.isdisjoint(self.routes.dates.columns)

    @property
    def _days_add_up(self) -> bool:
        """Whether subtotals roll up only dates and stores, across which store days are additive."""
        min_depth = self.report.depths[0]
        rollup_columns = (
            name
            for name, depth in self.report.group_columns.items()
            if depth > min_depth
        )
        return {self.star.role(name) for name in rollup_columns} <= {
            TableRole.DATE,
            TableRole.STORE,
        }

    @cached_property
    def _day_classes(self) -> DayClasses:
        return self.routes.dates.day_classes(self.selections)

    @cached_property
    def _sales(self) -> DataFrame:
        """Sales on the selected days, labelled by day class and pruned to the required columns."""
        star, report = self.star, self.report
        columns = [
            "day_class",
            "product_key",
            *star.columns_of(TableRole.SALE, report.group_columns),
        ]
        columns += [
            r.key
            for r in (TableRole.STORE, TableRole.TERRITORY)
            if star.columns_of(r, report.columns)
        ]
        columns += [column.alias(name) for name, column in self._totals.items()]
        if self._miss_flags:
            columns += [
                col("store_key").alias("counted_store"),
                day_block().alias("day_block"),
                day_mask().alias("day_mask"),
                "day_missed",
            ]
        return (
            star.sales.filter(is_within_range_bounds(get_period_spans(self.selections)))
            .filter(
                build_filter_condition(
                    report.filters, star.columns_of(TableRole.SALE, report.filters)
                )
            )
            .transform(self._day_classes.label)
            .select(*columns)
        )

    def _filters_cheaply(self, role: TableRole) -> bool:
        """Return whether a dimension filters sales without a shuffle, so should be joined first."""
        is_filtered = bool(self.star.attributes_of(role, self.report.filters))
        return is_filtered and fits_broadcast(self.star.dimensions[role])

    def _apply_dimension(self, df: DataFrame, role: TableRole) -> DataFrame:
        """Apply a dimension's filters and replace its join key with its grouping attributes."""
        report = self.report
        attributes = self.star.attributes_of(role, report.columns)
        if attributes or role is TableRole.PRODUCT:
            df = self._join(df, role, attributes)
        if filter_columns := self.star.columns_of(role, report.filters):
            df = df.filter(build_filter_condition(report.filters, filter_columns))
        return df.drop(*({role.key, *attributes} - set(report.group_columns)))

    def _join(self, df: DataFrame, role: TableRole, attributes: list[str]) -> DataFrame:
        """Join a dimension: broadcast it if small, else pre-aggregate where useful and shuffle."""
        dimension = self.star.dimensions[role].select(role.key, *attributes)
        is_small = columns_fit_broadcast(dimension)
        if role is TableRole.PRODUCT and "product_missed" in self._miss_flags:
            missed_products = self.routes.products.missed_products()
            missed_products = missed_products.withColumn("product_missed", lit(True))
            if is_small:
                dimension = dimension.join(missed_products, role.key, "left")
            elif values_fit_broadcast(
                missed_products := materialize(missed_products, "missed-products")
            ):
                df = self._without_days_of_hits(
                    df.join(broadcast(missed_products), role.key, "left")
                )
            else:
                dimension = shuffle_join(dimension, missed_products, [role.key], "left")
        if is_small:
            return df.join(broadcast(dimension), role.key, role.join)
        if dimension.columns == [role.key]:
            return filter_matched_rows(df, dimension, role.key)

        non_key_columns = {*self._values, *_CALENDAR_LABELS}
        if set(df.columns) - non_key_columns == {role.key}:
            # The calendar bounds the number of aggregated rows per join key, which prevents skew.
            return shuffle_join(self._combine(df), dimension, [role.key], role.join)
        if not self._is_daily:
            df = self._combine(df)
        return spread_join(
            df, dimension, role.key, role.join, keep_together=self._is_daily
        )

    def _without_days_of_hits(self, df: DataFrame) -> DataFrame:
        """Keep only the sums for sales outside missed cells, so they aggregate across stores."""
        if not self._totals:
            return df.filter(self._feeds_miss)
        count_columns = ("counted_store", "day_block", "day_mask")
        return df.select(
            *df.drop(*count_columns).columns,
            *_null_unless(self._feeds_miss, *count_columns),
        )

    def _combine_by_class(self, df: DataFrame, cell_columns: list[str]) -> DataFrame:
        """Aggregate by cell and day class, and also by store and block where days are counted."""
        grain = [*cell_columns, "day_class"]
        if self._miss_flags:
            # Sales outside missed cells get a null store and block, so they merge before the shuffle.
            df = df if self._totals else df.filter(self._feeds_miss)
            grain += _null_unless(self._feeds_miss, "counted_store", "day_block")
        return self._combine(df.select(*grain, *self._values))

    def _combine_apart(self, df: DataFrame, cell_columns: list[str]) -> DataFrame:
        """Compute the same values as ``_combine_by_class``, with sums and masks in separate rows.

        Sums need no store key, and masks can be split by day class after aggregation. This avoids
        holding one row per store day in task memory or in the shuffle.
        """
        mask_flags = [
            when(self._feeds_miss, True),
            *([lit(False)] if self._totals else []),
        ]
        df = df.withColumn("is_mask", explode(array(*mask_flags))).filter(
            "is_mask IS NOT NULL"
        )
        masks = _null_unless(col("is_mask"), "counted_store", "day_block", "day_mask")
        sums = _null_unless(~col("is_mask"), "day_class", *self._totals)
        return self._day_classes.cut_masks(
            self._combine(df.select(*cell_columns, *masks, *sums))
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        """Aggregate the value columns, grouping by all other columns."""
        agg_exprs = [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self._values.items()
        ]
        group_keys = [name for name in df.columns if name not in self._values]
        return df.groupBy(*group_keys).agg(*agg_exprs) if agg_exprs else df.distinct()


def _null_unless(condition: Column, *names: str) -> list[Column]:
    return [when(condition, col(name)).alias(name) for name in names]
