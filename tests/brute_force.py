"""Brute-force reference implementation that evaluates reports cell by cell in plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, product
from typing import Any

from tallystar import Between, Report, Star, StoreDays, Total


def _matches_filters(row: dict, filters: dict[str, Any]) -> bool:
    def matches(value: Any, condition: Any) -> bool:
        if isinstance(condition, Between):
            low, high = (
                value if bound is None else bound
                for bound in (condition.low, condition.high)
            )
            return value is not None and low <= value <= high
        if isinstance(condition, (list, tuple)):
            return value is not None and value in condition
        return value == condition

    return all(
        matches(row[column], condition)
        for column, condition in filters.items()
        if column in row
    )


class BruteForceStar:
    """A small in-memory star schema, denormalized so each sale has all dimension attributes."""

    def __init__(self, star: Star):
        def collect_by_key(df, key: str) -> dict:
            return {row[key]: row.asDict() for row in df.collect()}

        self.days = collect_by_key(star.calendar.dimension(star.spark), "date_key")
        products = collect_by_key(star.products, "product_key")
        stores = collect_by_key(star.stores, "store_key")
        territories = collect_by_key(star.territories, "territory_key")
        null_attributes = dict.fromkeys(
            [*star.stores.columns, *star.territories.columns]
        )
        self.sales = [
            null_attributes
            | stores.get(sale.store_key, {})
            | territories.get(sale.territory_key, {})
            | products[sale.product_key]
            | self.days[sale.date_key]
            | sale.asDict()
            for sale in star.sales.collect()
            if sale.product_key in products and sale.date_key in self.days
        ]

        def add_inferred_members(
            dimension_df, rows_by_key: dict, key: str
        ) -> list[dict]:
            null_row = dict.fromkeys(dimension_df.columns)
            inferred = {
                value: null_row | {key: value}
                for (value,) in star.sales.select(key).collect()
            }
            return list((inferred | rows_by_key).values())

        self.tables = [
            list(self.days.values()),
            list(products.values()),
            add_inferred_members(star.stores, stores, "store_key"),
            add_inferred_members(star.territories, territories, "territory_key"),
            [
                row.asDict()
                for row in star.sales.select("order_quantity").distinct().collect()
            ],
        ]

    def answer(self, report: Report) -> list[tuple]:
        """Compute the rows of a report with only ``Total`` and ``StoreDays`` measures."""
        rows = []
        for depth in report.depths:
            group_by = list(report.by[:depth])
            cells: dict[tuple, list] = defaultdict(
                lambda: [None] * len(report.measures)
            )
            for index, measure in enumerate(report.measures.values()):
                for cell, sales in self._sales_per_cell(
                    group_by, dict(report.filters), measure
                ).items():
                    cells[cell][index] = self._value(measure, sales)
            prefix = () if report.subtotals_from is None else (depth,)
            padding = (None,) * (len(report.by) - depth)
            rows += [
                (*prefix, *cell, *padding, *values)
                for cell, values in cells.items()
                if any(value is not None for value in values)
            ]
        return rows

    def _sales_per_cell(
        self, group_by: list[str], filters: dict, measure
    ) -> dict[tuple, list[dict]]:
        measure_filters = dict(measure.period)
        headings_by_dimension = [
            {
                tuple((column, row[column]) for column in group_by if column in row)
                for row in table
                if row.keys().isdisjoint(group_by) or _matches_filters(row, filters)
            }
            for table in self.tables
            if not measure_filters.keys().isdisjoint(table[0])
        ]
        cells = defaultdict(list)
        for sale in self.sales:
            if _matches_filters(sale, filters | measure_filters):
                matching_headings = [
                    [
                        heading
                        for heading in headings
                        if all(c in measure_filters or sale[c] == v for c, v in heading)
                    ]
                    for headings in headings_by_dimension
                ]
                for headings in product(*matching_headings):
                    cell_attributes = sale | dict(chain(*headings))
                    cells[tuple(cell_attributes[column] for column in group_by)].append(
                        sale
                    )
        return cells

    @staticmethod
    def _value(measure: Total | StoreDays, sales: list[dict]) -> Any:
        if isinstance(measure, StoreDays):
            return len({(sale["store_key"], sale["date_key"]) for sale in sales})
        values = [
            sale[measure.column] for sale in sales if sale[measure.column] is not None
        ]
        return sum(values) if values else None
