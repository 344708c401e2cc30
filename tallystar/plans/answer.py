"""Report execution: read hits from the pre-aggregate, and compute sums and misses in one sales scan.

Both sources produce rows tagged with their cell and periods. A single final aggregation over
their union computes every measure, so periods and subtotals need no joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, struct, when

from tallystar.operators.calendar import SORT_COLUMNS
from tallystar.operators.joins import join_in_one_task, spread_join, union_by_name
from tallystar.operators.layout import fits_broadcast, materialize_in_small_tasks
from tallystar.plans.build import Build
from tallystar.plans.contexts import Context, build_contexts, expand_to_visible_groups
from tallystar.plans.measures import Aggregate, IsHit, StoreDays, Total
from tallystar.plans.report import Report, build_filter_condition
from tallystar.plans.routing import Routes, route_report
from tallystar.plans.scan import SalesScan
from tallystar.plans.star import TableRole, Star

_NON_DATE_ROLES = (
    TableRole.PRODUCT,
    TableRole.STORE,
    TableRole.TERRITORY,
    TableRole.SALE,
)


def answer(star: Star, report: Report, build: Build | None = None) -> DataFrame:
    """Compute a report, optionally using the pre-aggregate in ``build`` to speed it up.

    Ranges whose counts are stale relative to ``star.sales`` are ignored. A build affects the result
    in only one way: its retracted loads are excluded from amounts as well as counts.

    A report that reads large tables is computed eagerly in small tasks and its cells are materialized.
    """
    ranges = [] if build is None else build.current_ranges(star.sales)
    if build is not None and build.retracted_loads:
        star = replace(star, sales=build.without_retracted(star.sales))
    routed_contexts = [
        (ctx, route_report(star, ctx.report, build, ranges))
        for ctx in build_contexts(star, report)
    ]
    value_measures = [
        name
        for name, measure in report.measures.items()
        if not isinstance(measure, IsHit)
    ]
    keep_empty = report.keep_empty or not value_measures

    partial_dfs = []
    for context_id, (context, routes) in enumerate(routed_contexts):
        for df in _values(star, context.report, routes, build):
            for role in _NON_DATE_ROLES:
                if star.columns_of(role, context.replaced):
                    df = expand_to_visible_groups(star, report, df, role)
            partial_dfs.append(df.selectExpr("*", f"{context_id} AS context"))
    if keep_empty or not partial_dfs:
        partial_dfs.append(_build_cell_grid(star, report, routed_contexts[0][1]))

    cells = _evaluate_measures(report, routed_contexts, union_by_name(*partial_dfs))
    cells = cells if keep_empty else _drop_empty_cells(report, cells, value_measures)
    return _sort_and_select(report, materialize_in_small_tasks(cells, "cells"))


def _values(
    star: Star, report: Report, routes: Routes, build: Build | None
) -> Iterator[DataFrame]:
    """Yield partial results from the pre-aggregate and the sales scan, by cell and ``periods``."""
    store_day_bits = report.period_bits(StoreDays)
    if store_day_bits and routes.dates.hits:
        yield _read_preaggregate_hits(star, report, routes, build)
    scan = SalesScan(star, report, routes)
    if (
        scan.selections
        or report.period_bits(Total)
        or (store_day_bits and not routes.dates.hits)
    ):
        yield scan.rows()


def _read_preaggregate_hits(
    star: Star, report: Report, routes: Routes, build: Build
) -> DataFrame:
    """Read ``stored_days`` for every hit, pruning partitions to the matched ranges.

    A report that neither groups nor filters by store reads one total per set, regardless of store count.
    """
    ranges = set(routes.dates.hits.values())
    store_columns = star.columns_of(TableRole.STORE, report.columns)
    df = build.count_parts(ranges) if store_columns else build.total_parts(ranges)
    if signature_keys := routes.products.signature_keys:
        df = df.filter(
            f"signature_key IN ({', '.join(f'{key}L' for key in signature_keys)})"
        )
    if attributes := star.attributes_of(TableRole.STORE, store_columns):
        df = spread_join(
            df, star.stores.select("store_key", *attributes), "store_key", "left"
        )
    if filter_columns := star.columns_of(TableRole.STORE, report.filters):
        df = df.filter(build_filter_condition(report.filters, filter_columns))

    matches = routes.products.matches
    hits = routes.dates.hit_table()
    if signature_keys is None:
        # There are too many product cells to broadcast, so aggregate across stores before the join.
        group_columns = star.columns_of(TableRole.STORE, report.group_columns)
        total = F.sum("store_day_count").alias("store_day_count")
        df = df.groupBy("signature_key", "date_range_key", *group_columns).agg(total)
    if signature_keys is not None and not store_columns and fits_broadcast(df):
        requested_cells = join_in_one_task(hits, matches, ["depth"], "inner")
        df = join_in_one_task(
            requested_cells, df, ["signature_key", "date_range_key"], "inner"
        )
    else:
        df = df.join(routes.products.joinable_matches, "signature_key")
        df = df.join(broadcast(hits), ["depth", "date_range_key"])
    value_exprs = ("periods", "store_day_count AS stored_days")
    return report.blank_below_depth(
        df.selectExpr("depth", *report.group_columns, *value_exprs)
    )


def _build_cell_grid(star: Star, report: Report, routes: Routes) -> DataFrame:
    """Build a placeholder row for every cell in the dimensions, including cells without sales."""
    cells = routes.dates.heading_table().drop("hit_periods")
    for role in _NON_DATE_ROLES:
        cells = expand_to_visible_groups(star, report, cells, role)
    return cells


def _evaluate_measures(
    report: Report, routed_contexts: list[tuple[Context, Routes]], df: DataFrame
) -> DataFrame:
    """Aggregate ``df`` by cell, context and period, then evaluate the measures."""
    sum_exprs: dict[str, Column] = {}

    def register_sum(column: str, context_id: int, period_bit: int) -> Column:
        name = f"{column}_{context_id}_{period_bit}"
        value_sql = f"IF(context = {context_id} AND periods & {period_bit} <> 0, {column}, NULL)"
        value_sql = value_sql if column in df.columns else "CAST(NULL AS BIGINT)"
        sum_exprs[name] = expr(f"sum({value_sql}) AS {name}")
        return col(name)

    aggregate_columns: dict[Aggregate, Column] = {}
    for context_id, (context, _) in enumerate(routed_contexts):
        for aggregate, period_bit in context.period_bits.items():
            is_hit = expr(f"hit_periods_{context_id} & {period_bit} <> 0")
            if isinstance(aggregate, Total):
                aggregate_columns[aggregate] = register_sum(
                    f"total_{aggregate.column}", context_id, period_bit
                )
            elif isinstance(aggregate, StoreDays):
                stored = when(
                    is_hit, register_sum("stored_days", context_id, period_bit)
                )
                aggregate_columns[aggregate] = stored.otherwise(
                    register_sum("scanned_days", context_id, period_bit)
                )
            else:
                aggregate_columns[aggregate] = is_hit

    group_keys = ["depth", *report.group_columns]
    cells = (
        df.groupBy(*group_keys).agg(*sum_exprs.values())
        if sum_exprs
        else df.select(*group_keys).distinct()
    )
    for context_id, (_, routes) in enumerate(routed_contexts):
        cells = routes.mark_hits(cells, f"hit_periods_{context_id}")
    measures = [
        measure.value(aggregate_columns).alias(name)
        for name, measure in report.measures.items()
    ]
    return cells.select(*group_keys, *measures)


def _drop_empty_cells(
    report: Report, cells: DataFrame, value_measures: list[str]
) -> DataFrame:
    """Drop cells where all ``value_measures`` are null.

    Uses a generator expression instead of a filter, because the optimizer's constraint propagation
    for a filter on computed columns takes exponential time in the number of columns.
    """
    has_value = reduce(or_, (col(name).isNotNull() for name in value_measures))
    measures = inline(when(has_value, array(struct(*report.measures))))
    return cells.select("depth", *report.group_columns, measures)


def _sort_and_select(report: Report, cells: DataFrame) -> DataFrame:
    """Sort the rows if requested and select the output columns."""
    level_columns = list(
        dict.fromkeys(name for level in report.levels for name in level)
    )
    depth = [] if report.subtotals_from is None else ["depth"]
    if report.ordered and level_columns:
        cells = cells.orderBy(
            *(SORT_COLUMNS.get(name, name) for name in level_columns), *depth
        )
    return cells.select(*depth, *level_columns, *report.measures)
