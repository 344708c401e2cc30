"""Filter contexts for measure-level filters on products, stores, territories or sales.

Measures that share these filters form a *context*: an independently routed subreport in which
those filters override the outer filters and groupings on the same columns. Its rows are then
replicated for every value of an overridden column that is visible in the outer report.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallystar.operators.joins import spread_join, union_by_name
from tallystar.plans.measures import Aggregate, Period
from tallystar.plans.report import Report, build_filter_condition
from tallystar.plans.star import TableRole, Star
from tallystar.session import create_local_df

# Each period uses one bit of a signed 64-bit column. Additional periods go into another context.
_PERIODS_PER_CONTEXT = 63


@dataclass(frozen=True)
class Context:
    """A subreport whose measures have only date filters, and its mapping to the outer report.

    Attributes:
        period_bits: The period bit of each outer aggregate that this context computes.
        replaced: The outer report's grouping and filter columns that this context overrides.
    """

    report: Report
    period_bits: Mapping[Aggregate, int]
    replaced: Collection[str]


def build_contexts(star: Star, report: Report) -> Iterator[Context]:
    """Yield the contexts needed to compute a report's aggregates. Most reports need only one."""
    periods_by_filters: dict[Period, dict[Period, list[Aggregate]]] = defaultdict(dict)
    for aggregate in report.aggregates:
        period = tuple(
            item for item in aggregate.period if star.role(item[0]) is TableRole.DATE
        )
        non_date_filters = tuple(
            item
            for item in aggregate.period
            if star.role(item[0]) is not TableRole.DATE
        )
        periods_by_filters[non_date_filters].setdefault(period, []).append(aggregate)

    for non_date_filters, periods in periods_by_filters.items():
        overrides, period_items = dict(non_date_filters), list(periods.items())
        levels = [
            tuple(name for name in level if name not in overrides)
            for level in report.levels
        ]
        overridden_columns = overrides.keys() & {*report.group_columns, *report.filters}
        for start in range(0, len(period_items), _PERIODS_PER_CONTEXT):
            inner_aggs = {
                aggregate: replace(aggregate, period=period)
                for period, aggregates in period_items[
                    start : start + _PERIODS_PER_CONTEXT
                ]
                for aggregate in aggregates
            }
            measures = {
                f"measure_{index}": inner_agg
                for index, inner_agg in enumerate(inner_aggs.values())
            }
            subreport = replace(
                report,
                measures=measures,
                by=levels,
                filters={**report.filters, **overrides},
            )
            bits = {
                aggregate: subreport.periods[inner_agg.period]
                for aggregate, inner_agg in inner_aggs.items()
            }
            yield Context(subreport, bits, overridden_columns)


def expand_to_visible_groups(
    star: Star, report: Report, df: DataFrame, role: TableRole
) -> DataFrame:
    """Replicate rows for each combination of one table's grouping values visible in the report.

    The join key is ``depth`` plus any of the table's grouping columns already present in ``df``.
    """
    group_columns = star.columns_of(role, report.group_columns)
    if not group_columns:
        return df
    is_shown = build_filter_condition(
        report.filters, star.columns_of(role, report.filters)
    ).alias("is_shown")
    members = report.at_every_depth(
        _get_dimension_rows(star, report, role).select(*group_columns, is_shown)
    )
    visible_members = members.filter(
        f"is_shown OR depth < {min(map(report.group_columns.get, group_columns))}"
    )
    join_key = struct(
        "depth", *(name for name in group_columns if name in df.columns)
    ).alias("place")
    groups = visible_members.select(
        join_key, *(name for name in group_columns if name not in df.columns)
    ).distinct()
    return spread_join(df.select("*", join_key), groups, "place").drop("place")


def _get_dimension_rows(star: Star, report: Report, role: TableRole) -> DataFrame:
    """Return a table's rows, including unknown stores and territories with null attributes."""
    if role is TableRole.SALE:
        return star.sales
    if role is TableRole.PRODUCT:
        return star.products
    dimension = star.dimensions.get(role)
    if role.key not in report.columns:
        return union_by_name(
            dimension, create_local_df(star.spark, [(None,)], f"{role.key} BIGINT")
        )
    fact_keys = star.sales.select(role.key).distinct()
    return (
        fact_keys if dimension is None else fact_keys.join(dimension, role.key, "full")
    )
