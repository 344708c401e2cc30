"""Greedy selection of pre-aggregates under storage and nightly build budgets.

A build aggregates every selected group type (a grouping combined with a filter) over every
selected date range. A logged cell becomes a hit once its range and any group type that yields its
products are selected. Each step adds the candidate that saves the most latency per unit of
budget: a group type, a range, or one of each. Costs and candidates are evaluated in Spark, and
only the best candidate of each step is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tallystar.analysis.estimates import estimate_stored_rows
from tallystar.functions.signatures import SIGNATURE_COLUMNS
from tallystar.operators.cell_selections import enrich_cells, compute_filter_signatures
from tallystar.operators.joins import union_by_name
from tallystar.operators.product_sets import (
    SetDefinition,
    build_group_members,
    compute_group_signatures,
)
from tallystar.plans.star import Star
from tallystar.session import create_local_df, materialize

# This grouping yields the (store, product) pairs that every group type must merge in a build.
_PER_PRODUCT_GROUP_TYPE = "EachProduct"

_METRIC_COLUMNS = ("saved_ms", "stored_rows", "build_rows")

_STEP_SCHEMA = """
    step INT, group_type STRING, date_range_key BIGINT, saved_ms BIGINT, total_saved_ms BIGINT,
    stored_rows BIGINT, build_rows BIGINT, budget_share DOUBLE"""


@dataclass(frozen=True)
class Budget:
    """Limits on the rows stored in the pre-aggregate and the rows merged to build it."""

    stored_rows: int
    build_rows: int


def select_aggregates_within_budget(
    star: Star,
    cells: DataFrame,
    current: SetDefinition,
    candidates: SetDefinition,
    budget: Budget,
) -> DataFrame:
    """Return one row per greedy step with its selection, latency savings and running totals.

    ``current`` is the definition that was active when ``cells`` were logged; ``candidates``
    must include it. Every contiguous date range in the log is a candidate. Sizes are estimates.
    """
    savings = materialize(
        _estimate_savings(star, cells, current, candidates), "savings"
    )
    costs = materialize(_estimate_costs(star, candidates, savings), "costs")

    steps: list[tuple] = []
    group_types: list[str] = []
    range_keys: list[int] = []
    while best := _select_best_step(
        _get_pending_items(savings, costs, group_types, range_keys), budget
    ):
        group_types += filter(None, [best.group_type])
        range_keys += filter(None, [best.date_range_key])
        steps.append((len(steps) + 1, *best))
    return create_local_df(star.spark, steps, _STEP_SCHEMA)


def _estimate_savings(
    star: Star, cells: DataFrame, current: SetDefinition, candidates: SetDefinition
) -> DataFrame:
    """Estimate ``saved_ms`` by date range and the ``group_types`` that yield the cells' products.

    The saving per cell is its miss latency minus the mean hit latency. For cells logged as hits,
    the miss latency is imputed with the mean over all misses.
    """
    enriched_cells = enrich_cells(cells, star.calendar, star.calendar.ranges())
    types_by_signature = (
        compute_group_signatures(build_group_members(star.products, candidates))
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(sort_array(collect_set("group_type")).alias("group_types"))
    )
    filters = compute_filter_signatures(enriched_cells, star.products).join(
        types_by_signature, list(SIGNATURE_COLUMNS)
    )
    was_hit = col("date_range_key").isNotNull() & arrays_overlap(
        "group_types", lit(current.group_types())
    )
    demand = materialize(
        enriched_cells.filter(
            "span_key IS NOT NULL AND territory_group IS NULL AND duration_ms > 0"
        )
        .groupBy("filter_id", "span_key", "date_range_key")
        .agg(count("*").alias("cells"), F.sum("duration_ms").alias("ms"))
        .join(filters, "filter_id")
        .groupBy("group_types", "span_key", was_hit.alias("was_hit"))
        .agg(F.sum("cells").alias("cells"), F.sum("ms").alias("ms")),
        "demand",
    )
    mean_ms = dict(
        demand.groupBy("was_hit").agg(expr("sum(ms) / sum(cells)")).collect()
    )
    miss_penalty = col("ms")
    if len(mean_ms) == 2:
        miss_penalty = when(col("was_hit"), col("cells") * mean_ms[False]).otherwise(
            miss_penalty
        )
        miss_penalty -= col("cells") * mean_ms[True]
    saved_ms = greatest(miss_penalty.cast("bigint"), lit(0)).alias("saved_ms")
    return demand.select(
        "group_types", col("span_key").alias("date_range_key"), saved_ms
    )


def _estimate_costs(
    star: Star, candidates: SetDefinition, savings: DataFrame
) -> DataFrame:
    """Estimate ``stored_rows`` and ``build_rows`` per group type and requested date range."""
    sizing_definition = candidates.extended({_PER_PRODUCT_GROUP_TYPE: "product_key"})
    estimates = estimate_stored_rows(
        star, sizing_definition, savings.select("date_range_key").distinct()
    )
    rows_by_type = map_from_entries(
        collect_list(struct("group_type", "row_estimate"))
    ).alias("rows")
    group_type_pairs = [
        [name + suffix, _PER_PRODUCT_GROUP_TYPE + suffix]
        for name in candidates.groupings
        for suffix in candidates.filters
    ]
    return (
        estimates.groupBy("date_range_key")
        .agg(rows_by_type)
        .withColumn("pair", explode(lit(group_type_pairs)))
        .selectExpr(
            "pair[0] AS group_type",
            "date_range_key",
            "rows[pair[0]] AS stored_rows",
            "rows[pair[1]] AS build_rows",
        )
    )


def _get_pending_items(
    savings: DataFrame, costs: DataFrame, group_types: list[str], range_keys: list[int]
) -> DataFrame:
    """Sum savings and costs by required group type and range; already selected keys become null."""
    selected_types = lit(group_types).cast("array<string>")
    missing_type = explode_outer(
        when(~arrays_overlap("group_types", selected_types), col("group_types"))
    )
    pending_keys = (
        when(~col(name).isin(selected), col(name)).alias(name)
        for name, selected in (
            ("group_type", group_types),
            ("date_range_key", range_keys),
        )
    )
    items = union_by_name(
        savings.withColumn("group_type", missing_type), costs
    ).groupBy(*pending_keys)
    return items.agg(
        struct(*(expr(f"nvl(sum({x}), 0) AS {x}") for x in _METRIC_COLUMNS)).alias(
            "own"
        )
    )


def _select_best_step(items: DataFrame, budget: Budget) -> Row | None:
    """Return the step within budget that has the highest ratio of savings to marginal cost.

    The metrics of a (group type, range) pair include the items that require both or either one
    alone. The running totals also include the items whose requirements are already met.
    """
    # Small enough to broadcast: at most one row per candidate group type, plus one for the selection.
    type_metrics = broadcast(
        items.filter("date_range_key IS NULL").selectExpr(
            "group_type", "own AS of_type"
        )
    )
    range_metrics = F.max(when(col("group_type").isNull(), col("own")))
    running_totals = (
        items.filter("group_type IS NULL AND date_range_key IS NULL")
        .select("own")
        .scalar()
    )
    is_pair = "group_type IS NOT NULL AND date_range_key IS NOT NULL"
    total_template = "nvl(so_far.{0}, 0) + own.{0} + IF({1}, nvl(of_type.{0}, 0) + nvl(of_range.{0}, 0), 0)"

    def compute_utilization(stored_expr: str, build_expr: str) -> Column:
        limits = max(budget.stored_rows, 0.5), max(budget.build_rows, 0.5)
        return greatest(
            expr(stored_expr) / limits[0], expr(build_expr) / limits[1], lit(0.0)
        )

    gain = expr("saved_ms - nvl(so_far.saved_ms, 0)")
    utilization = compute_utilization("stored_rows", "build_rows")
    marginal_cost = greatest(
        utilization - compute_utilization("so_far.stored_rows", "so_far.build_rows"),
        lit(1e-12),
    )
    return (
        items.filter("group_type IS NOT NULL OR date_range_key IS NOT NULL")
        .withColumn(
            "of_range", range_metrics.over(Window.partitionBy("date_range_key"))
        )
        .withColumn("so_far", running_totals)
        .join(type_metrics, "group_type", "left")
        .withColumns(
            {
                metric: expr(total_template.format(metric, is_pair))
                for metric in _METRIC_COLUMNS
            }
        )
        .filter((gain > 0) & (utilization <= 1))
        .orderBy(
            (gain / marginal_cost).desc(), gain.desc(), "group_type", "date_range_key"
        )
        .select("group_type", "date_range_key", gain, *_METRIC_COLUMNS, utilization)
        .first()
    )
