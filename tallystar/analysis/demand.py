"""Query log demand and its coverage by the product set and date range catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    struct,
    when,
)

from tallystar.functions.signatures import SIGNATURE_COLUMNS, SIGNATURE_STAT_COLUMNS
from tallystar.operators.calendar import Calendar
from tallystar.operators.cell_selections import (
    enrich_cells,
    match_filters,
    matched_range,
    with_day_selection,
    with_product_filter,
    with_product_set,
)
from tallystar.operators.joins import lookup
from tallystar.session import create_local_df, materialize

_PICK_SCHEMA = """
    round_number INT, candidate_kind STRING, first_cell_id BIGINT, member_count BIGINT,
    gained_cells BIGINT, hit_cells BIGINT"""


def compute_set_demand(
    cells: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate logged cells by distinct non-empty product set, whether catalogued or not."""
    cells_with_filter = with_product_filter(cells)
    filter_stats = cells_with_filter.groupBy("filter_id").agg(
        expr("count(*) AS cell_count"),
        expr("sum(duration_ms) AS total_ms"),
        expr("min(cell_id) AS first_cell_id"),
        expr("max(asked_at) AS last_asked"),
    )
    return (
        filter_stats.join(
            match_filters(cells_with_filter, products, catalog), "filter_id"
        )
        .groupBy("signature_key", *SIGNATURE_COLUMNS)
        .agg(
            expr("sum(cell_count) AS cell_count"),
            expr("coalesce(sum(total_ms), 0) AS total_ms"),
            expr("min(first_cell_id) AS first_cell_id"),
            expr("CAST(max(last_asked) AS DATE) AS last_asked"),
        )
    )


def compute_set_usage(
    cells: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the request count and last request date per catalogued set, including unused sets."""
    requested_sets = compute_set_demand(cells, products, catalog).filter(
        "signature_key IS NOT NULL"
    )
    return (
        catalog.filter("key_count IS NOT NULL")
        .join(
            requested_sets.select("signature_key", "cell_count", "last_asked"),
            "signature_key",
            "left",
        )
        .selectExpr(
            *SIGNATURE_STAT_COLUMNS,
            "coalesce(cell_count, 0) AS cell_count",
            "last_asked",
        )
    )


def find_missing_sets(
    cells: DataFrame, products: DataFrame, catalog: DataFrame, min_cells: int = 2
) -> DataFrame:
    """Find product sets requested by at least ``min_cells`` cells but missing from the catalog."""
    return (
        compute_set_demand(cells, products, catalog)
        .filter(col("signature_key").isNull() & (col("cell_count") >= min_cells))
        .selectExpr(
            "first_cell_id", "key_count AS product_count", "cell_count", "total_ms"
        )
    )


def find_missing_ranges(cells: DataFrame, calendar: Calendar) -> DataFrame:
    """Find requested contiguous date ranges missing from the range catalog, ranked by demand."""
    missing_ranges = (
        with_day_selection(cells, calendar)
        .filter(col("span_key").isNotNull() & matched_range(calendar.ranges()).isNull())
        .groupBy(
            col("span_key").alias("date_range_key"), "min_date_key", "max_date_key"
        )
        .agg(
            count("*").alias("cell_count"),
            expr("coalesce(sum(duration_ms), 0) AS total_ms"),
        )
    )
    # Rank only distinct counts to keep the global window small: under sqrt(2 n) rows for n cells.
    rank = dense_rank().over(Window.orderBy(desc("cell_count")))
    ranks = (
        missing_ranges.select("cell_count").distinct().withColumn("demand_rank", rank)
    )
    return missing_ranges.join(broadcast(ranks), "cell_count").select(
        *missing_ranges.columns, "demand_rank"
    )


def recommend_aggregates(
    cells: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
    calendar: Calendar,
    limit: int = 20,
) -> DataFrame:
    """Greedily select the sets and ranges that convert the most misses into hits.

    A cell may be missing both its set and its range, so each selection can raise the gain of other
    candidates. The log is aggregated once by missing set and range; each iteration then runs a
    single aggregation over that result.
    """
    demand = materialize(
        _count_cells_by_missing_aggregate(cells, products, catalog, calendar), "needs"
    )
    hits = (
        demand.filter("set IS NULL AND range IS NULL").agg(F.sum("cells")).first()[0]
        or 0
    )

    selected_ids: dict[str, list[int]] = {"set": [], "range": []}
    rows = []
    while len(rows) < limit:
        missing_set, missing_range = (
            when(~col(f"{kind}.first_cell_id").isin(ids), col(kind))
            for kind, ids in selected_ids.items()
        )
        best = (
            demand.filter(missing_set.isNull() != missing_range.isNull())
            .select(coalesce(missing_set, missing_range).alias("candidate"), "cells")
            .groupBy(
                "candidate.kind", "candidate.first_cell_id", "candidate.member_count"
            )
            .agg(F.sum("cells").alias("gain"))
            .orderBy(desc("gain"), "first_cell_id", "kind")
            .first()
        )
        if best is None:
            break
        hits += best.gain
        selected_ids[best.kind].append(best.first_cell_id)
        rows.append((len(rows) + 1, *best, hits))
    return create_local_df(cells.sparkSession, rows, _PICK_SCHEMA)


def _count_cells_by_missing_aggregate(
    cells: DataFrame, products: DataFrame, catalog: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count the ``cells`` eligible for a hit by their missing ``set`` and ``range``, if any."""
    enriched_cells = enrich_cells(cells, calendar, calendar.ranges())
    cell_groups = enriched_cells.groupBy(
        "filter_id", "span_key", "date_range_key", "day_count"
    ).agg(
        expr("count_if(territory_group IS NULL) AS cells"),
        expr("min(cell_id) AS cell_id"),
    )
    cell_groups = materialize(
        with_product_set(
            cell_groups, match_filters(enriched_cells, products, catalog)
        ).withColumn(
            "selection", when(col("signature_key").isNull(), struct(*SIGNATURE_COLUMNS))
        ),
        "cell-groups",
    )

    def build_candidates(
        df: DataFrame, key_col: str, kind: str, size_col: str
    ) -> DataFrame:
        candidate = struct(
            lit(kind).alias("kind"),
            F.min("cell_id").alias("first_cell_id"),
            F.min(size_col).alias("member_count"),
        )
        return (
            df.filter(col(key_col).isNotNull())
            .groupBy(key_col)
            .agg(candidate.alias(kind))
        )

    sets = build_candidates(cell_groups, "selection", "set", "key_count")
    ranges = build_candidates(
        cell_groups.filter("date_range_key IS NULL"), "span_key", "range", "day_count"
    )
    eligible = cell_groups.filter("cells > 0 AND span_key IS NOT NULL")
    eligible = lookup(
        lookup(eligible, sets, "selection", "left"), ranges, "span_key", "left"
    )
    return eligible.groupBy("set", "range").agg(F.sum("cells").alias("cells"))
