"""Reconciliation and staleness checks of a build against the sales data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
)

from tallystar.functions.dates import is_loaded_before
from tallystar.functions.day_masks import day_block, day_mask
from tallystar.functions.signatures import (
    SIGNATURE_COLUMNS,
    SIGNATURE_STAT_COLUMNS,
    signature_aggregates,
)
from tallystar.operators.calendar import DateRange, Segments, is_within_range_bounds
from tallystar.operators.joins import spread_join, union_by_name
from tallystar.operators.layout import (
    estimate_file_count,
    small_tasks,
    get_source_bytes,
)
from tallystar.plans.build import Build
from tallystar.plans.star import Star
from tallystar.session import run_in_parallel, create_local_df, materialize

# Target bytes of source sales data per task, before and after the fan-out to product sets.
_SALES_PER_TASK_BYTES = 16 << 20
_REPEATED_SALES_PER_TASK_BYTES = 2 << 20


class AuditError(AssertionError):
    """A build failed a reconciliation or consistency check. ``differences`` has every mismatch."""

    def __init__(self, message: str, differences: DataFrame):
        super().__init__(f"{message}, for example {differences.take(3)}")
        self.differences = differences


def compare_counts(build: Build, sales: DataFrame) -> DataFrame:
    """Compare recomputed and stored store-day counts for every set and range, even without sales.

    Counts are recomputed from distinct (store, day) pairs. This is slower than the build's day
    masks, but independent of any bugs in them.
    """
    range_day_rows = [
        (key, date_range.key)
        for date_range in build.ranges
        for key in date_range.date_keys()
    ]
    range_days = create_local_df(
        sales.sparkSession, range_day_rows, "date_key INT, date_range_key BIGINT"
    )
    filtered_sales = build.without_retracted(sales).filter(
        is_within_range_bounds(build.ranges)
    )
    group_keys = ["date_range_key", "signature_key"]
    direct_counts = (
        _expand_set_store_days(filtered_sales, build.bridge)
        .join(broadcast(range_days), "date_key")
        .groupBy(*group_keys)
        .agg(count("*").alias("direct"))
    )
    stored_counts = build.counts().selectExpr(*group_keys, "store_day_count AS stored")
    stored_totals = build.total_parts(build.ranges).selectExpr(
        *group_keys, "store_day_count AS summed"
    )
    stored_totals = stored_totals.join(build.catalog, "signature_key", "left_semi")
    range_keys = explode(lit([date_range.key for date_range in build.ranges])).alias(
        "date_range_key"
    )
    expected_keys = build.catalog.filter("key_count IS NOT NULL").select(
        range_keys, "signature_key"
    )

    totals = (
        union_by_name(direct_counts, stored_counts, stored_totals, expected_keys)
        .groupBy(*group_keys)
        .agg(
            expr("coalesce(sum(direct), 0) AS direct_store_days"),
            expr("coalesce(sum(stored), 0) AS stored_store_days"),
            expr("coalesce(sum(summed), 0) AS total_store_days"),
        )
    )
    with_signatures = totals.join(build.catalog, "signature_key", "left")
    return with_signatures.select(
        "date_range_key", *SIGNATURE_STAT_COLUMNS, *totals.columns[len(group_keys) :]
    )


def audit(build: Build, sales: DataFrame) -> DataFrame:
    """Run :func:`compare_counts`, raising :class:`AuditError` on any count or bridge mismatch."""
    bridge_signatures = build.bridge.groupBy("signature_key").agg(
        *signature_aggregates()
    )
    catalog_signatures = build.catalog.filter("key_count IS NOT NULL").select(
        "signature_key", *SIGNATURE_COLUMNS
    )
    mismatched_sets = catalog_signatures.join(
        bridge_signatures, catalog_signatures.columns, "left_anti"
    )
    with small_tasks(sales.sparkSession):
        comparison, is_bridge_valid = run_in_parallel(
            sales.sparkSession,
            lambda: materialize(compare_counts(build, sales), "audit"),
            mismatched_sets.isEmpty,
        )
    if not is_bridge_valid:
        raise AuditError(
            "the bridge lists other members than the catalog signed", mismatched_sets
        )
    differences = comparison.filter(
        "direct_store_days <> stored_store_days OR direct_store_days <> total_store_days"
    )
    if not differences.isEmpty():
        raise AuditError("stored counts differ from the sales", differences)
    return comparison.drop("total_store_days")


def compute_staleness(
    star: Star, ranges: Sequence[DateRange], built_at: datetime
) -> DataFrame:
    """Summarize the impact of sales loaded since ``built_at`` on each date range.

    A range needs a refresh only if late-arriving rows add a new (store, day, product) combination,
    so redelivered duplicates never make it stale.
    """
    segments = Segments.of(ranges)
    per_product = (
        star.sales_with(
            "store_key", "date_key", "product_key", "loaded_at", during=ranges
        )
        .join(broadcast(segments.by_day(star.spark)), "date_key")
        .select(
            "store_key",
            "product_key",
            "segment",
            day_block().alias("day_block"),
            day_mask().alias("day"),
            (~is_loaded_before(built_at)).alias("is_late"),
        )
        .groupBy("store_key", "product_key", "segment", "day_block")
        .agg(
            expr("count_if(is_late) AS late_rows"),
            expr(
                "bit_or(IF(is_late, day, 0L)) & ~bit_or(IF(is_late, 0L, day)) AS new_days"
            ),
        )
        .filter("late_rows > 0")
    )
    range_segments = segments.by_range(star.spark)
    per_store = (
        per_product.join(broadcast(range_segments), "segment")
        .groupBy("date_range_key", "store_key")
        .agg(
            expr("sum(late_rows) AS late_rows"),
            expr("sum(bit_count(new_days)) AS added"),
        )
    )
    return (
        union_by_name(per_store, range_segments.select("date_range_key"))
        .groupBy("date_range_key")
        .agg(
            expr("coalesce(sum(late_rows), 0) AS late_rows"),
            expr("coalesce(sum(added), 0) AS new_combinations"),
            expr("count_if(added > 0) AS affected_stores"),
        )
        .withColumn("needs_refresh", col("new_combinations") > 0)
    )


def _expand_set_store_days(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return one row per product set, store and day with a sale.

    Each product's dates are collected into one array per store and quarter before the join to its
    sets. They are exploded only after the last shuffle, whose partition count scales with the input.
    """
    source_bytes = get_source_bytes(sales)

    def repartition_by_key(df: DataFrame, key: str, task_bytes: int) -> DataFrame:
        partition_args = (
            []
            if source_bytes is None
            else [estimate_file_count(source_bytes, task_bytes)]
        )
        return df.repartition(*partition_args, key, "store_key", "quarter")

    quarter_expr = (
        "date_key div 10000 * 4 + (date_key div 100 % 100 - 1) div 3 AS quarter"
    )
    product_dates = (
        sales.selectExpr("product_key", "store_key", "date_key", quarter_expr)
        .transform(repartition_by_key, "product_key", _SALES_PER_TASK_BYTES)
        .groupBy("product_key", "store_key", "quarter")
        .agg(collect_set("date_key").alias("days"))
    )
    sets_by_product = bridge.groupBy("product_key").agg(
        collect_list("signature_key").alias("sets")
    )
    return (
        spread_join(product_dates, sets_by_product, "product_key")
        .selectExpr("explode(sets) AS signature_key", "store_key", "quarter", "days")
        .transform(repartition_by_key, "signature_key", _REPEATED_SALES_PER_TASK_BYTES)
        .selectExpr(
            "signature_key", "store_key", "quarter", "explode(days) AS date_key"
        )
        .distinct()
    )
