"""Streaming sales jobs. Each takes a star schema whose ``sales`` is a streaming DataFrame.

Jobs track the days already counted as bitmasks in a state table published with their output.
This is much smaller than a state store with one entry per store day.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    datediff,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.arithmetic import blank_subtract, relative_change, safe_divide
from tallystar.functions.dates import date_from_key
from tallystar.functions.day_masks import day_block, day_mask
from tallystar.jobs.maintenance import stage_merge
from tallystar.jobs.rebuild import rebuild, record_coverage
from tallystar.operators.calendar import is_within_range_bounds
from tallystar.operators.day_tables import (
    build_day_table,
    explode_days,
    merge_day_masks,
    find_new_days,
)
from tallystar.operators.joins import spread_join, union_by_name
from tallystar.operators.product_sets import SetDefinition
from tallystar.operators.validation import classify_sales
from tallystar.plans.build import Build
from tallystar.plans.coverage import Coverage
from tallystar.plans.star import Star
from tallystar.session import cached, create_local_df
from tallystar.sources.schemas import SOURCE_SCHEMAS
from tallystar.sources.warehouse import Draft, Warehouse
from tallystar.streaming.sinks import (
    add_to_totals,
    apply_each_batch_once,
    create_missing_tables,
)

ACCEPTED = "accepted"
DAILY_STORE_DAYS = "daily_store_days"
YOY_BY_COUNTRY = "yoy_by_country"

# A sale is on time if it is loaded by the end of the next day.
LATE_AFTER_DAYS = 1

# Compact incremental appends after this many batches.
COMPACTION_INTERVAL = 24

_INGESTED = "ingested_sales"
_INGESTED_SCHEMA = f"{SOURCE_SCHEMAS['fact_sales']}, store_date BIGINT, outcome STRING"

_DAILY_TABLES = {
    DAILY_STORE_DAYS: """
        date_key INT, subcategory_code INT, store_day_count BIGINT, late_store_days BIGINT""",
    "subcategory_days": """
        store_key BIGINT, subcategory_code INT, on_time BOOLEAN, day_block INT, day_mask BIGINT""",
}
_YOY_TABLES = {
    YOY_BY_COUNTRY: """
        country STRING, per_day_ytd DOUBLE, per_day_prior DOUBLE, yoy_delta DOUBLE,
        yoy_change DOUBLE""",
    "country_totals": "country STRING, is_ytd BOOLEAN, amount DECIMAL(38,4), store_days BIGINT",
    "trading_days": "store_key BIGINT, is_ytd BOOLEAN, day_block INT, day_mask BIGINT",
}


def ingest(
    star: Star, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each sale exactly once, labeled as accepted or with its reject reason."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        classified_sales = classify_sales(batch_df, star.products, star.calendar)
        outcome = coalesce("reject_reason", lit(ACCEPTED))
        draft.append(_INGESTED, classified_sales.withColumn("outcome", outcome))

    create_missing_tables(
        warehouse, {_INGESTED: _INGESTED_SCHEMA}, partition_by="outcome"
    )
    return apply_each_batch_once(
        star.sales, process_batch, warehouse, _INGESTED, trigger_interval
    )


def read_ingested_sales(warehouse: Warehouse) -> DataFrame:
    """Read all rows published by :func:`ingest`, partitioned by ``outcome``."""
    return warehouse.latest().read(_INGESTED)


def maintain_preaggregate(
    star: Star,
    warehouse: Warehouse,
    definition: SetDefinition,
    trigger_interval: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Merge each batch into the published build, initializing an empty build if none exists."""
    if "preaggregate" not in warehouse.latest().tables:
        empty_sales = create_local_df(star.spark, [], star.sales.schema)
        rebuild(warehouse, replace(star, sales=empty_sales), definition)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        stage_merge(draft, batch_df, fold_every)
        batch_coverage = Coverage.of(batch_df)
        record_coverage(
            draft,
            {
                days: coverage + batch_coverage
                for days, coverage in Build(draft).coverage.items()
            },
        )

    return apply_each_batch_once(
        star.sales, process_batch, warehouse, "preaggregate", trigger_interval
    )


def maintain_daily_store_days(
    star: Star,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain counts of stores with sales and late-reporting stores per day and subcategory.

    All store days and on-time store days are tracked as separate sets. A new entry in the first
    increments the late count and a new entry in the second decrements it, so the result is
    independent of arrival order.
    """
    is_on_time = datediff("loaded_at", date_from_key()) <= LATE_AFTER_DAYS
    on_time_flags = when(is_on_time, lit([False, True])).otherwise(lit([False]))
    subcategory_lookup = star.products.select("product_key", "subcategory_code")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        sales = batch_df.filter(star.calendar.contains()).withColumn(
            "on_time", explode(on_time_flags)
        )
        product_days = build_day_table(sales, "store_key", "product_key", "on_time")
        subcategory_days = spread_join(
            product_days, subcategory_lookup, "product_key"
        ).drop("product_key")
        with cached(merge_day_masks(subcategory_days)) as incoming_days:
            new_days = _append_new_days(
                draft, "subcategory_days", incoming_days, fold_every
            )
        increments = explode_days(new_days).selectExpr(
            "date_key",
            "subcategory_code",
            "IF(on_time, 0L, 1L) AS store_day_count",
            "IF(on_time, -1L, 1L) AS late_store_days",
        )
        add_to_totals(
            draft, DAILY_STORE_DAYS, increments, "date_key", "subcategory_code"
        )

    create_missing_tables(warehouse, _DAILY_TABLES)
    return apply_each_batch_once(
        star.sales, process_batch, warehouse, DAILY_STORE_DAYS, trigger_interval
    )


def maintain_yoy(
    star: Star,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain the year-over-year sales amount per store day for each country.

    Each batch adds all of its amounts to the running totals, but only previously unseen store days.
    """
    named_ranges = star.calendar.named_ranges()
    ytd = named_ranges["YTD"]
    prior_ytd = named_ranges["PriorYTD"]
    country_lookup = star.stores.select("store_key", "country")

    def amount_per_store_day(predicate: str) -> Column:
        amount = expr(f"sum(amount) FILTER (WHERE {predicate})")
        return safe_divide(amount, expr(f"sum(store_days) FILTER (WHERE {predicate})"))

    per_day_ytd = amount_per_store_day("is_ytd")
    per_day_prior = amount_per_store_day("NOT is_ytd")
    measures = (
        per_day_ytd.alias("per_day_ytd"),
        per_day_prior.alias("per_day_prior"),
        blank_subtract(per_day_ytd, per_day_prior).alias("yoy_delta"),
        relative_change(per_day_ytd, per_day_prior).alias("yoy_change"),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        block_totals = (
            replace(star, sales=batch_df)
            .sales_with(
                "store_key", "date_key", "extended_amount", during=[ytd, prior_ytd]
            )
            .withColumns(
                {"is_ytd": is_within_range_bounds([ytd]), "day_block": day_block()}
            )
            .groupBy("store_key", "is_ytd", "day_block")
            .agg(
                bit_or(day_mask()).alias("day_mask"),
                F.sum("extended_amount").alias("amount"),
            )
        )
        with cached(block_totals):
            new_days = _append_new_days(
                draft, "trading_days", block_totals.drop("amount"), fold_every
            )
            increments = union_by_name(
                block_totals, new_days.withColumn("store_days", bit_count("day_mask"))
            )
            country_increments = increments.join(country_lookup, "store_key", "left")
            totals = add_to_totals(
                draft, "country_totals", country_increments, "country", "is_ytd"
            )
        result = (
            totals.groupBy("country").agg(*measures).filter("yoy_delta IS NOT NULL")
        )
        draft.write(YOY_BY_COUNTRY, result)

    create_missing_tables(warehouse, _YOY_TABLES)
    return apply_each_batch_once(
        star.sales, process_batch, warehouse, YOY_BY_COUNTRY, trigger_interval
    )


def _append_new_days(
    draft: Draft, table_name: str, incoming_days: DataFrame, fold_every: int
) -> DataFrame:
    """Append and return the days not already in a day table, compacting it when needed."""
    new_days = draft.append(
        table_name, find_new_days(incoming_days, draft.read(table_name))
    )
    if len(draft.tables[table_name].writes) > fold_every:
        draft.write(table_name, merge_day_masks(draft.read(table_name)))
    return new_days
