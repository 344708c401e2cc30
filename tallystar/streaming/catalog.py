"""Streaming jobs for product updates and logged report cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.calendar import Calendar
from tallystar.operators.cell_selections import (
    count_misses,
    enrich_cells,
    match_filters,
)
from tallystar.operators.joins import lookup, union_by_name
from tallystar.operators.product_sets import (
    GROUP_COLUMNS,
    SetDefinition,
    build_group_members,
    compute_group_signatures,
)
from tallystar.operators.product_updates import apply_updates, get_latest_updates
from tallystar.session import materialize
from tallystar.sources.warehouse import Draft, Warehouse
from tallystar.streaming import sinks

GROUP_SIGNATURES = "group_signatures"
HOURLY_MISSES = "hourly_misses"

_LATEST_UPDATES_TABLE = "winning_updates"
_HOURLY_SCHEMA = "asked_date DATE, asked_hour INT, cell_count BIGINT, miss_count BIGINT"


def maintain_signatures(
    updates: DataFrame,
    products: DataFrame,
    definition: SetDefinition,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each product group's signature as ``updates`` are applied to ``products``.

    The latest update per product is stored, including deletes, so stale out-of-order updates
    are ignored. Signatures are recomputed only for groups that a batch's products leave or join.
    Recomputation is required because a minimum cannot be updated incrementally on removal.
    """
    group_key = struct(*GROUP_COLUMNS).alias("product_group")

    def get_members(latest_updates: DataFrame) -> DataFrame:
        return build_group_members(
            apply_updates(products, latest_updates), definition
        ).select("*", group_key)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        previous_updates = draft.read(_LATEST_UPDATES_TABLE)
        current_updates = draft.write(
            _LATEST_UPDATES_TABLE,
            get_latest_updates(union_by_name(previous_updates, batch_df)),
        )
        affected_members = union_by_name(
            get_members(previous_updates), get_members(current_updates)
        ).join(batch_df, "product_key", "left_semi")
        affected_groups = materialize(
            affected_members.select("product_group").distinct(), "touched-groups"
        )
        recomputed_df = compute_group_signatures(
            lookup(
                get_members(current_updates),
                affected_groups,
                "product_group",
                "left_semi",
            )
        )
        unchanged_df = draft.read(GROUP_SIGNATURES).select("*", group_key)
        unchanged_df = unchanged_df.join(
            affected_groups, "product_group", "left_anti"
        ).drop("product_group")
        draft.write(GROUP_SIGNATURES, union_by_name(unchanged_df, recomputed_df))

    draft = warehouse.latest().draft()
    if _LATEST_UPDATES_TABLE not in draft.tables:
        draft.create(_LATEST_UPDATES_TABLE, updates.schema.toDDL())
        draft.write(
            GROUP_SIGNATURES,
            compute_group_signatures(build_group_members(products, definition)),
        )
        draft.publish()
    return sinks.apply_each_batch_once(
        updates, process_batch, warehouse, GROUP_SIGNATURES, trigger_interval
    )


def monitor_misses(
    cells: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
    calendar: Calendar,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of logged report cells and pre-aggregate misses."""
    hour_columns = {"asked_date": to_date("asked_at"), "asked_hour": hour("asked_at")}

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        enriched_cells = enrich_cells(
            batch_df, calendar, calendar.ranges()
        ).withColumns(hour_columns)
        increments = count_misses(
            enriched_cells,
            match_filters(enriched_cells, products, catalog),
            *hour_columns,
        )
        sinks.add_to_totals(draft, HOURLY_MISSES, increments, *hour_columns)

    sinks.create_missing_tables(warehouse, {HOURLY_MISSES: _HOURLY_SCHEMA})
    return sinks.apply_each_batch_once(
        cells, process_batch, warehouse, HOURLY_MISSES, trigger_interval
    )
