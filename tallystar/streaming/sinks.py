"""Streaming sinks that store checkpoints and output in the same warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.session import passing_scratch
from tallystar.sources.folder import validate_batch_columns
from tallystar.sources.warehouse import Draft, Warehouse


def create_missing_tables(
    warehouse: Warehouse, schemas: Mapping[str, str], partition_by: str | None = None
) -> None:
    """Publish any missing tables as empty tables so they can always be read."""
    draft = warehouse.latest().draft()
    missing = schemas.keys() - draft.tables.keys()
    for name in missing:
        draft.create(name, schemas[name], partition_by)
    if missing:
        draft.publish()


def apply_each_batch_once(
    stream_df: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Publish one version per micro-batch by applying ``process_batch`` to a new draft.

    The batch ID is committed with the output, so a batch replayed after a restart is skipped.
    ``trigger_interval`` is a processing-time interval such as ``"1 hour"``; if None, the stream
    processes all available data and stops. A file with a missing column fails the stream before
    its batch is applied.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.latest().draft()
        if batch_id > draft.properties.get(f"{stream_name}_batch", -1):
            validate_batch_columns(batch_df)
            with passing_scratch(warehouse.spark):
                process_batch(draft, batch_df)
            draft.properties[f"{stream_name}_batch"] = batch_id
            draft.publish()

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(
        checkpointLocation=(warehouse.root / f"_streams/{stream_name}").path
    )


def add_to_totals(
    draft: Draft, table_name: str, increments: DataFrame, *keys: str
) -> DataFrame:
    """Add ``increments`` to the running totals grouped by ``keys`` and return the updated table."""
    totals = draft.read(table_name)
    sum_exprs = (
        F.sum(column).alias(column) for column in totals.columns if column not in keys
    )
    updated_totals = (
        totals.unionByName(increments.select(*totals.columns))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return draft.write(table_name, updated_totals, draft.tables[table_name].schema)
