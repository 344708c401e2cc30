"""Apply the product change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

_ORDER_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each product, breaking ties by highest ``update_id``.

    Supports both batch and streaming DataFrames.
    """
    payload_columns = [
        name for name in updates.columns if name not in ("product_key", *_ORDER_COLUMNS)
    ]
    latest_update = F.max(struct(*_ORDER_COLUMNS, *payload_columns)).alias("winner")
    return (
        updates.groupBy("product_key")
        .agg(latest_update)
        .select("product_key", "winner.*")
    )


def apply_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each product's latest update to ``products`` as an upsert or a delete."""
    latest_updates = get_latest_updates(updates)
    unchanged = products.join(latest_updates, "product_key", "left_anti")
    return unchanged.unionByName(
        latest_updates.filter("NOT is_deleted").select(*products.columns)
    )
