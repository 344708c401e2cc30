"""Size- and skew-aware strategies for joining a large table to a smaller one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallystar.operators.layout import (
    columns_fit_broadcast,
    fits_broadcast,
    rows_fit_broadcast,
    get_source_bytes,
)
from tallystar.session import materialize

# Each split of a skewed key is about 1 / SPLITS_PER_PARTITION of an average shuffle partition.
# Only the most frequent keys are salted; adaptive query execution (AQE) handles any other skew.
SPLITS_PER_PARTITION = 32
MAX_SALTED_KEYS = 256

# Dimension replicas may total this fraction of the fact table's size, subject to a minimum count.
_MAX_REPLICATION_RATIO = 0.25
_MIN_REPLICAS = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting it if small and otherwise using a salted join."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, how, like)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys that are skewed in ``rows``.

    Each skewed key gets a salt count proportional to its frequency, and its matches in ``table``
    are replicated per salt. Frequencies are counted up front on ``rows``, or on the similarly
    distributed ``like`` if ``rows`` is expensive to compute. For sales, use :func:`spread_join`.
    """
    splits_by_hash = _get_skewed_key_splits(rows if like is None else like, key)
    if not splits_by_hash:
        return shuffle_join(rows, table, [key], how)
    hashes = ", ".join(f"{key_hash}L" for key_hash in splits_by_hash)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in splits_by_hash.items()
    )
    salt_count = expr(
        f"IF(xxhash64({key}) IN ({hashes}), map({map_entries})[xxhash64({key})], 1)"
    )
    return _join_with_salts(rows, table, key, how, salt_count)


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keep_together: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension of any size, without scanning the fact table first.

    A dimension too large to broadcast is replicated up to a fraction of the fact table's size,
    and every key is salted across the replicas. AQE splits any partition that is still too large.

    With ``keep_together``, a key's rows from one input partition all get the same salt. This
    improves shuffle compression and downstream partial aggregation.
    """
    if rows_fit_broadcast(table):
        return rows.join(broadcast(table), key, how)
    replica_budget = (
        (get_source_bytes(rows) or 0)
        * _MAX_REPLICATION_RATIO
        // (get_source_bytes(table) or inf)
    )
    partition_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_count = max(min(int(replica_budget), partition_count), _MIN_REPLICAS)
    return _join_with_salts(rows, table, key, how, lit(salt_count), keep_together)


def attribute_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast a dimension projection if its measured size fits, else use :func:`spread_join`."""
    if columns_fit_broadcast(table):
        return rows.join(broadcast(table), key, how)
    return spread_join(rows, table, key, how, keep_together=True)


def shuffle_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates sizes from compressed files and ignores rows added by generators, so without
    the hint it may collect a table hundreds of times larger than the broadcast threshold.
    """
    return rows.join(table.hint("merge"), keys, how)


def join_in_one_task(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join two tables that both pass :func:`fits_broadcast`, without a shuffle or an extra job."""
    return left.coalesce(1).hint("shuffle_hash").join(right.coalesce(1), keys, how)


def flag_matched_rows(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str = "is_listed"
) -> DataFrame:
    """Add ``flag_column``, indicating whether each row's key exists in ``table``.

    The key must be unique in ``table``. Even for a huge table, unmatched keys are usually few.
    They are computed from the key column alone and joined instead, to avoid shuffling ``rows``.
    """
    lookup_keys = table.selectExpr(key, "true AS is_found")
    if rows_fit_broadcast(lookup_keys):
        joined = rows.join(broadcast(lookup_keys), key, "left")
        is_matched = "is_found IS NOT NULL"
    else:
        # Avoid an anti join, which the optimizer would push down below the distinct.
        referenced_keys = shuffle_join(
            rows.select(key).distinct(), lookup_keys, [key], "left"
        )
        unmatched_keys = materialize(
            referenced_keys.filter("is_found IS NULL").select(key), "unlisted"
        )
        joined = spread_join(
            rows, unmatched_keys.selectExpr(key, "true AS is_found"), key, "left"
        )
        is_matched = f"is_found IS NULL AND {key} IS NOT NULL"
    return joined.selectExpr(*rows.columns, f"{is_matched} AS {flag_column}")


def filter_matched_rows(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``table``, using :func:`flag_matched_rows`."""
    return flag_matched_rows(rows, table, key).filter("is_listed").drop("is_listed")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join keys from the left side only."""
    key_aliases = {key: f"matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _join_with_salts(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    salt_count: Column,
    keep_together: bool = False,
) -> DataFrame:
    # Include the partition ID so that exact duplicate rows are also distributed across salts.
    partition_id = spark_partition_id()
    salt = pmod(
        partition_id if keep_together else F.hash(partition_id, *rows.columns),
        salt_count,
    )
    replicated = table.withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    return shuffle_join(
        rows.withColumn("salt", salt), replicated, [key, "salt"], how
    ).drop("salt")


def _get_skewed_key_splits(rows: DataFrame, key: str) -> dict[int, int]:
    """Return a mapping from each skewed key's hash to its number of splits."""
    counts = rows.select(xxhash64(key).alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(
        counts.orderBy(desc("count"), "key_hash").take(MAX_SALTED_KEYS + 1)
    )
    total_rows = top_counts.pop(None, 0)
    partition_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_split = total_rows // (partition_count * SPLITS_PER_PARTITION) + 1
    splits_by_hash = {
        key_hash: count // rows_per_split for key_hash, count in top_counts.items()
    }
    return {key_hash: count for key_hash, count in splits_by_hash.items() if count > 1}
