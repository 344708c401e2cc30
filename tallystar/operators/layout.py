"""Table size estimation, task sizing and file layout."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallystar.session import materialize, overridden

TARGET_FILE_BYTES = 256 << 20

# A row takes a few bytes on disk but about a hundred in memory during a sort.
MAX_SORTED_ROWS = 3_000_000

# Shuffle read size per task for stages with row fan-out.
SMALL_TASK_BYTES = 16 << 20
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Input split size for high-cardinality aggregations, where nearly every row may be a new group.
SMALL_SPLIT_BYTES = 32 << 20
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Maximum on-disk source bytes per shuffle partition. Rows take more space when shuffled.
SOURCE_BYTES_PER_PARTITION = 8 << 20
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Tables below the target file size are still written by a few tasks, with this minimum file size.
_MIN_FILE_BYTES = 1 << 20
_SMALL_TASK_COUNT = 8

_VALUE_BYTES = {"boolean": 1, "int": 4, "date": 4, "bigint": 8, "double": 8}


def get_source_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the source tables of ``df``, or None if any is unknown."""
    total_bytes = sum(int(leaf.stats().sizeInBytes()) for leaf in _get_plan_leaves(df))
    return (
        total_bytes
        if total_bytes < _get_sql_conf(df.sparkSession).defaultSizeInBytes()
        else None
    )


def get_source_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint that is stable while the query and source files are unchanged.

    Uses Spark's cached Parquet file listing, and returns an empty string if a source has none.
    """
    fingerprint_parts = [df._jdf.queryExecution().analyzed().canonicalized().toString()]
    for leaf in _get_plan_leaves(df):
        if (
            leaf.nodeName() != "LogicalRelation"
            or leaf.relation().toString() != "parquet"
        ):
            return ""
        file_index = leaf.relation().location()
        if file_index.getClass().getSimpleName() != "InMemoryFileIndex":
            return ""
        listing = file_index.allFiles().toString()
        fingerprint_parts += sorted(
            re.findall(r"path=.*?modification_time=\d+", listing)
        )
    return hashlib.sha256("\n".join(fingerprint_parts).encode()).hexdigest()[:32]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the total source size of ``df`` is within the session's broadcast threshold.

    Spark estimates a join's size by multiplying its input sizes, so it would never auto-broadcast
    a denormalized dimension. Use this only when ``df`` has no more rows than its sources.
    """
    source_bytes = get_source_bytes(df)
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return source_bytes is not None and source_bytes <= threshold


def rows_fit_broadcast(df: DataFrame) -> bool:
    """Check :func:`fits_broadcast`, and that one 64-bit key per row also fits the threshold.

    Millions of keys may compress to almost nothing, but each needs an entry in the broadcast hash
    table. The rows are therefore counted in one pass if the sources are small.
    """
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return fits_broadcast(df) and df.count() * _VALUE_BYTES["bigint"] <= threshold


def columns_fit_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow projection of a wide table is small enough to broadcast.

    If :func:`rows_fit_broadcast` is false, the columns' uncompressed size is measured in one pass.
    """
    return rows_fit_broadcast(df) or values_fit_broadcast(df)


def values_fit_broadcast(df: DataFrame) -> bool:
    """Check in one pass whether the uncompressed size of ``df`` fits the broadcast threshold."""
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    width_exprs = (
        str(
            _VALUE_BYTES.get(
                dtype, f"4 + coalesce(octet_length(CAST(`{name}` AS STRING)), 0)"
            )
        )
        for name, dtype in df.dtypes
    )
    total_size = df.selectExpr(f"coalesce(sum({' + '.join(width_exprs)}), 0)")
    return threshold >= 0 and total_size.first()[0] <= threshold


def estimate_file_count(total_bytes: int, file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Estimate the number of output files for a table of ``total_bytes``."""
    min_files = min(_SMALL_TASK_COUNT, total_bytes // _MIN_FILE_BYTES)
    return max(ceil(total_bytes / file_bytes), min_files, 1)


def cluster_by(
    df: DataFrame, *columns: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Range-partition ``df`` by ``columns`` into sorted, evenly sized partitions.

    Rows with the same first column are co-located. Unlike hash partitioning, a value too large
    for one partition spans adjacent ones, split by the remaining columns and then by input
    partition ID. Regardless of compression ratio, each partition is limited to about
    :data:`MAX_SORTED_ROWS` rows.
    """
    source_bytes = get_source_bytes(df)
    partition_args = []
    if source_bytes is not None:
        partition_args = [
            max(
                estimate_file_count(source_bytes, file_bytes),
                ceil(df.count() / MAX_SORTED_ROWS),
            )
        ]
    partitioned = df.repartitionByRange(*partition_args, *columns, spark_partition_id())
    return partitioned.sortWithinPartitions(*columns)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at :data:`SMALL_SPLIT_BYTES` and shuffle reads at :data:`SMALL_TASK_BYTES`.

    Spark sizes tasks by compressed input bytes, which makes them too large for high-cardinality
    aggregations or when each row fans out to many sets or ranges. Only one thread can be in this
    context at a time, so code inside it must not wait for another thread that enters it.
    """
    sql_conf = _get_sql_conf(spark)
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    with overridden(spark, {_TASK_BYTES_SETTING: None, _SPLIT_BYTES_SETTING: None}):
        configured_bytes = java_utils.byteStringAsBytes(
            spark.conf.get(_TASK_BYTES_SETTING, "64m")
        )
        spark.conf.set(
            _TASK_BYTES_SETTING, str(min(configured_bytes, SMALL_TASK_BYTES))
        )
        split_bytes = min(sql_conf.filesMaxPartitionBytes(), SMALL_SPLIT_BYTES)
        spark.conf.set(_SPLIT_BYTES_SETTING, str(split_bytes))
        yield


def materialize_in_small_tasks(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` under :func:`small_tasks` if its sources are large.

    Task sizes are session settings, so they cannot be attached to a lazily evaluated DataFrame.
    If the sources fit in one small input split, ``df`` is returned unchanged.

    Adaptive query execution coalesces small partitions but does not split uniformly large ones,
    so the initial shuffle partition count also scales with the source size.
    """
    spark = df.sparkSession
    source_bytes = get_source_bytes(df) or 0
    if source_bytes <= SMALL_SPLIT_BYTES:
        return df
    with small_tasks(spark):
        configured_partitions = _get_sql_conf(spark).numShufflePartitions()
        partition_count = max(
            configured_partitions, ceil(source_bytes / SOURCE_BYTES_PER_PARTITION)
        )
        with overridden(spark, {_PARTITIONS_SETTING: str(partition_count)}):
            return materialize(df, label)


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
