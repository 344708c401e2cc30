"""SparkSession setup and session-level helpers shared across jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.app.name": "tallystar",
    "spark.ui.enabled": "false",
    # Write all date range partitions concurrently to avoid sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Pre-aggregate hits run as a few very short jobs, so planning and codegen are a major cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SETTING_LOCKS: dict[str, threading.RLock] = {}
_WRITTEN_PATHS: ContextVar[list[str]] = ContextVar("written")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    Local sessions fall back to a temporary directory. Clusters must set a checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallystar-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the application's shared directory."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    The result is computed once, survives executor loss and has a size known to the optimizer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    _WRITTEN_PATHS.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` wrote inside the ``with`` block."""
    written_paths: list[str] = []
    token = _WRITTEN_PATHS.set(written_paths)
    try:
        yield
    finally:
        _WRITTEN_PATHS.reset(token)
        for path in written_paths:
            Location(spark, path).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        targets = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit.

    A per-setting lock serializes overrides, so a thread never saves another thread's override as
    the previous value. A value of None leaves the setting for the block itself to change.
    """
    with ExitStack() as stack:
        for name, value in sorted(settings.items()):
            stack.enter_context(_SETTING_LOCKS.setdefault(name, threading.RLock()))
            previous_value = spark.conf.get(name, None)
            if value is not None:
                spark.conf.set(name, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
        yield
