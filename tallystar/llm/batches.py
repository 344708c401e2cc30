"""Helpers for running vectorized code on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.session import get_application_dir
from tallystar.sources.files import Location

# Processing a batch of text uses tens of times the batch size in memory.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_PACKAGE = "tallystar"
_ARCHIVE_NAME = f"{_PACKAGE}-modules.zip"
_ARCHIVE_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[..., Sequence[Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each batch. It must return columns matching ``schema``."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)
        # The Python worker outlives the task and would otherwise retain this memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size if it is not configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    with _ARCHIVE_LOCK:
        if not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            archive = Location(spark, get_application_dir(spark)) / _ARCHIVE_NAME
            archive.create(_zip_modules())
            sc.addPyFile(archive.uri())


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
