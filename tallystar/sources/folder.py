"""Read a directory of source tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    expr,
    input_file_name,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from tallystar.session import run_in_parallel
from tallystar.sources.files import Location, escape_glob
from tallystar.sources.schemas import (
    SOURCE_SCHEMAS,
    MissingColumnError,
    conform_to_schema,
    get_source_columns,
)

# Metadata key that holds a streamed column's physical name in the source files.
_STORED_AS_KEY = "tallystar.stored_as"


@dataclass(frozen=True)
class Source:
    """Reads the tables in a source directory using their declared schemas.

    ``renames`` maps physical column names to declared names, per table, where they differ.
    """

    spark: SparkSession
    folder: str
    renames: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._read(self.spark.read, name, self.path(name))

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream.

        Existing files are validated immediately, and later ones by :func:`validate_batch_columns`.
        """
        location = Location(self.spark, self.path(name))
        if location.exists() and location.size():
            self.verify(name)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # Spark can only stream a single file through a glob pattern, hence the braces.
        df = self._read(reader, name, self.path(f"{{{name}}}"))
        name_pairs = zip(df.columns, self._stored_schema(name).names)
        tagged_columns = [
            df[col].alias(col, metadata={_STORED_AS_KEY: physical})
            for col, physical in name_pairs
        ]
        return df.select(tagged_columns)

    def verify(self, *names: str) -> None:
        """Raise if any table file is missing a declared column, which Spark would read as null."""
        run_in_parallel(self.spark, *(partial(self._verify, name) for name in names))

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of the tables' top-level paths and their modification times."""
        locations = [Location(self.spark, self.path(name)) for name in names]
        state = [(location.path, location.modified_at()) for location in locations]
        return hashlib.sha256(repr(state).encode()).hexdigest()[:16]

    def _verify(self, name: str) -> None:
        path = self.path(name)
        inferred_df = self.spark.read.parquet(path)
        conform_to_schema(inferred_df, SOURCE_SCHEMAS[name], self.renames.get(name))
        if Location(self.spark, path).is_folder():
            _require_columns(self.spark, [path], self._stored_schema(name))

    def _stored_schema(self, name: str) -> StructType:
        physical_names = {
            declared: physical
            for physical, declared in self.renames.get(name, {}).items()
        }
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        fields = [
            StructField(physical_names.get(col.name, col.name), col.dataType)
            for col in schema
        ]
        return StructType(fields)

    def _read(
        self, reader: DataFrameReader | DataStreamReader, name: str, path: str
    ) -> DataFrame:
        if not self.renames.get(name):
            return reader.schema(SOURCE_SCHEMAS[name]).parquet(path)
        return (
            reader.schema(self._stored_schema(name))
            .parquet(path)
            .toDF(*get_source_columns(name))
        )


def validate_batch_columns(batch_df: DataFrame) -> None:
    """Raise if an input file of a :meth:`Source.stream` micro-batch lacks one of the batch's columns.

    Spark only exposes a micro-batch's input files through its rows, so this requires a scan. At
    most ``files_per_batch`` file names are collected. Batches from other streams are skipped.
    """
    tagged_fields = (col for col in batch_df.schema if _STORED_AS_KEY in col.metadata)
    if fields := [
        StructField(col.metadata[_STORED_AS_KEY], col.dataType) for col in tagged_fields
    ]:
        files = batch_df.select(input_file_name()).distinct().collect()
        if paths := [escape_glob(unquote(uri)) for [uri] in files if uri]:
            _require_columns(batch_df.sparkSession, paths, StructType(fields))


def _require_columns(spark: SparkSession, paths: list[str], schema: StructType) -> None:
    if missing := _find_missing_columns(spark, paths, schema).first():
        raise MissingColumnError(f"missing column {missing.column} in {missing.file}")


def _find_missing_columns(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Return a (``file``, ``column``) row for each missing column, computed on the executors.

    Spark fills a missing column with its default value. The table is read with two different
    defaults, and a column is missing if a file's first row matches the default both times. The
    defaults are unlikely sentinel values, so Parquet statistics let Spark skip a complete file
    after reading only its footer.
    """
    probes = []
    for sentinel_index in (0, 1):
        defaults = {
            col.name: _get_sentinel_literals(col.dataType)[sentinel_index]
            for col in schema
        }
        fields = [
            StructField(
                col.name, col.dataType, metadata={"EXISTS_DEFAULT": defaults[col.name]}
            )
            for col in schema
        ]
        is_default = {
            name: expr(f"`{name}` = {value}") for name, value in defaults.items()
        }
        names = array_compact(
            array(*(when(cond, name) for name, cond in is_default.items()))
        )
        df = spark.read.schema(StructType(fields)).parquet(*paths)
        first_rows = df.filter(reduce(or_, is_default.values())).filter(
            "_metadata.row_index = 0"
        )
        probes.append(
            first_rows.select("_metadata.file_path", explode(names)).toDF(
                "file", "column"
            )
        )
    return probes[0].intersect(probes[1])


def _get_sentinel_literals(data_type: DataType) -> list[str]:
    """Return two distinct SQL literals of ``data_type`` to use as sentinel values."""
    if isinstance(data_type, ArrayType):
        return [
            f"array({value})" for value in _get_sentinel_literals(data_type.elementType)
        ]
    if isinstance(data_type, BooleanType):
        return ["false", "true"]
    values = (
        ("-2147483647", "-2147483646")
        if isinstance(data_type, NumericType)
        else ("1701", "1702")
    )
    return [f"CAST('{value}' AS {data_type.simpleString()})" for value in values]
