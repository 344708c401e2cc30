"""Column statistics for Spark's optimizer and for data profiling."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.session import create_local_df, overridden
from tallystar.sources.files import Location
from tallystar.sources.warehouse import Draft, Version

# Maps each stored column statistic to its field name in Spark's DESCRIBE output.
_DESCRIBE_FIELDS = {
    "null_count": "num_nulls",
    "min_value": "min",
    "max_value": "max",
    "distinct_estimate": "distinct_count",
}

# Half of Spark's default standard error for the number of distinct values.
_NDV_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.025"}


def register_table(spark: SparkSession, sql_name: str, path: str, schema: str) -> None:
    """Register an external Parquet table, replacing any external table of the same name."""
    if spark.catalog.tableExists(sql_name):
        if spark.catalog.getTable(sql_name).tableType != "EXTERNAL":
            raise ValueError(f"{sql_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {sql_name}")
    uri = Location(spark, path).uri()
    spark.catalog.createTable(sql_name, uri, "parquet", StructType.fromDDL(schema))


def analyze_keys(draft: Draft, table_name: str, keys: Sequence[str]) -> None:
    """Compute statistics for the integer ``keys`` of a single-directory table in one scan.

    The table and its statistics are registered in the session catalog for subsequent reads.
    The catalog may not outlive the session, so the statistics are also stored in the manifest.
    """
    spark = draft.spark
    sql_name = draft.tables[table_name].catalog_name
    [path] = draft.paths(table_name)
    register_table(spark, sql_name, path, draft.tables[table_name].schema)
    with overridden(spark, _NDV_SETTINGS):
        spark.sql(
            f"ANALYZE TABLE {sql_name} COMPUTE STATISTICS FOR COLUMNS {', '.join(keys)}"
        )

    def describe(column: str = "") -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in spark.sql(f"DESC EXTENDED {sql_name} {column}").collect()
        }

    row_count = int(re.search(r"(\d+) rows", describe()["Statistics"])[1])
    statistics = {}
    for key, column_info in zip(keys, map(describe, keys)):
        statistics[key] = {"row_count": row_count} | {
            stat_name: None if column_info[field] == "NULL" else int(column_info[field])
            for stat_name, field in _DESCRIBE_FIELDS.items()
        }
    draft.tables[table_name] = replace(draft.tables[table_name], statistics=statistics)


def read_statistics(version: Version, table_name: str) -> DataFrame:
    """Return a table's published statistics, one row per analyzed column."""
    stat_names = ("row_count", *_DESCRIBE_FIELDS)
    rows = [
        (column, *(column_stats[name] for name in stat_names))
        for column, column_stats in version.tables[table_name].statistics.items()
    ]
    schema = ", ".join(
        ["column_name STRING", *(f"{name} BIGINT" for name in stat_names)]
    )
    return create_local_df(version.spark, rows, schema)
