"""Write-audit-publish for Parquet tables, with atomic multi-table commits.

Every write goes to a new directory. A small versioned manifest lists each table's directories,
and creating the next manifest publishes them atomically. Readers stay on the snapshot they
opened, a failed job leaves only unreferenced directories, and no files are overwritten.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallystar.session import create_local_df, overridden
from tallystar.sources.files import Location
from tallystar.sources.schemas import conform_to_schema

_PUBLISHED = "_published"
_UNFINISHED = "_unfinished"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job published first, making this job's base version stale."""


@dataclass(frozen=True)
class Table:
    """A table's manifest entry. Partitioned tables list each partition directory."""

    schema: str
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    statistics: dict[str, dict[str, int | None]] = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        """The base directory of each write that contributes to this table."""
        return {"/".join(folder.split("/")[:2]) for folder in self.folders}

    @property
    def catalog_name(self) -> str:
        """The table's name in the session catalog. Requires a single-directory table."""
        [folder] = self.folders
        return re.sub(r"\W", "_", folder, flags=re.ASCII)

    def folders_of(self, partitions: Iterable[Any]) -> list[str]:
        """Return the directories for the given partition values."""
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return [folder for folder in self.folders if folder.endswith(suffixes)]


@dataclass
class Version:
    """A consistent snapshot of all tables. Version 0 means nothing has been published yet."""

    root: Location
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.root.spark

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's directories."""
        return [f"{self.root.path}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions.

        Analyzed tables are read through the catalog so the optimizer can use their statistics.
        """
        table = self.tables[name]
        if table.statistics and self.spark.catalog.tableExists(table.catalog_name):
            return self.spark.table(table.catalog_name)
        folders = table.folders if partitions is None else table.folders_of(partitions)
        return self._read_folders(table, folders)

    def draft(self) -> Draft:
        """Create a draft of the next version based on this one."""
        return Draft(
            self.root, self.number + 1, dict(self.tables), dict(self.properties)
        )

    def snapshot(self) -> Version:
        """Return a snapshot of the current tables, isolated from later writes."""
        return Version(self.root, self.number, dict(self.tables), dict(self.properties))

    def resume_draft(self, name: str) -> Draft | None:
        """Load the next version's latest :meth:`Draft.save` checkpoint for ``name``, if any."""
        manifests = _list_manifests(
            self.root / f"{_UNFINISHED}/{self.number + 1}-{name}", last=1
        )
        return Draft(self.root, **_read_manifest(manifests[0])) if manifests else None

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], table.schema)
        if table.partition_by is None:
            return self.spark.read.schema(table.schema).parquet(*paths)
        paths_by_base = defaultdict(list)
        for path in paths:
            paths_by_base[path.rpartition("/")[0]].append(path)
        dfs = [
            self.spark.read.schema(table.schema)
            .option("basePath", base)
            .parquet(*partition_paths)
            for base, partition_paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs)


class Draft(Version):
    """A staged version whose changes are invisible to readers until :meth:`publish`."""

    def create(self, name: str, schema: str, partition_by: str | None = None) -> None:
        """Create an empty table, replacing any existing table of the same name."""
        self.tables[name] = Table(" ".join(schema.split()), partition_by)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without modifying existing files, and return the new rows as stored."""
        table = self.tables[name]
        new_folders = self._write_folders(
            name, conform_to_schema(df, table.schema), table.partition_by
        )
        self.tables[name] = replace(
            table, folders=table.folders + new_folders, statistics={}
        )
        return self._read_folders(table, new_folders)

    def write(self, name: str, df: DataFrame, schema: str | None = None) -> DataFrame:
        """Replace a table's contents, using ``schema`` if given or the schema of ``df``."""
        self.create(name, schema or df.schema.toNullable().toDDL())
        return self.append(name, df)

    def append_split(
        self, df: DataFrame, target_table: Column, names: Sequence[str]
    ) -> None:
        """Append to multiple tables in one pass, routing each row by ``target_table``."""
        # One concurrent writer per table avoids sorting each task's rows by table.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(names) + 1)}
        with overridden(df.sparkSession, writer_conf):
            new_folders = self._write_folders(
                names[0], df.withColumn("table", target_table), "table"
            )
        for name in names:
            table = self.tables[name]
            folders = [
                folder for folder in new_folders if folder.endswith(f"/table={name}")
            ]
            self.tables[name] = replace(
                table, folders=table.folders + folders, statistics={}
            )

    def drop_partitions(self, name: str, partitions: Iterable[Any]) -> None:
        """Remove the given partitions from a table's manifest entry."""
        table = self.tables[name]
        dropped_folders = set(table.folders_of(partitions))
        remaining_folders = [
            folder for folder in table.folders if folder not in dropped_folders
        ]
        self.tables[name] = replace(table, folders=remaining_folders, statistics={})

    def save(self, name: str) -> None:
        """Checkpoint the draft so a restarted job can resume from it."""
        log_dir = self.root / f"{_UNFINISHED}/{self.number}-{name}"
        checkpoint_count = len(log_dir.names("*.json"))
        self._write_manifest(log_dir / f"{checkpoint_count + 1:010d}.json")

    def publish(self) -> Version:
        """Commit the draft as the latest version visible to readers."""
        try:
            self._write_manifest(self.root / f"{_PUBLISHED}/{self.number:010d}.json")
        except FileExistsError as error:
            message = f"version {self.number} of {self.root.path} is already published"
            raise ConcurrentUpdateError(message) from error
        return self.snapshot()

    def publish_unless_like(self, previous: Version) -> Version:
        """Publish the draft, or return ``previous`` if nothing has changed."""
        is_unchanged = (self.tables, self.properties) == (
            previous.tables,
            previous.properties,
        )
        return previous if is_unchanged else self.publish()

    def _write_folders(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> list[str]:
        folder = f"{name}/{self.number}-{uuid.uuid4().hex[:12]}"
        target = self.root / folder
        df.write.parquet(target.path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [f"{folder}/{entry}" for entry in target.names("*=*")]

    def _write_manifest(self, target: Location) -> None:
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        content = {
            "number": self.number,
            "properties": self.properties,
            "tables": tables,
        }
        target.create(json.dumps(content, indent=1).encode())


class Warehouse:
    """A storage location for a set of versioned tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)

    def latest(self) -> Version:
        """Return the latest published version."""
        versions = self._last_versions(1)
        return versions[0] if versions else Version(self.root)

    def publish_table(
        self, name: str, df: DataFrame, schema: str | None = None
    ) -> DataFrame:
        """Publish a new version with one table replaced, and return that table as stored."""
        draft = self.latest().draft()
        stored_df = draft.write(name, df, schema)
        draft.publish()
        return stored_df

    def expired_paths(self, keep_versions: int = 2) -> list[str]:
        """List directories to clean up: those unused by retained versions and running jobs."""
        if keep_versions < 1:
            raise ValueError("at least the latest version must be kept")
        retained_versions = self._last_versions(keep_versions)
        latest_number = retained_versions[-1].number if retained_versions else 0
        tables = [
            table for version in retained_versions for table in version.tables.values()
        ]
        referenced = {folder for table in tables for folder in table.folders}
        partitioned_writes = {
            write_dir for table in tables for write_dir in table.writes
        } - referenced
        candidates = []
        for name in sorted(
            {name for version in retained_versions for name in version.tables}
        ):
            for entry in (self.root / name).names():
                if (write_dir := f"{name}/{entry}") in partitioned_writes:
                    candidates += [
                        f"{write_dir}/{partition}"
                        for partition in (self.root / write_dir).names("*=*")
                    ]
                elif int(entry.partition("-")[0]) <= latest_number:
                    candidates.append(write_dir)
        return [
            f"{self.root.path}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _last_versions(self, count: int) -> list[Version]:
        manifests = _list_manifests(self.root / _PUBLISHED, last=count)
        return [
            Version(self.root, **_read_manifest(manifest)) for manifest in manifests
        ]


def _list_manifests(log_dir: Location, last: int) -> list[Location]:
    return [log_dir / name for name in log_dir.names("*.json", last)]


def _read_manifest(manifest: Location) -> dict[str, Any]:
    content = json.loads(manifest.read_text())
    content["tables"] = {
        name: Table(**table) for name, table in content["tables"].items()
    }
    return content
