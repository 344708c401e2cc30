"""Tests for atomic multi-table publishing and the session helpers used by jobs."""

from __future__ import annotations

import threading
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallystar.session import (
    CHECKPOINT_SETTING,
    get_application_dir,
    run_in_parallel,
    materialize,
    overridden,
    passing_scratch,
)
from tallystar.sources.files import Location
from tallystar.sources.schemas import MissingColumnError
from tallystar.sources.warehouse import ConcurrentUpdateError


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_draft_is_invisible_until_published_and_readers_keep_their_snapshot(
    spark, warehouse
):
    warehouse.publish_table("a", spark.range(2))
    snapshot = warehouse.latest()
    draft = snapshot.draft()
    draft.write("a", spark.range(5))
    draft.write("b", spark.range(1))
    assert warehouse.latest().tables == snapshot.tables

    draft.publish()
    assert ids(warehouse.latest().read("a")) == [0, 1, 2, 3, 4]
    assert ids(warehouse.latest().read("b")) == [0]
    assert ids(snapshot.read("a")) == [0, 1]


def test_publishing_stale_draft_raises_concurrent_update_error(warehouse):
    first_draft = warehouse.latest().draft()
    second_draft = warehouse.latest().draft()
    first_draft.properties["writer"] = "first"
    first_draft.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_draft.publish()
    assert warehouse.latest().properties == {"writer": "first"}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path, scheme):
    writer_ids = "abcdefgh"
    barrier = threading.Barrier(8)

    def try_create(file: Location, writer_id: str) -> str:
        barrier.wait()
        try:
            file.create(writer_id.encode())
        except FileExistsError:
            return ""
        return writer_id

    for attempt in range(20):
        file = Location(spark, f"{scheme}{tmp_path}/a b/{attempt}.json")
        results = run_in_parallel(
            spark, *(partial(try_create, file, writer_id) for writer_id in writer_ids)
        )
        assert "".join(results) == file.read_text()


def test_partitions_from_multiple_writes_are_read_as_one_table(spark, warehouse):
    draft = warehouse.latest().draft()
    draft.create("t", "id BIGINT, part BIGINT", partition_by="part")
    draft.append("t", spark.range(4).selectExpr("id", "1 + id % 2 * 10 AS part"))
    draft.drop_partitions("t", [1])
    draft.append("t", spark.range(8, 10).selectExpr("id", "1 + id % 2 * 10 AS part"))
    version = draft.publish()
    assert ids(version.read("t")) == [1, 3, 8, 9]
    assert ids(version.read("t", [1])) == [8]
    assert version.read("t", [5]).dtypes == version.read("t").dtypes
    [dropped_path] = warehouse.expired_paths(keep_versions=1)
    assert ids(spark.read.parquet(dropped_path)) == [0, 2]


def test_publish_table_enforces_declared_schema(spark, warehouse):
    df = spark.range(1).selectExpr("'x' AS extra", "CAST(id AS INT) AS id")
    assert warehouse.publish_table("t", df, "id BIGINT").dtypes == [("id", "bigint")]
    with pytest.raises(MissingColumnError, match="name"):
        warehouse.publish_table("t", df, "id BIGINT, name STRING")


def test_expired_paths_exclude_recent_versions_and_unpublished_drafts(spark, warehouse):
    warehouse.publish_table("kept", spark.range(1))
    paths = []
    for _ in range(3):
        warehouse.publish_table("t", spark.range(1))
        paths += warehouse.latest().paths("t")
    warehouse.latest().draft().write("t", spark.range(1))
    assert warehouse.expired_paths(keep_versions=2) == paths[:1]
    assert all(Path(path).exists() for path in paths)


def test_materialize_writes_to_application_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    app_dir_name = Path(get_application_dir(spark)).name
    assert ids(materialized_df) == [0, 1, 2]
    assert all(app_dir_name in path for path in materialized_df.inputFiles())


def test_scratch_cleanup_deletes_only_files_written_inside_context(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with passing_scratch(spark):
        [inner_df] = run_in_parallel(spark, lambda: materialize(outer_df, "numbers"))
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert ids(outer_df) == [0, 1, 2] and not any(file.exists() for file in files)


def test_concurrent_overrides_restore_original_config(spark):
    config_key = "spark.sql.statistics.ndv.maxError"

    def read_with_override(value: str, delay_seconds: float) -> str:
        time.sleep(delay_seconds)
        with overridden(spark, {config_key: value}):
            time.sleep(0.2)
            return spark.conf.get(config_key)

    observed_values = run_in_parallel(
        spark,
        lambda: read_with_override("0.1", 0),
        lambda: read_with_override("0.2", 0.1),
    )
    assert (
        observed_values == ["0.1", "0.2"] and spark.conf.get(config_key, None) is None
    )


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_application_dir(configured_session) == "hdfs:///shared/tallystar-app"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_application_dir(make_fake_cluster_session({}))
