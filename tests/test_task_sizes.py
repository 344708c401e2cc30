"""Tests for task sizing and the number of shuffles applied to sales data."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallystar import (
    Build,
    SetDefinition,
    Source,
    Star,
    StoreDays,
    Total,
    rebuild,
    retail,
)
from tallystar.jobs import audit
from tallystar.jobs.rebuild import append_counts
from tallystar.operators import layout
from tallystar.plans import cell_log
from tallystar.plans.answer import answer
from tallystar.plans.report import Report
from tallystar.plans.scan import SalesScan
from tallystar.queries import builds, estimates, reports, streams, tables
from tallystar.session import materialize, overridden
from tallystar.sources.warehouse import Draft
from tests.comparing import assert_same_rows, get_operator_input_plan

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def combined(monkeypatch) -> list[DataFrame]:
    """Capture the aggregated DataFrame produced by each sales scan."""
    aggregated_dfs = []
    original_combine = SalesScan._combine

    def combine_spy(scan, df):
        aggregated_dfs.append(original_combine(scan, df))
        return aggregated_dfs[-1]

    monkeypatch.setattr(SalesScan, "_combine", combine_spy)
    return aggregated_dfs


def assert_no_group_per_store_day(aggregated_df: DataFrame) -> None:
    masks_df = aggregated_df.filter("day_mask IS NOT NULL")
    assert masks_df.filter("day_class IS NOT NULL").isEmpty()
    assert not masks_df.filter("bit_count(day_mask) > 1").isEmpty()


def test_weekday_report_aggregates_days_into_bitmasks(spark, odd_dir, combined):
    reports.weekday_month_report(spark, odd_dir)
    assert_no_group_per_store_day(*combined)


def test_formatted_report_aggregates_days_into_bitmasks(spark, odd_dir, combined):
    reports.formatted_report(spark, odd_dir)
    assert_no_group_per_store_day(*combined)


def test_trading_calendar_aggregates_days_into_bitmasks(spark, odd_dir, combined):
    reports.trading_calendar(spark, odd_dir)
    assert_no_group_per_store_day(*combined)


def get_exchange_nodes(df: DataFrame) -> list[str]:
    nodes = get_operator_input_plan(df, "AdaptiveSparkPlan").splitlines()
    return [node for node in nodes if node.startswith("Exchange")]


def test_audit_does_not_shuffle_by_signature_and_date(star, build):
    signature_shuffles = [
        s
        for s in get_exchange_nodes(audit.compare_counts(build, star.sales))
        if "signature" in s
    ]
    assert signature_shuffles and not any(
        "date_key" in shuffle for shuffle in signature_shuffles
    )


@pytest.mark.parametrize(
    ("configured", "used"), [("1g", layout.SMALL_TASK_BYTES), ("1k", 1024)]
)
def test_small_tasks_caps_and_restores_advisory_partition_size(spark, configured, used):
    with overridden(spark, {ADVISORY_PARTITION_SIZE_KEY: configured}):
        with layout.small_tasks(spark):
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(used)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == configured


def assert_file_row_counts_bounded(stored_df: DataFrame, sales_df: DataFrame) -> None:
    row_counts = [
        row_count
        for _, row_count in stored_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        sum(row_counts) == sales_df.count()
        and max(row_counts) < 2 * layout.MAX_SORTED_ROWS
    )


def test_broadcast_dimension_filters_sales_before_shuffle(spark, sample_dir):
    star = retail.load_star(Source(spark, sample_dir))
    report = Report(
        retail.measures("sales_amount"), ["product_name"], {"territory_group": "West"}
    )
    threshold = str(layout.get_source_bytes(star.territories))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        shuffles = get_exchange_nodes(answer(star, report))
    assert any("product_key" in shuffle for shuffle in shuffles)
    assert not any("territory_key" in shuffle for shuffle in shuffles)


def test_ytd_history_aggregates_days_into_bitmasks(spark, odd_dir, combined):
    reports.ytd_history(spark, odd_dir)
    assert_no_group_per_store_day(*combined)


def test_increments_are_aggregated_only_after_shuffle(build):
    draft = build.version.draft()
    append_counts(draft, build.counts(), "increments")
    counts_df = Build(draft).counts()
    doubled_count = col("store_day_count") * 2
    assert "Aggregate" not in get_operator_input_plan(counts_df, "Exchange")
    assert_same_rows(
        counts_df, build.counts().withColumn("store_day_count", doubled_count)
    )


def test_retractions_are_aggregated_only_after_shuffle(build):
    draft = build.version.draft()
    decrements_df = build.counts().withColumn(
        "store_day_count", -col("store_day_count")
    )
    append_counts(draft, decrements_df.filter("store_key = 7"), "increments")
    counts_df = Build(draft).counts()
    assert "Aggregate" not in get_operator_input_plan(counts_df, "Exchange")
    assert_same_rows(counts_df, build.counts().filter("store_key IS DISTINCT FROM 7"))


def test_sales_star_view_does_not_salt_by_row_hash(spark, odd_dir, large_dimensions):
    plan = get_operator_input_plan(tables.sales_star_view(spark, odd_dir), "Exchange")
    salt_nodes = [
        node
        for node in plan.splitlines()
        if "extended_amount" in node and "AS salt" in node
    ]
    assert salt_nodes and not any("hash(" in node for node in salt_nodes)


def test_sales_for_missed_cells_are_aggregated_in_one_shuffle(
    source, star, monkeypatch
):
    shuffles_by_label = {}

    def materialize_spy(df, label):
        shuffles_by_label[label] = get_exchange_nodes(df)
        return materialize(df, label)

    monkeypatch.setattr(cell_log, "materialize", materialize_spy)
    cell_log.answer_cells_from_sales(star, source.table("report_cells"))
    assert len(shuffles_by_label["product-days"]) == 1


@pytest.fixture
def count_task_sizes(monkeypatch) -> list[str]:
    """Capture the advisory partition size at each append to the pre-aggregate table."""
    partition_sizes = []
    original_append = Draft.append

    def append_spy(draft, name, df):
        if name == "preaggregate":
            partition_sizes.append(
                df.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY, None)
            )
        return original_append(draft, name, df)

    monkeypatch.setattr(Draft, "append", append_spy)
    return partition_sizes


def test_stream_writes_counts_in_small_tasks(spark, odd_dir, count_task_sizes):
    streams.stream_preaggregate(spark, odd_dir)
    assert count_task_sizes == [str(layout.SMALL_TASK_BYTES)] * 2


def test_forecast_aggregates_days_into_bitmasks(spark, odd_dir, combined):
    estimates.forecast_store_days(spark, odd_dir)
    assert_no_group_per_store_day(*combined)


def test_year_rollover_writes_counts_in_small_tasks(spark, odd_dir, count_task_sizes):
    builds.roll_into_new_year(spark, odd_dir)
    assert count_task_sizes == [str(layout.SMALL_TASK_BYTES)] * 2


def test_sales_for_hits_are_aggregated_across_stores_before_product_join(
    spark, warehouse, combined
):
    # Null and empty models map to the same catalogued set, so both products miss the pre-aggregate.
    model_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('Model ', id) END AS model"
    )
    products_df = spark.range(50).selectExpr("id AS product_key", model_expr)
    sales_exprs = (
        "id % 50 AS product_key",
        "id div 50 AS store_key",
        "20180105 AS date_key",
        "id AS n",
    )
    star = Star(
        spark.range(1000).selectExpr(*sales_exprs), retail.CALENDAR, products_df
    )
    build = rebuild(
        warehouse, star, SetDefinition({"All": "''", "Model": "coalesce(model, '')"})
    )
    measures = {"days": StoreDays(), "total": Total("n")}
    report = Report(measures, ["model"], {"ytd_flag": True}, subtotals_from=0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        for variant in (report, replace(report, measures={"days": StoreDays()})):
            assert_same_rows(answer(star, variant, build), answer(star, variant))
    assert combined[0].count() == 48 + 2 * 20


def test_input_rows_per_task_do_not_grow_with_table_size(spark, monkeypatch):
    small_df, large_df = (
        materialize(spark.range(0, 1000 * n, 1, n), "ids") for n in (8, 32)
    )
    monkeypatch.setattr(
        layout, "SMALL_SPLIT_BYTES", layout.get_source_bytes(small_df) * 5 // 16
    )
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with overridden(spark, {**settings, MAX_PARTITION_BYTES_KEY: "1g"}):
        for df in (small_df, large_df):
            task_counts_df = layout.materialize_in_small_tasks(
                df.groupBy(spark_partition_id()).count(), "tasks"
            )
            assert task_counts_df.agg(F.max("count"), F.sum("count")).first() == (
                2000,
                df.count(),
            )
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def get_paths_written_in_small_tasks(query, spark, source_dir, monkeypatch) -> str:
    """Return the paths a query writes in small tasks when its tables are treated as large."""
    expected = query(spark, source_dir).toArrow()
    paths = []
    original_parquet = DataFrameWriter.parquet
    small_task_conf = {
        MAX_PARTITION_BYTES_KEY: "4096",
        ADVISORY_PARTITION_SIZE_KEY: str(layout.SMALL_TASK_BYTES),
    }

    def parquet_spy(writer, path, **options):
        if all(
            spark.conf.get(key, None) == value for key, value in small_task_conf.items()
        ):
            paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(
        layout, "SMALL_SPLIT_BYTES", int(small_task_conf[MAX_PARTITION_BYTES_KEY])
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert_same_rows(query(spark, source_dir), expected)
    return "\n".join(paths)


def test_hit_map_uses_small_tasks_for_large_sales_table(spark, odd_dir, monkeypatch):
    assert "/cells-" in get_paths_written_in_small_tasks(
        reports.hit_map, spark, odd_dir, monkeypatch
    )


def test_all_retraction_steps_run_in_small_tasks(spark, odd_dir, monkeypatch):
    paths = get_paths_written_in_small_tasks(
        builds.retract_sales, spark, odd_dir, monkeypatch
    )
    assert paths.count("/product_days/") == 3
    for step in ("/signature_bridge/", "/lost-", "/falls-", "/store-changes-"):
        assert step in paths


def test_shuffle_rows_per_task_do_not_grow_with_table_size(spark, monkeypatch):
    small_df, large_df = (
        materialize(spark.range(0, 1000 * n, 1, n), "ids") for n in (8, 32)
    )
    for limit_name in (
        "SMALL_SPLIT_BYTES",
        "SMALL_TASK_BYTES",
        "SOURCE_BYTES_PER_PARTITION",
    ):
        monkeypatch.setattr(layout, limit_name, layout.get_source_bytes(small_df) // 8)
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        for df in (small_df, large_df):
            partition_ids_df = df.repartition("id").select(
                spark_partition_id().alias("task")
            )
            task_counts_df = (
                layout.materialize_in_small_tasks(partition_ids_df, "tasks")
                .groupBy("task")
                .count()
            )
            max_rows, total_rows = task_counts_df.agg(
                F.max("count"), F.sum("count")
            ).first()
            assert max_rows < 1500 and total_rows == df.count()


def test_forecast_uses_small_tasks_for_large_sales_table(spark, odd_dir, monkeypatch):
    query = estimates.forecast_store_days
    assert "/cells-" in get_paths_written_in_small_tasks(
        query, spark, odd_dir, monkeypatch
    )


def test_all_year_rollover_steps_run_in_small_tasks(spark, odd_dir, monkeypatch):
    paths = get_paths_written_in_small_tasks(
        builds.roll_into_new_year, spark, odd_dir, monkeypatch
    )
    assert paths.count("/product_days/") == 2 and "/store-totals-" in paths
