"""Test that streaming matches batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallystar import Build, Source, Warehouse
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.operators.product_sets import GROUP_COLUMNS
from tallystar.queries import query_log_sql, streams_sql
from tallystar.retail import CALENDAR, PRODUCT_SETS, MONITORED_GROUPS
from tallystar.streaming import catalog, sales
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables, write_source_table


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Stream a table to a job as three files, simulating a crash after the second."""

    def run_stream(table: str, start_query: Callable[..., StreamingQuery]) -> None:
        rows = generate_edge_case_tables()[table]
        landing_source = Source(spark, str(tmp_path / "inbox"))
        for file_indices in ((0, 1), (2,)):
            for i in file_indices:
                write_source_table(
                    Path(landing_source.path(table)) / f"{i}.parquet", table, rows[i::3]
                )
            query = start_query(landing_source.stream(table, files_per_batch=1))
            query.awaitTermination()
            if file_indices == (0, 1):
                assert len(query.recentProgress) == 2
                delete_last_checkpoint_commit(warehouse)
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]

    return run_stream


def delete_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete batch 1's checkpoint commit to simulate a crash after its output is written."""
    [commits_dir] = Path(warehouse.root.path).glob("_streams/*/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()


def test_ingest_appends_every_row_exactly_once(
    deliver, star, warehouse, large_dimensions
):
    deliver(
        "fact_sales",
        lambda stream_df: sales.ingest(replace(star, sales=stream_df), warehouse),
    )
    ingested_df = sales.read_ingested_sales(warehouse)
    assert_same_rows(ingested_df.select(*star.sales.columns), star.sales)
    accepted_df = ingested_df.filter(f"outcome = '{sales.ACCEPTED}'").select(
        *star.sales.columns
    )
    assert_same_rows(accepted_df, star.sales_with(*star.sales.columns))


def test_new_file_with_missing_column_fails_stream_until_fixed(
    star, warehouse, tmp_path
):
    landing_source = Source(
        star.spark, str(tmp_path / "in box"), {"fact_sales": {"sum": "extended_amount"}}
    )
    file_path = Path(landing_source.path("fact_sales")) / "late 100%.parquet"
    streaming_star = replace(star, sales=landing_source.stream("fact_sales"))
    write_source_table(
        file_path, "fact_sales", generate_edge_case_tables()["fact_sales"]
    )
    valid_table = pq.read_table(file_path).rename_columns({"extended_amount": "sum"})

    pq.write_table(valid_table.drop_columns("sum"), file_path)
    with pytest.raises(StreamingQueryException, match="missing column sum in .*late"):
        sales.ingest(streaming_star, warehouse).awaitTermination()
    assert sales.read_ingested_sales(warehouse).isEmpty()

    pq.write_table(valid_table, file_path)
    sales.ingest(streaming_star, warehouse).awaitTermination()
    assert_same_rows(
        sales.read_ingested_sales(warehouse).select(*star.sales.columns), star.sales
    )


def test_preaggregate_matches_batch_build(deliver, star, build, warehouse):
    def start_query(stream_df):
        streaming_star = replace(star, sales=stream_df)
        return sales.maintain_preaggregate(
            streaming_star, warehouse, PRODUCT_SETS, fold_every=2
        )

    deliver("fact_sales", start_query)
    assert_same_rows(Build.latest(warehouse).counts(), build.counts())
    assert Build.latest(warehouse).current_ranges(star.sales) == CALENDAR.ranges()


def test_daily_store_days_deduplicate_stores_across_batches(
    deliver, star, odd_dir, warehouse
):
    def start_query(stream_df):
        return sales.maintain_daily_store_days(
            replace(star, sales=stream_df), warehouse, fold_every=2
        )

    deliver("fact_sales", start_query)
    result_df = warehouse.latest().read(sales.DAILY_STORE_DAYS)
    assert_same_rows(result_df, run_sql(odd_dir, streams_sql.DAILY_STORE_DAYS))


def test_growth_by_country_does_not_double_count(deliver, star, odd_dir, warehouse):
    deliver(
        "fact_sales",
        lambda stream_df: sales.maintain_yoy(replace(star, sales=stream_df), warehouse),
    )
    result_df = warehouse.latest().read(sales.YOY_BY_COUNTRY)
    assert_same_rows(result_df, run_sql(odd_dir, streams_sql.GROWTH_BY_COUNTRY))


def test_out_of_order_product_update_does_not_overwrite_newer_update(
    deliver, source, warehouse
):
    def start_query(stream_df):
        products_df = source.table("products")
        return catalog.maintain_signatures(
            stream_df, products_df, MONITORED_GROUPS, warehouse
        )

    deliver("product_updates", start_query)
    result_df = (
        warehouse.latest()
        .read(catalog.GROUP_SIGNATURES)
        .select(*GROUP_COLUMNS, *SIGNATURE_STAT_COLUMNS)
    )
    assert_same_rows(
        result_df, run_sql(source.folder, streams_sql.UPDATED_GROUP_SIGNATURES)
    )


def test_miss_monitor_skips_a_replayed_batch(deliver, star, build, odd_dir, warehouse):
    def start_query(stream_df):
        return catalog.monitor_misses(
            stream_df, star.products, build.catalog, CALENDAR, warehouse
        )

    deliver("report_cells", start_query)
    result_df = warehouse.latest().read(catalog.HOURLY_MISSES)
    assert_same_rows(result_df, run_sql(odd_dir, query_log_sql.MISSES_PER_HOUR))
