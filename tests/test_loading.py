"""Test table loading and storage layout."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallystar import Source, answer
from tallystar.jobs import model
from tallystar.operators.validation import DuplicateKeyError
from tallystar.queries import tables, tables_sql
from tallystar.retail import CALENDAR
from tallystar.sources.schemas import MissingColumnError
from tallystar.sources.statistics import register_table
from tests.comparing import assert_estimates_close, assert_same_rows, run_sql
from tests.odd_tables import (
    generate_edge_case_tables,
    write_source_table,
    write_source_tables,
)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("fact_sales", "extended_amount"),
        ("fact_sales", "loaded_at"),
        ("products", "finished_goods_flag"),
        ("report_cells", "colors"),
    ],
)
def test_detects_column_missing_from_one_of_several_files(
    spark, tmp_path, table, column
):
    source = Source(spark, str(tmp_path))
    table_dir = tmp_path / f"{table}.parquet"
    for file_index, rows in enumerate(
        [generate_edge_case_tables()[table]] * 2 + [[(None,)]]
    ):
        write_source_table(table_dir / f"{file_index}.parquet", table, rows)
    source.verify(table)
    pq.write_table(
        pq.read_table(table_dir / "1.parquet").drop_columns(column),
        table_dir / "1.parquet",
    )
    for read in (source.verify, source.stream):
        with pytest.raises(MissingColumnError, match=f"{column} in .*1.parquet"):
            read(table)


def test_source_columns_can_be_renamed_and_widened(spark, tmp_path):
    source = Source(
        spark, str(tmp_path), renames={"categories": {"Id": "category_key"}}
    )
    raw_df = spark.sql(
        "SELECT 'Garden' AS category_name, 1 AS category_code, 11 AS Id, 0 AS extra"
    )
    raw_df.write.parquet(source.path("categories"))
    source.verify("categories")
    assert source.table("categories").dtypes[0] == ("category_key", "bigint")
    assert source.table("categories").collect() == [(11, 1, "Garden")]


def test_duplicate_dimension_key_prevents_publish(spark, warehouse, tmp_path):
    rows_by_table = generate_edge_case_tables()
    source = Source(
        spark,
        write_source_tables(
            tmp_path, rows_by_table | {"stores": rows_by_table["stores"] * 2}
        ),
    )
    with pytest.raises(DuplicateKeyError, match="store.store_key"):
        model.process_model(source, warehouse)
    assert warehouse.latest().number == 0


def test_processed_model_report_matches_source(source, star, warehouse):
    build = model.process_model(source, warehouse)
    report = replace(model.CATEGORY_REPORT, by=["country", "category_name"])
    assert_same_rows(
        answer(model.open_model(build.version), report, build), answer(star, report)
    )
    assert (
        build.current_ranges(model.open_model(warehouse.latest()).sales)
        == CALENDAR.ranges()
    )


def test_key_statistics_are_exact_except_distinct_estimate(spark, any_dir):
    expected = run_sql(any_dir, tables_sql.EXACT_KEY_STATISTICS)
    assert_estimates_close(
        tables.key_statistics(spark, any_dir), expected, "distinct_estimate", 0.15
    )


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("owns_its_files")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "owns_its_files", str(tmp_path), "id BIGINT")
    assert spark.table("owns_its_files").count() == 3


def test_view_is_replaced_by_name(spark, odd_dir, empty_dir):
    tables.sales_star_view(spark, odd_dir, "analyst_sales")
    assert not spark.sql("SELECT * FROM analyst_sales WHERE color = 'Black'").isEmpty()
    tables.sales_star_view(spark, empty_dir, "analyst_sales")
    assert spark.table("analyst_sales").isEmpty()
