"""Test query log evaluation and the aggregate recommendations derived from the log."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count_distinct, struct, when

from tallystar import Build, DateRange, SetDefinition, Source, retail
from tallystar.analysis.budget import Budget, select_aggregates_within_budget
from tallystar.functions.dates import day_of_key
from tallystar.jobs.rebuild import clear_counts
from tallystar.operators.calendar import is_day_in_ranges
from tallystar.operators.cell_selections import with_day_selection
from tallystar.operators.product_sets import build_group_members
from tallystar.plans.cell_log import answer_cells
from tallystar.queries import query_log, query_log_sql
from tallystar.session import create_local_df
from tests.comparing import assert_same_rows, run_sql


def test_day_selection_matches_brute_force_for_all_weekday_subsets(spark):
    weekday_subsets = [
        [day for day in range(1, 8) if mask >> (day - 1) & 1] for mask in range(128)
    ]
    start_dates = [date(2018, 12, 10) + timedelta(offset) for offset in range(7)]
    windows = [
        (day, day + timedelta(length))
        for day in start_dates
        for length in (-1, 0, 3, 6, 8, 40)
    ]
    rows = [(*window, weekdays) for window in windows for weekdays in weekday_subsets]
    cells_df = create_local_df(
        spark, rows, "from_date DATE, to_date DATE, weekdays ARRAY<INT>"
    )
    for cell in with_day_selection(cells_df, retail.CALENDAR).collect():
        window = (
            DateRange(cell.from_date, cell.to_date) & retail.CALENDAR.span
        ).date_keys()
        days = [
            key
            for key in window
            if day_of_key(key).isoweekday() % 7 + 1 in cell.weekdays
        ]
        expected = (len(days), min(days, default=None), max(days, default=None))
        assert (cell.day_count, cell.min_date_key, cell.max_date_key) == expected


@pytest.mark.parametrize("popular_from", [1, 3])
def test_popularity_threshold_does_not_affect_results(
    source, star, build, popular_from
):
    result_df = answer_cells(star, source.table("report_cells"), build, popular_from)
    assert_same_rows(result_df, run_sql(source.folder, query_log_sql.CELL_STORE_DAYS))


def test_only_hits_use_preaggregated_counts(spark, source, star, build):
    cleared_draft = build.version.draft()
    clear_counts(cleared_draft)
    cells_df = source.table("report_cells")
    actual_counts = dict(answer_cells(star, cells_df, Build(cleared_draft)).collect())
    hit_flags = query_log.has_preaggregate(spark, source.folder).collect()
    hit_ids = {cell.cell_id for cell in hit_flags if cell.is_hit}
    exact_counts = dict(
        zip(*run_sql(source.folder, query_log_sql.CELL_STORE_DAYS).to_pydict().values())
    )
    assert any(exact_counts[cell_id] for cell_id in hit_ids)
    assert actual_counts == exact_counts | dict.fromkeys(hit_ids)


def test_hits_read_only_matching_range_partitions(source, star, build):
    files = answer_cells(star, source.table("report_cells"), build).inputFiles()
    scanned_range_keys = {
        key for file in files for key in re.findall(r"date_range_key=(\d+)", file)
    }
    assert scanned_range_keys == {"20181217351", "20170930030"}


def run_brute_force_greedy(cells: list[dict]) -> list[tuple]:
    """Select aggregates greedily, recounting all hits for every candidate at each step."""
    first_cell_ids: dict[tuple, int] = defaultdict(lambda: 2**63)
    missing_per_cell = []
    for cell in cells:
        missing = set()
        if not cell["is_catalogued"]:
            missing.add(("set", tuple(cell["keys"]), len(cell["keys"])))
        if cell["span_key"] and not cell["date_range_key"]:
            missing.add(("range", cell["span_key"], cell["span_key"] % 1000))
        for candidate in missing:
            first_cell_ids[candidate] = min(first_cell_ids[candidate], cell["cell_id"])
        if cell["span_key"] and cell["territory_group"] is None:
            missing_per_cell.append(missing)

    def count_hits(selection: set) -> int:
        return sum(missing <= selection for missing in missing_per_cell)

    selected, steps = set(), []
    while first_cell_ids and len(steps) < 20:
        best = min(
            first_cell_ids,
            key=lambda c: (-count_hits(selected | {c}), first_cell_ids[c], c[0]),
        )
        gain = count_hits(selected | {best}) - count_hits(selected)
        if gain == 0:
            break
        selected.add(best)
        steps.append(
            (
                len(steps) + 1,
                best[0],
                first_cell_ids[best],
                best[2],
                gain,
                count_hits(selected),
            )
        )
    return steps


def test_greedy_selection_matches_brute_force(spark, any_dir):
    cells = run_sql(any_dir, query_log_sql.CELL_SELECTIONS).to_pylist()
    steps = query_log.choose_aggregates_greedy(spark, any_dir).collect()
    assert sorted(map(tuple, steps)) == run_brute_force_greedy(cells)


def test_selected_catalog_fits_budget_and_savings_grow_with_budget(spark, sample_dir):
    tight_budget = Budget(stored_rows=5_000, build_rows=50_000)
    steps = query_log.fit_catalog_to_budget(spark, sample_dir, tight_budget).collect()
    default_budget_steps = query_log.fit_catalog_to_budget(spark, sample_dir).collect()
    assert (
        steps[-1].stored_rows <= tight_budget.stored_rows
        and steps[-1].build_rows <= tight_budget.build_rows
    )
    assert 0 < steps[-1].total_saved_ms == sum(step.saved_ms for step in steps)
    assert steps[-1].total_saved_ms < default_budget_steps[-1].total_saved_ms

    star = retail.load_product_star(Source(spark, sample_dir))
    members_df = build_group_members(star.products, query_log.CANDIDATE_SETS)
    selected_df = members_df.filter(
        col("group_type").isin([step.group_type for step in steps])
    )
    ranges = [
        DateRange.from_key(step.date_range_key) for step in steps if step.date_range_key
    ]
    row_key = struct("store_key", "group_type", "group_value")
    count_exprs = [
        count_distinct(when(is_day_in_ranges([date_range]), row_key))
        for date_range in ranges
    ]
    exact_row_count = sum(
        star.sales.join(selected_df, "product_key").agg(*count_exprs).first()
    )
    assert steps[-1].stored_rows == pytest.approx(exact_row_count, rel=0.05)


def test_aggregate_selection_handles_thousands_of_distinct_ranges(spark, source, star):
    cells_df = (
        source.table("report_cells")
        .limit(0)
        .unionByName(
            spark.range(3000).selectExpr(
                "id AS cell_id",
                "date_add(DATE '2017-01-01', INT(id % 50)) AS from_date",
                "date_add(DATE '2018-10-01', INT(id div 50)) AS to_date",
                "array('Black') AS colors",
                "IF(id = 1234, 9000, 10) AS duration_ms",
            ),
            allowMissingColumns=True,
        )
    )
    by_color = SetDefinition({"Color": "color"})
    slowest_range = DateRange(date(2017, 2, 4), date(2018, 10, 25))
    row_count = (
        star.sales_with("store_key", "color", during=[slowest_range]).distinct().count()
    )
    [step] = select_aggregates_within_budget(
        star, cells_df, by_color, by_color, Budget(row_count + 10, 10**6)
    ).collect()
    assert step[:6] == (1, "Color", slowest_range.key, 9000, 9000, row_count)


def test_empty_source_or_zero_budget_incurs_no_cost(spark, odd_dir, empty_dir):
    assert query_log.fit_catalog_to_budget(spark, empty_dir).isEmpty()
    steps = query_log.fit_catalog_to_budget(spark, odd_dir, Budget(0, 0)).collect()
    assert all(step.stored_rows == step.build_rows == 0 for step in steps)
