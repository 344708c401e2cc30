"""Tests that pre-aggregated counts and reported amounts are always based on the same sales."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallystar import Build, Report, answer, rebuild, retail
from tallystar.functions.dates import is_in_loads
from tallystar.jobs import maintenance
from tallystar.jobs.audit import audit
from tallystar.retail import CALENDAR, PRODUCT_SETS
from tallystar.session import create_local_df
from tallystar.sources.schemas import SOURCE_SCHEMAS
from tests.comparing import assert_same_rows

NAMED_RANGES = CALENDAR.named_ranges()
YOY_REPORT = Report(
    retail.measures("store_days_ytd", "per_day_ytd", "per_day_prior"), ["color"]
)


def get_replaced_partitions(before: Build, after: Build, table: str) -> set[int]:
    removed_paths = set(before.version.paths(table)) - set(after.version.paths(table))
    return {int(path.rpartition("=")[2]) for path in removed_paths}


def test_new_load_invalidates_only_affected_ranges_until_merged(spark, star, warehouse):
    initial_build = rebuild(warehouse, star, PRODUCT_SETS)
    new_sale = (123, 20180315, 12, 1, 1, None, datetime(2021, 1, 1, 0, 0, 0, 500))
    sales = star.sales.union(
        create_local_df(spark, [new_sale], SOURCE_SCHEMAS["fact_sales"])
    )
    updated_star = replace(star, sales=sales)
    assert set(CALENDAR.ranges()) - set(initial_build.current_ranges(sales)) == {
        NAMED_RANGES["YTD"]
    }
    assert (
        initial_build.current_ranges(initial_build.covered(sales)) == CALENDAR.ranges()
    )
    assert_same_rows(
        answer(updated_star, YOY_REPORT, initial_build),
        answer(updated_star, YOY_REPORT),
    )

    maintenance.merge_new_loads(warehouse, sales)
    merged = Build.latest(warehouse)
    assert merged.current_ranges(sales) == CALENDAR.ranges()
    assert_same_rows(
        answer(updated_star, YOY_REPORT, merged), answer(updated_star, YOY_REPORT)
    )
    assert get_replaced_partitions(initial_build, merged, "preaggregate") == {
        NAMED_RANGES["YTD"].key
    }
    assert len(get_replaced_partitions(initial_build, merged, "product_days")) == 1

    assert maintenance.merge_new_loads(warehouse, sales).isEmpty()
    assert warehouse.latest().number == merged.version.number


def test_rows_deleted_from_earlier_loads_invalidate_all_ranges(star, warehouse):
    initial_build = rebuild(warehouse, star, PRODUCT_SETS)
    filtered_star = replace(star, sales=star.sales.filter("store_key <> 7"))
    assert not initial_build.current_ranges(filtered_star.sales)
    with pytest.raises(maintenance.ChangedSalesError):
        maintenance.merge_new_loads(warehouse, filtered_star.sales)
    refreshed = maintenance.refresh_ranges(warehouse, filtered_star.sales, ["YTD"])
    assert refreshed.current_ranges(filtered_star.sales) == [NAMED_RANGES["YTD"]]
    assert_same_rows(
        answer(filtered_star, YOY_REPORT, refreshed), answer(filtered_star, YOY_REPORT)
    )


def test_retracted_loads_are_excluded_from_counts_amounts_and_later_rebuilds(
    star, warehouse
):
    initial_build = rebuild(warehouse, star, PRODUCT_SETS)
    loads = [date(2018, 2, 28), datetime(2018, 8, 31, 23)]
    filtered_star = replace(star, sales=star.sales.filter(~is_in_loads(loads)))
    assert not maintenance.retract_loads(warehouse, star.sales, loads).isEmpty()
    retracted = Build.latest(warehouse)
    assert get_replaced_partitions(initial_build, retracted, "preaggregate") <= {
        NAMED_RANGES[name].key for name in ("YTD", "PriorYTD")
    }
    assert retracted.current_ranges(star.sales) == CALENDAR.ranges()
    assert_same_rows(
        answer(star, YOY_REPORT, retracted), answer(filtered_star, YOY_REPORT)
    )
    audit(retracted, filtered_star.sales)

    assert maintenance.retract_loads(warehouse, star.sales, loads).isEmpty()
    assert warehouse.latest().number == retracted.version.number
    assert_same_rows(
        rebuild(warehouse, star, PRODUCT_SETS).counts(), retracted.counts()
    )
