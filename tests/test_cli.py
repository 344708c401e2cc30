"""End-to-end CLI tests for building, maintaining and querying a warehouse."""

from __future__ import annotations

import pytest

from tallystar import Between, Build, Report, answer, retail
from tallystar.cli import main
from tallystar.plans.build import NoBuildError
from tests.comparing import assert_same_rows


@pytest.fixture
def run(odd_dir, warehouse):
    return lambda command, *options: main(
        [command, odd_dir, warehouse.root.path, *options]
    )


def test_build_maintain_audit_and_report(run, spark, star, warehouse, tmp_path, capsys):
    run("rebuild", "--as-of", "2018-12-16")
    run(
        "roll-forward",
        "--as-of",
        "2018-12-17",
        "--add-range",
        "Q1",
        "2016-01-01",
        "2016-03-31",
    )
    run("update-sets", "--add-grouping", "ProductLine", "product_line")
    run("merge")
    run("stale-ranges")
    run("retract", "2001-01-01", "2001-01-02T03:00")
    run("audit")
    run("rebuild")
    assert "ProductLine" in Build.latest(warehouse).definition.groupings
    assert Build.latest(warehouse).named_ranges()["Q1"].key == 20160331091

    output_path = str(tmp_path / "report")
    filters_json = '{"ytd_flag": true, "store_key": {"low": 0}}'
    measure_args = ("--measures", "store_day_count")
    run(
        "report",
        *measure_args,
        "--by",
        "product_line",
        "--filters",
        filters_json,
        "--output",
        output_path,
    )
    filters = {"ytd_flag": True, "store_key": Between(low=0)}
    report = Report(retail.measures("store_day_count"), ["product_line"], filters)
    assert_same_rows(spark.read.parquet(output_path), answer(star, report))

    capsys.readouterr()
    run("expired", "--keep-versions", "1")
    assert capsys.readouterr().out.split() == warehouse.expired_paths(1) != []


def test_report_requires_build_unless_direct(run, capsys):
    with pytest.raises(NoBuildError):
        run("report", "--measures", "sales_amount")
    run("report", "--measures", "sales_amount", "--direct")
    assert "sales_amount" in capsys.readouterr().out
