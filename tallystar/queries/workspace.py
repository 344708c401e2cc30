"""Warehouse and report execution helpers for the built-in queries."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tallystar import retail
from tallystar.jobs.model import rebuild_from_source
from tallystar.plans.answer import answer
from tallystar.plans.build import Build, NoBuildError
from tallystar.plans.report import Report
from tallystar.session import get_application_dir, new_scratch_path
from tallystar.sources.folder import Source
from tallystar.sources.warehouse import Warehouse

_BUILD_LOCK = threading.Lock()


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the application's shared directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def get_or_create_build(source: Source) -> Build:
    """Return this application's build of ``source``, built on first use or after source changes."""
    fingerprint = source.fingerprint(*retail.BUILD_TABLES)
    warehouse = Warehouse(
        source.spark, f"{get_application_dir(source.spark)}/build-{fingerprint}"
    )
    with _BUILD_LOCK:
        try:
            return Build.latest(warehouse)
        except NoBuildError:
            return rebuild_from_source(source, warehouse)


def direct(spark: SparkSession, source_dir: str, report: Report) -> DataFrame:
    """Run a report directly against the sales fact table, bypassing the pre-aggregate."""
    return answer(retail.load_star(Source(spark, source_dir), report.columns), report)


def run_routed_report(
    spark: SparkSession, source_dir: str, report: Report
) -> DataFrame:
    """Run a report, routing eligible cells to the source's stored pre-aggregate."""
    source = Source(spark, source_dir)
    return answer(
        retail.load_star(source, report.columns), report, get_or_create_build(source)
    )
