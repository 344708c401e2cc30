"""Report latency benchmarks with and without the pre-aggregate."""

from __future__ import annotations

import time
from collections import defaultdict, deque
from collections.abc import Callable, Mapping
from functools import partial
from statistics import median
from typing import Any

from pyspark.sql import DataFrame

from tallystar.jobs.rebuild import rebuild
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.answer import answer
from tallystar.plans.report import Report
from tallystar.plans.star import Star
from tallystar.session import create_local_df
from tallystar.sources.warehouse import Warehouse

_TIMING_SCHEMA = """
    report_name STRING, method STRING, row_count BIGINT, matches_direct BOOLEAN, seconds DOUBLE,
    speedup DOUBLE, build_seconds DOUBLE"""

Method = Callable[[], DataFrame]


def benchmark_reports(
    star: Star,
    warehouse: Warehouse,
    definition: SetDefinition,
    reports: Mapping[str, Report],
    extra_methods: Mapping[str, Mapping[str, Method]] | None = None,
    runs: int = 3,
) -> DataFrame:
    """Build once, then time each report using ``direct``, ``routed`` and its ``extra_methods``.

    Caches are cleared before every execution, and the method order rotates between runs.
    ``seconds`` is the median duration, and ``speedup`` is relative to the direct method.
    """

    def time_call(func: Callable[..., Any], *args: Any) -> tuple[Any, float]:
        star.spark.catalog.clearCache()
        start_time = time.perf_counter()
        return func(*args), time.perf_counter() - start_time

    def compute_checksum(method: Method) -> tuple:
        return (
            method()
            .selectExpr("count(*)", "bit_xor(xxhash64(to_json(struct(*))))")
            .first()
        )

    build, build_seconds = time_call(rebuild, warehouse, star, definition)
    rows = []
    for name, report in reports.items():
        methods = {
            "direct": partial(answer, star, report),
            "routed": partial(answer, star, report, build),
            **(extra_methods or {}).get(name, {}),
        }
        run_order = deque(methods)
        checksums = {}
        timings = defaultdict(list)
        for _ in range(runs):
            for method in run_order:
                checksums[method], elapsed = time_call(
                    compute_checksum, methods[method]
                )
                timings[method].append(elapsed)
            run_order.rotate()
        for method, checksum in checksums.items():
            elapsed = median(timings[method])
            metrics = (elapsed, median(timings["direct"]) / elapsed, build_seconds)
            rows.append(
                (name, method, checksum[0], checksum == checksums["direct"], *metrics)
            )
    return create_local_df(star.spark, rows, _TIMING_SCHEMA)
