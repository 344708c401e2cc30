"""Sales analyses that require more than a single report query."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tallystar import retail
from tallystar.functions import formats
from tallystar.functions.arithmetic import blank_subtract, relative_change, safe_divide
from tallystar.functions.dates import date_key, date_from_key
from tallystar.functions.keys import store_day_key
from tallystar.operators.calendar import (
    DateRange,
    standard_periods,
    same_day_prior_year,
)
from tallystar.operators.day_tables import build_day_table
from tallystar.operators.joins import attribute_join, union_by_name
from tallystar.operators.layout import estimate_file_count, get_source_bytes
from tallystar.plans.answer import answer
from tallystar.plans.build import Build
from tallystar.plans.measures import Measure
from tallystar.plans.report import Between, Report
from tallystar.plans.star import Star
from tallystar.session import materialize

_STORE_DAY_COLUMNS = ("store_key", "date_key")

# Target bytes of source sales data per task when deduplicating (store, day) pairs.
_PAIRS_TASK_BYTES = 32 << 20


def compute_store_day_totals(star: Star) -> DataFrame:
    """Return the packed key, row count, distinct products, quantity and amount per store day."""
    sales = star.sales_with(
        *_STORE_DAY_COLUMNS, "product_key", "order_quantity", "extended_amount"
    )
    return sales.groupBy(*_STORE_DAY_COLUMNS).agg(
        store_day_key().alias("store_date"),
        expr("count(*) AS sale_rows"),
        expr("count(DISTINCT product_key) AS product_count"),
        expr("sum(order_quantity) AS sales_quantity"),
        expr("CAST(sum(extended_amount) AS DECIMAL(38,4)) AS sales_amount"),
    )


def count_pairs(star: Star, by: str, days: DateRange) -> DataFrame:
    """Count distinct (store, day) pairs directly, as a baseline for the day mask approach."""
    pairs = star.sales_with(by, *_STORE_DAY_COLUMNS, during=[days], join=attribute_join)
    if source_bytes := get_source_bytes(star.sales):
        # Duplicates are rare, so partial aggregation before the shuffle would only waste memory.
        pairs = pairs.repartition(
            estimate_file_count(source_bytes, _PAIRS_TASK_BYTES),
            by,
            *_STORE_DAY_COLUMNS,
        )
    return (
        pairs.distinct()
        .groupBy(by)
        .agg(count("*").alias("store_day_count"))
        .orderBy(by)
    )


def compare_periods(star: Star, by: str, build: Build | None = None) -> DataFrame:
    """Compare each standard period year over year, computing all twelve ranges in one report."""
    as_of = star.calendar.as_of
    periods_by_year = {
        "current": standard_periods(as_of),
        "prior": standard_periods(same_day_prior_year(as_of)),
    }
    metrics = {"store_days": "store_day_count", "per_day": "amount_per_store_day"}
    measures, period_structs = {}, []
    for index, range_name in enumerate(periods_by_year["current"]):
        fields = [lit(range_name).alias("range_name")]
        for metric, measure in metrics.items():
            for year, periods in periods_by_year.items():
                date_filter = Between(*periods[range_name].bounds)
                measures[f"{metric}_{year}_{index}"] = retail.MEASURES[measure].during(
                    date_key=date_filter
                )
                fields.append(col(f"{metric}_{year}_{index}").alias(f"{metric}_{year}"))
        period_structs.append(struct(*fields))

    value_columns = [
        f"{metric}_{year}" for metric in metrics for year in periods_by_year
    ]
    yoy_change = relative_change(col("per_day_current"), col("per_day_prior"))
    return (
        answer(star, Report(measures, by=[by]), build)
        .select(by, inline(array(*period_structs)))
        .dropna("all", subset=value_columns)
        .select("range_name", by, *value_columns, yoy_change.alias("yoy_change"))
    )


def aggregate_by_range(
    star: Star, measures: Mapping[str, Measure], by: str, build: Build | None = None
) -> DataFrame:
    """Aggregate the measures per calendar ``date_range_key`` and ``by``, dropping all-null rows."""
    ranges = star.calendar.ranges()
    range_measures = {
        f"{name}_{date_range.key}": measure.during(date_key=Between(*date_range.bounds))
        for date_range in ranges
        for name, measure in measures.items()
    }
    stack_rows = [
        [f"{date_range.key}L", *(f"{name}_{date_range.key}" for name in measures)]
        for date_range in ranges
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(value for row in stack_rows for value in row)})"
    return (
        answer(star, Report(range_measures, [by]), build)
        .selectExpr(by, f"{unpivot_expr} AS (date_range_key, {', '.join(measures)})")
        .dropna("all", subset=list(measures))
    )


def compute_reach(
    star: Star,
    area: str,
    by: str,
    filters: Mapping[str, Any],
    build: Build | None = None,
) -> DataFrame:
    """Compute selling stores and share of the area's store days per ``area`` and ``by``."""
    report = Report(
        retail.measures("store_day_count"),
        [(area, "store_key"), by],
        filters,
        subtotals_from=1,
    )
    per_area = (
        answer(star, report, build)
        .groupBy(area, "depth", by)
        .agg(
            count("*").alias("selling_stores"),
            F.sum("store_day_count").alias("store_day_count"),
        )
    )
    area_store_days = F.max(when(col("depth") == 1, col("store_day_count")))
    total_column = f"{area}_store_days"
    return (
        per_area.withColumn(
            total_column, area_store_days.over(Window.partitionBy(area))
        )
        .filter("depth = 2")
        .withColumn("reach", safe_divide(col("store_day_count"), col(total_column)))
        .drop("depth")
    )


def compute_pairwise_overlap(
    star: Star, code_column: str, days: DateRange
) -> DataFrame:
    """Count the intersection and union of store days for each pair of codes sold in ``days``.

    Day masks are paired only within the same store and day block. Per-code totals go through
    the same pairing step, so pairs that never co-occur are still included.
    """
    sales = star.sales_with(
        code_column, *_STORE_DAY_COLUMNS, during=[days]
    ).withColumnRenamed(code_column, "code")
    code_days = materialize(build_day_table(sales, "store_key", "code"), "code-days")
    totals = code_days.groupBy("code").agg(expr("sum(bit_count(day_mask)) AS own_days"))
    sorted_codes = sort_array(collect_list(struct("code", "day_mask", "own_days")))
    both_days = expr("coalesce(sum(bit_count(a.day_mask & b.day_mask)), 0)")
    return (
        union_by_name(code_days, totals)
        .groupBy("store_key", "day_block")
        .agg(sorted_codes.alias("codes"))
        .selectExpr("codes", "posexplode(codes) AS (place, b)")
        .selectExpr("explode(slice(codes, 1, place)) AS a", "b")
        .groupBy(col("a.code").alias("code_a"), col("b.code").alias("code_b"))
        .agg(
            both_days.alias("both_days"),
            (expr("sum(a.own_days + b.own_days)") - both_days).alias("either_days"),
        )
    )


def compute_ytd_history(star: Star, by: str, year: int) -> DataFrame:
    """Compute the year-to-date and prior-year measures as of each day of ``year``.

    Store days are additive across dates, so running sums over one daily report replace 365 reports.
    """
    daily_report = Report(
        retail.measures("store_day_count", "sales_amount"),
        by=[by, "date_key"],
        filters={"calendar_year": [year - 1, year]},
    )
    daily_totals = materialize(answer(star, daily_report), "daily-totals")
    date_spine = explode(sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31))))
    reporting_days = daily_totals.select(by).distinct().withColumn("as_of", date_spine)
    month_and_day = coalesce("date_key", date_key("as_of")) % 10000
    ytd_window = Window.partitionBy(by).orderBy("month_and_day")

    def running_sum(column: str, target_year: int) -> Column:
        return expr(
            f"sum(IF(date_key div 10000 = {target_year}, {column}, NULL))"
        ).over(ytd_window)

    years = {"ytd": year, "prior": year - 1}
    store_days = {
        f"store_days_{name}": running_sum("store_day_count", y)
        for name, y in years.items()
    }
    per_day = {
        f"per_day_{name}": safe_divide(
            running_sum("sales_amount", y), running_sum("store_day_count", y)
        )
        for name, y in years.items()
    }
    return (
        union_by_name(daily_totals, reporting_days)
        .withColumn("month_and_day", month_and_day)
        .withColumns(store_days | per_day)
        .filter("as_of IS NOT NULL")
        .withColumn("yoy_change", relative_change(*map(col, per_day)))
        .select("as_of", by, *store_days, *per_day, "yoy_change")
    )


def build_daily_report(star: Star, flag_column: str, year: int) -> DataFrame:
    """Return formatted store count, amount and year-over-year change per day and product flag."""
    daily_report = Report(
        {
            "stores": retail.MEASURES["store_day_count"].during(calendar_year=year),
            "amount": retail.MEASURES["sales_amount"].during(calendar_year=year),
            "prior": retail.MEASURES["sales_amount"].during(calendar_year=year - 1),
        },
        by=["date_key", flag_column],
    )
    amount, prior = col("amount"), col("prior")
    return (
        answer(star, daily_report)
        .groupBy(
            (col("date_key") % 10000 + year * 10000).alias("date_key"), flag_column
        )
        .agg(*(F.sum(name).alias(name) for name in daily_report.measures))
        .filter("stores IS NOT NULL")
        .select(
            "date_key",
            flag_column,
            formats.short_date(date_from_key()).alias("date_text"),
            formats.true_or_false(col(flag_column)).alias("flag_text"),
            formats.whole_number(col("stores")).alias("store_days_text"),
            formats.currency(amount).alias("amount_text"),
            formats.format_percentage(blank_subtract(amount, prior), prior).alias(
                "change_text"
            ),
        )
    )
