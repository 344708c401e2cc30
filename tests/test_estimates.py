"""Tests that validate estimates against exact counts and models against held-out data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallystar import DateRange, Source, Star
from tallystar.analysis.durations import predict_durations
from tallystar.analysis.forecast import forecast_store_days
from tallystar.analysis.peer_groups import peer_groups, build_store_profiles
from tallystar.analysis.trading import compute_pairwise_overlap
from tallystar.queries import estimates, estimates_sql, query_log
from tallystar.retail import CALENDAR
from tallystar.session import create_local_df
from tests.comparing import assert_estimates_close, assert_same_rows, run_sql

EXACT_SQL_BY_ESTIMATE = {
    estimates.approx_store_days: estimates_sql.STORE_DAYS_BY_TERRITORY_GROUP,
    estimates.approx_any_set_rollup: estimates_sql.STORE_DAYS_BY_QUARTER,
    estimates.approx_rolling_active_stores: estimates_sql.ROLLING_ACTIVE_STORES,
    estimates.estimate_preaggregate_size: estimates_sql.CANDIDATE_SIZES,
}
DECEMBER = DateRange(date(2018, 12, 1), date(2018, 12, 31))
SPLIT_AT = datetime(2018, 12, 28)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", EXACT_SQL_BY_ESTIMATE, ids=lambda query: query.__name__
)
def test_every_estimate_is_within_five_percent(spark, request, folder, query):
    source_dir = request.getfixturevalue(folder)
    result = query(spark, source_dir)
    assert_estimates_close(
        result,
        run_sql(source_dir, EXACT_SQL_BY_ESTIMATE[query]),
        result.columns[-1],
        0.05,
    )


def test_forecast_outperforms_previous_month_mean(spark, any_dir):
    daily = run_sql(any_dir, estimates_sql.DAILY_STORE_DAYS).to_pandas()
    forecast = estimates.forecast_store_days(spark, any_dir).toArrow().to_pandas()
    forecast = forecast.merge(daily, "left", ["category_code", "date_key"])
    assert (
        len(forecast) == 31 * daily[daily.date_key < 20181201].category_code.nunique()
    )
    assert (forecast.actual_store_days == forecast.store_days.fillna(0)).all()
    assert (
        np.isfinite(forecast.predicted_store_days)
        & (forecast.predicted_store_days >= 0)
    ).all()

    if forecast.actual_store_days.sum() >= 1000:
        november_totals = (
            daily[daily.date_key // 100 == 201811]
            .groupby("category_code")
            .store_days.sum()
        )
        baseline = forecast.category_code.map(november_totals / 30).fillna(0)
        error = (forecast.predicted_store_days - forecast.actual_store_days).abs().sum()
        assert error < 0.85 * (baseline - forecast.actual_store_days).abs().sum()


@pytest.mark.parametrize("since", [20130101, 20181001, 20181128])
def test_forecast_has_no_target_leakage(star, since):
    recent_sales = star.sales.where(col("date_key") >= since)
    forecasts = [
        forecast_store_days(replace(star, sales=sales), "category_code", DECEMBER)
        for sales in (recent_sales, recent_sales.where("date_key < 20181201"))
    ]
    assert (
        forecasts[0]
        .selectExpr("every(predicted_store_days BETWEEN 0 AND 100)")
        .first()[0]
    )
    assert_same_rows(*(df.drop("actual_store_days") for df in forecasts))


def test_stores_are_assigned_to_nearest_centroid(spark, any_dir):
    shares = run_sql(any_dir, estimates_sql.STORE_PROFILES).to_pandas()
    stores = estimates.cluster_stores(spark, any_dir).toArrow().to_pandas()
    stores = stores.set_index("store_key").sort_index()
    assert stores.store_day_count.equals(
        shares.groupby("store_key").store_day_count.first()
    )
    if stores.empty:
        return

    profiles = shares.pivot(
        index="store_key", columns="category_code", values="share"
    ).fillna(0)
    centroids = profiles.groupby(stores.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        stores.distance, distances[np.arange(len(stores)), stores.cluster_id], atol=1e-9
    )
    assert (stores.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_no_empty_clusters_when_most_profiles_are_identical(spark, distinct):
    shares = [0.0] * 500 + [i / 10 for i in range(distinct)]
    rows = [(key, [share, 1.0]) for key, share in enumerate(shares)]
    assignments = peer_groups(
        create_local_df(spark, rows, "store_key BIGINT, profile ARRAY<DOUBLE>")
    )
    pairs = {(shares[row.store_key], row.cluster_id) for row in assignments.collect()}
    assert len(pairs) == distinct
    assert {cluster for _, cluster in pairs} == set(range(min(distinct, 5)))


def test_duration_predictions_outperform_median_baseline(spark, any_dir):
    cells = run_sql(
        any_dir, "SELECT cell_id, asked_at, duration_ms FROM report_cells"
    ).to_pandas()
    training = cells[(cells.asked_at < SPLIT_AT) & (cells.duration_ms > 0)]
    predictions = query_log.predict_cell_duration(spark, any_dir).toArrow().to_pandas()
    assert sorted(predictions.cell_id) == sorted(
        cells[cells.asked_at >= SPLIT_AT].cell_id
    )
    assert (
        np.isfinite(predictions.predicted_ms) & (predictions.predicted_ms > 0)
    ).all()

    if len(training) >= 500:
        labeled = predictions[predictions.duration_ms > 0]
        error = np.log(labeled.predicted_ms / labeled.duration_ms).abs().mean()
        assert (
            error
            < 0.7
            * np.log(training.duration_ms.median() / labeled.duration_ms).abs().mean()
        )


def test_duration_predictions_have_no_target_leakage(spark, sample_dir):
    cells = Source(spark, sample_dir).table("report_cells")
    masked_duration = expr(
        f"IF(asked_at < TIMESTAMP_NTZ '{SPLIT_AT}', duration_ms, NULL)"
    )
    predictions = [
        predict_durations(df, CALENDAR, SPLIT_AT).drop("duration_ms")
        for df in (cells, cells.withColumn("duration_ms", masked_duration))
    ]
    assert_same_rows(*predictions)


def test_pairwise_overlap_and_profiles_handle_hundreds_of_codes(spark):
    products = spark.range(600).selectExpr(
        "id AS product_key", "CAST(id AS INT) AS code"
    )
    sales = spark.range(1200).selectExpr(
        "id % 600 AS product_key",
        "id % 6 AS store_key",
        "INT(20180301 + id div 900) AS date_key",
    )
    star = Star(sales, CALENDAR, products)
    store_days = {
        code: {(code % 6, 1), (code % 6, 1 + (code >= 300))} for code in range(600)
    }
    pairs = combinations(range(600), 2)
    expected = [
        (a, b, len(store_days[a] & store_days[b]), len(store_days[a] | store_days[b]))
        for a, b in pairs
    ]
    actual = compute_pairwise_overlap(star, "code", CALENDAR.span).toArrow().to_pydict()
    assert sorted(zip(*actual.values())) == expected

    profiles = build_store_profiles(star, "code", {})
    assert (
        profiles.where("store_key = 0").first().profile[::6] == [0.5] * 50 + [1.0] * 50
    )
    assert {row.cluster_id for row in peer_groups(profiles).collect()} == set(range(5))
