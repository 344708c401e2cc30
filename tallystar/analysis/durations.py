"""Query latency prediction for report cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit

from tallystar.operators.calendar import Calendar
from tallystar.operators.cell_selections import (
    FILTER_LISTS,
    matched_range,
    with_day_selection,
)
from tallystar.session import materialize

_NUM_HASH_FEATURES = 1024


def predict_durations(
    cells: DataFrame, calendar: Calendar, split_at: datetime
) -> DataFrame:
    """Train on cells logged before ``split_at`` and return ``predicted_ms`` for those from then on.

    The model is a ridge regression on log duration. Feature hashing handles unseen report names
    and filters. Predictions are clipped to the range of the training labels.
    """
    features_df = _extract_features(cells, calendar)
    feature_cols = [name for name in features_df.columns if name not in cells.columns]
    is_train = expr(f"asked_at < TIMESTAMP_NTZ '{split_at}'")
    test_df = features_df.filter(~is_train)

    # Collapse cells with identical features into one weighted row; this does not change the fit.
    train_df = materialize(
        features_df.filter(is_train & (col("duration_ms") > 0))
        .groupBy(*feature_cols)
        .agg(expr("avg(ln(duration_ms)) AS label"), count("*").alias("weight")),
        "duration-training",
    )
    min_label, max_label = train_df.selectExpr(
        "coalesce(min(label), 0)", "coalesce(max(label), 0)"
    ).first()
    if min_label == max_label:
        return test_df.select(
            "cell_id", "duration_ms", exp(lit(min_label)).alias("predicted_ms")
        )

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LinearRegression(
        weightCol="weight", regParam=0.005, standardization=False
    )
    model = regression.fit(hasher.transform(train_df))
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(hasher.transform(test_df)).select(
        "cell_id", "duration_ms", exp(clipped_prediction).alias("predicted_ms")
    )


def _extract_features(cells: DataFrame, calendar: Calendar) -> DataFrame:
    """Extract latency features: report name, filter structure and sizes, and days scanned."""
    size_exprs = {
        name: f"array_size({values})" for name, values in FILTER_LISTS.items()
    }
    filter_indicators = ", ".join(
        f"nvl(sign({size}), -1)" for size in size_exprs.values()
    )
    return (
        with_day_selection(cells, calendar)
        .withColumn("is_stored_range", matched_range(calendar.ranges()).isNotNull())
        .selectExpr(
            "*",
            "lower(trim(coalesce(report_name, ''))) AS name",
            "is_stored_range AND territory_group IS NULL AS may_hit",
            f"concat_ws(',', {filter_indicators}, finished_goods_flag) AS form",
        )
        .selectExpr(
            "cell_id",
            "asked_at",
            "duration_ms",
            "name",
            "may_hit",
            "form",
            "concat(may_hit, ' ', name) AS name_by_route",
            "concat(may_hit, ' ', form) AS form_by_route",
            "store_country IS NOT NULL AS has_country",
            *(
                f"ln(greatest({size}, 1)) AS log_{name}_values"
                for name, size in size_exprs.items()
            ),
            "ln(1 + day_count) AS log_days",
            "IF(may_hit, 0D, ln(1 + day_count)) AS log_days_scanned",
        )
    )
