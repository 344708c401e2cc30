"""Daily store-day forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)

from tallystar.functions.dates import date_key
from tallystar.operators.calendar import DateRange
from tallystar.operators.joins import join_null_safe
from tallystar.plans.answer import answer
from tallystar.plans.measures import StoreDays
from tallystar.plans.report import Between, Report
from tallystar.plans.star import Star
from tallystar.session import materialize

# Sample weight half-lives in days: slow decay for the shared shape, fast for each series' level.
SHAPE_HALF_LIFE = 730
LEVEL_HALF_LIFE = 21

_YEARLY_FOURIER_ORDER = 2

# Ridge penalty strength, in equivalent days of flat history. Effects that a short history cannot
# identify are shrunk toward zero, and the shrinkage weakens as the history grows.
PRIOR_DAYS = 0.5


def forecast_store_days(star: Star, group_col: str, horizon: DateRange) -> DataFrame:
    """Return actual and predicted store days per ``group_col`` value and day of ``horizon``.

    Training uses only sales before the horizon. All series share one *shape* (trend plus yearly
    and weekly seasonality), fitted by regularized Poisson regression on their daily total to
    stabilize sparse series. The shape is then scaled to each series' recent level.
    """
    report = Report(
        {"actual": StoreDays()},
        [group_col, "full_date"],
        {"full_date": Between(high=horizon.last)},
    )
    daily_actuals = materialize(answer(star, report), "daily-store-days")
    history = daily_actuals.filter(col("full_date") < horizon.first)
    first_day = history.agg(F.min("full_date")).first()[0]
    shape = _fit_shape(history, first_day, horizon)

    days_ago = datediff(lit(horizon.first), "full_date")
    decay_weight = F.pow(0.5, days_ago / LEVEL_HALF_LIFE)
    expected = (
        shape.filter(days_ago > 0).agg(F.sum(decay_weight * col("shape"))).scalar()
    )
    levels = history.groupBy(group_col).agg(
        F.sum(decay_weight * col("actual")).alias("observed")
    )

    forecast_dates = explode(sequence(lit(horizon.first), lit(horizon.last)))
    forecast = levels.withColumn("full_date", forecast_dates).join(shape, "full_date")
    return join_null_safe(forecast, daily_actuals, [group_col, "full_date"]).select(
        group_col,
        date_key("full_date").alias("date_key"),
        coalesce("actual", lit(0)).alias("actual_store_days"),
        (col("shape") * col("observed") / expected).alias("predicted_store_days"),
    )


def _fit_shape(
    history: DataFrame, first_day: date | None, horizon: DateRange
) -> DataFrame:
    """Fit the shared model and return its daily ``shape`` from ``first_day`` through the horizon."""
    first_day = first_day or horizon.first
    history_days = (horizon.first - first_day).days
    date_spine = history.sparkSession.range(
        -history_days, horizon.days, numPartitions=1
    ).selectExpr(
        f"date_add(DATE '{horizon.first}', CAST(id AS INT)) AS full_date",
        "id / 365.25D AS years",
    )
    if not history_days:
        # Without any history there is nothing to fit, and no series to forecast either.
        return date_spine.select("full_date", lit(1.0).alias("shape"))

    harmonics = range(1, _YEARLY_FOURIER_ORDER + 1)
    terms = [
        f"CAST(dayofweek(full_date) = {weekday} AS DOUBLE)" for weekday in range(2, 8)
    ]
    terms += [
        "years",
        *(f"{f}({2 * n} * pi() * years)" for n in harmonics for f in ("sin", "cos")),
    ]
    date_spine = date_spine.withColumn(
        "features", array_to_vector(array(*map(expr, terms)))
    )

    daily_totals = history.groupBy("full_date").agg(F.sum("actual").alias("label"))
    train_df = (
        date_spine.filter("years < 0")
        .join(daily_totals, "full_date", "left")
        .fillna({"label": 0})
        .withColumn("weight", F.pow(0.5, -col("years") * 365.25 / SHAPE_HALF_LIFE))
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=PRIOR_DAYS / history_days,
        tol=1e-4,
    )
    model = regression.fit(materialize(train_df, "forecast-training"))
    return model.transform(date_spine).selectExpr("full_date", "prediction AS shape")
