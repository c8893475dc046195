"""Next-day PM2.5 from today's pollution and weather: one linear model for all cities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.weather import clean_days

INPUTS = ["today_pm25", "avg_temp", "avg_humidity", "avg_wind_speed"]
PAIR_COLUMNS = ["city", "forecast_date", "today_pm25", "actual_pm25"]


class Model(NamedTuple):
    """Tomorrow's PM2.5 is today's plus ``change``, plus each input's distance from its mean times its weight."""

    change: float
    means: list[float]
    weights: list[float]


#: Forecasts that tomorrow equals today, for want of anything to learn from.
SAME_AS_TODAY = Model(0.0, [0.0] * len(INPUTS), [0.0] * len(INPUTS))


def next_day_pairs(joined: DataFrame, trends: DataFrame) -> DataFrame:
    """Days with weather whose next calendar day has a clean mean too: both means and the first day's weather."""
    actual = clean_days(trends).where(F.col("avg_pm25").isNotNull()).select(
        "city", F.col("reading_date").alias("forecast_date"), F.col("avg_pm25").alias("actual_pm25")
    )
    today = joined.where(F.col("avg_pm25").isNotNull()).select(
        "city", F.date_add("reading_date", 1).alias("forecast_date"), F.col("avg_pm25").alias("today_pm25"), *INPUTS[1:]
    )
    return today.join(actual, ["city", "forecast_date"])


def fit(pairs: DataFrame) -> Model:
    """Least squares over all pairs without a missing input, from one aggregate of means and covariances.

    Inputs that never vary get no weight. Without such pairs tomorrow is
    forecast to equal today.
    """
    change = F.col("actual_pm25") - F.col("today_pm25")
    columns = [F.col(c).cast("double") for c in INPUTS] + [change]
    sums = pairs.dropna(subset=INPUTS).agg(
        F.count(F.lit(1)), *(F.avg(c) for c in columns), *(F.covar_pop(a, b) for a in columns for b in columns[: len(INPUTS)])
    ).first()
    if not sums[0]:
        return SAME_AS_TODAY
    means, covariances = np.array(sums[1 : len(columns) + 1]), np.array(sums[len(columns) + 1 :]).reshape(len(columns), -1)
    scale = np.sqrt(np.diag(covariances[:-1]))
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(covariances[:-1] / np.outer(scale, scale), covariances[-1] / scale, rcond=1e-9)[0] / scale
    return Model(float(means[-1]), means[:-1].tolist(), weights.tolist())


def forecast(pairs: DataFrame, model: Model) -> DataFrame:
    """``pairs`` with the model's forecast, never negative; a missing input counts as its mean."""
    effects = [
        (F.coalesce(F.col(c).cast("double"), F.lit(mean)) - mean) * weight
        for c, mean, weight in zip(INPUTS, model.means, model.weights)
    ]
    return pairs.select(*PAIR_COLUMNS, F.greatest(F.lit(0.0), sum(effects, F.col("today_pm25") + model.change)).alias("forecast"))


def errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of the forecasts and of "tomorrow equals today", with the number of days."""
    actual = F.col("actual_pm25")
    return forecasts.agg(
        F.count(F.lit(1)).alias("days"),
        F.sqrt(F.avg((F.col("forecast") - actual) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("today_pm25") - actual) ** 2)).alias("naive_rmse"),
    )
