"""Next-day PM2.5 forecast from a least-squares time trend per city.

One grouped aggregate fits every city at once: ``regr_slope`` and
``regr_intercept`` give the ordinary least-squares line of the daily mean
against the day number, computed with partial aggregation like any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import aqi_category, round_half_even

MIN_DAYS = 4
DAY_ZERO = "2026-01-01"


def _tenths(value: Column) -> Column:
    """Rounded to one place, halves to even, after dropping the noise of floating-point sums."""
    return round_half_even(value.cast("decimal(28,9)"), 1)


def _fitted_days(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("city").isNotNull() & F.col("avg_pm25").isNotNull())


def _day_number() -> Column:
    """Days since a fixed date; a least-squares line does not depend on which."""
    return F.datediff("reading_date", F.lit(DAY_ZERO).cast("date")).cast("double")


def forecast_next_day(clean: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per city: forecast for the day after its last clean day, a margin and a band.

    ``forecast = max(0, round(a + b * (max x + 1), 1))`` and
    ``margin = round(0.5 * population stddev of y, 1)``, halves to even. Cities
    with fewer than ``min_days`` days stay with NULL figures.
    """
    days, x, y = _fitted_days(clean), _day_number(), F.col("avg_pm25")
    fit = days.groupBy("city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("reading_date").alias("_last"),
        F.max(x).alias("_max_x"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.stddev_pop(y).alias("_sd"),
    )
    enough = F.col("_n") >= min_days
    forecast = F.when(
        enough,
        F.greatest(F.lit(0.0), _tenths(F.col("_a") + F.col("_b") * (F.col("_max_x") + 1))),
    )
    return fit.select(
        "city",
        F.date_add("_last", 1).alias("forecast_date"),
        forecast.alias("forecast"),
        F.when(enough, _tenths(F.col("_sd") * 0.5)).alias("margin"),
        F.when(enough, aqi_category(forecast)).alias("aqi_category"),
    )


def forecast_accuracy(clean: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per city, how far next-day forecasts made on every past day were off, beside "tomorrow equals today".

    A day is tested if the day before it is a clean day too and at least
    ``min_days`` clean days came before. Its forecast is that of
    ``forecast_next_day`` from those days, unrounded. Columns: forecasts (days
    tested), mae, rmse and naive_rmse, the last for the previous day's mean as
    forecast. Cities without a tested day are left out.

    No line is fitted anew for a day: sums that run along a city's days give
    the line up to each of them. A city has one row for each day, however many
    readings there are.
    """
    x, y = F.col("_x"), F.col("avg_pm25")
    by_day = Window.partitionBy("city").orderBy("_x")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Each city counts from its first day, which keeps the sums of squares small.
    first = F.min("_day").over(Window.partitionBy("city"))
    days = _fitted_days(clean).withColumn("_day", _day_number()).withColumn("_x", F.col("_day") - first)
    sums = {"_n": F.lit(1), "_sx": x, "_sy": y, "_sxx": x * x, "_sxy": x * y}
    running = days.select(
        "city", "_x", "avg_pm25", *(F.sum(v).over(before).alias(k) for k, v in sums.items()),
        F.lag("_x").over(by_day).alias("_before"), F.lag("avg_pm25").over(by_day).alias("_naive"),
    )
    tested = running.where((F.col("_n") >= min_days) & (F.col("_before") == x - 1))
    slope = F.expr("(_n * _sxy - _sx * _sy) / (_n * _sxx - _sx * _sx)")
    forecast = F.greatest(F.lit(0.0), F.col("_sy") / F.col("_n") + slope * (x - F.col("_sx") / F.col("_n")))
    errors = tested.select("city", (forecast - y).alias("_error"), (F.col("_naive") - y).alias("_naive_error"))
    return errors.groupBy("city").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.round(F.avg(F.abs("_error")), 4).alias("mae"),
        F.round(F.sqrt(F.avg(F.col("_error") ** 2)), 4).alias("rmse"),
        F.round(F.sqrt(F.avg(F.col("_naive_error") ** 2)), 4).alias("naive_rmse"),
    )
