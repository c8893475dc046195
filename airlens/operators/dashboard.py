"""Dashboard panels over the flagged daily table.

``recent`` is the daily table since a cut-off date with flagged days kept;
``clean`` is ``recent`` without flagged days. Panels return DataFrames; only
their final, small results ever leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import (
    aqi_category,
    date_label,
    decimal_mean,
    exercise_safety,
    health_advice,
    round_half_even,
)
from airlens.operators.daily import TRENDS_COLUMNS
from airlens.operators.weather import clean_days

DEFAULT_SINCE = "2026-06-01"
NO_DATE = "—"  # shown as the last-updated mark when there is no clean day


def recent_trends(trends: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Daily rows on or after ``since``; flagged days stay, NULL dates go.

    The date filter sits above the daily aggregate; on a date-partitioned
    stored daily table it prunes partitions.
    """
    return trends.where(F.col("reading_date") >= F.lit(since).cast("date")).select(*TRENDS_COLUMNS)


def current_status(clean: DataFrame) -> DataFrame:
    """Latest clean day per city with its band and advice.

    Each figure comes from the city's latest day on which that figure is not
    NULL, so a newest day with a NULL mean shows the previous mean. The band
    uses the unrounded mean.
    """
    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("reading_date")))

    status = clean.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.max("reading_date").alias("reading_date"),
        latest("avg_pm25").alias("avg_pm25"),
        latest("max_pm25").alias("max_pm25"),
        latest("num_readings").alias("num_readings"),
    )
    category = aqi_category("avg_pm25")
    return status.select(
        "city",
        "reading_date",
        "avg_pm25",
        "max_pm25",
        "num_readings",
        category.alias("aqi_category"),
        health_advice(category).alias("advice"),
    )


def last_updated(clean: DataFrame) -> DataFrame:
    """One row: the latest clean date as ``dd Mon yyyy``, or a dash if none."""
    return clean.agg(F.coalesce(date_label(F.max("reading_date")), F.lit(NO_DATE)).alias("last_updated"))


def city_leaderboard(clean: DataFrame) -> DataFrame:
    """Cities by mean clean daily PM2.5, cleanest first, with band and exercise advice.

    Each day weighs once. The mean is rounded to 1 place with halves to even
    before it is banded, so 30.04 shows as 30.0 and Good.
    """
    board = clean.where(F.col("city").isNotNull()).groupBy("city").agg(
        round_half_even(decimal_mean("avg_pm25"), 1).alias("avg_pm25")
    )
    return board.select(
        "city",
        "avg_pm25",
        aqi_category("avg_pm25").alias("aqi_category"),
        exercise_safety("avg_pm25").alias("safe_to_exercise"),
    )


def list_cities(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL cities with clean days."""
    return clean.where(F.col("city").isNotNull()).select("city").distinct()


def trend_series(clean: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Clean daily series for the chosen cities; all by default, none for ``[]``."""
    chosen = clean.where(F.col("city").isNotNull())
    if cities is not None:
        chosen = chosen.where(F.col("city").isin(list(cities)) if cities else F.lit(False))
    return chosen.select("city", "reading_date", "avg_pm25")


def daily_listing(recent: DataFrame, include_flagged: bool = False) -> DataFrame:
    """Recent daily rows, optionally without flagged days, newest first then by city."""
    return clean_days(recent, include_flagged).orderBy(
        F.col("reading_date").desc_nulls_last(), F.col("city").asc_nulls_last()
    )


def quality_summary(recent: DataFrame) -> DataFrame:
    """Counts of recent city-days: total, clean, flagged, distinct clean dates."""
    flag = F.col("likely_sensor_error")
    return recent.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~flag).alias("clean"),
        F.count_if(flag).alias("flagged"),
        F.count_distinct(F.when(~flag, F.col("reading_date"))).alias("days_tracked"),
    )
