"""Staging, daily city figures, sensor-error flags and air-quality bands.

These are the derived relations every report builds on. A day is the calendar
date of the local ``recorded_at`` clock reading; cities are grouped by their
exact stored text, and NULL cities or dates form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions import aqi_category

# A daily maximum above this many µg/m³ is physically implausible.
SENSOR_ERROR_THRESHOLD = 500

TRENDS_COLUMNS = ["city", "reading_date", "avg_pm25", "max_pm25", "num_readings", "likely_sensor_error"]


def stage_readings(raw: DataFrame) -> DataFrame:
    """Staged readings: every raw row, ``id`` dropped, ``value`` renamed."""
    return raw.select(
        "city",
        "location_id",
        F.col("value").alias("pm25_value"),
        "recorded_at",
        "inserted_at",
    )


def reading_date(ts="recorded_at") -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as a double from an exact decimal sum and a count; NULL for a zero count."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def daily_pm25(staged: DataFrame) -> DataFrame:
    """Per city and day: mean and maximum PM2.5 and the number of polled rows.

    Every polled row counts, so a reading polled three times weighs three times
    in the mean and the count. ``num_readings`` includes rows with a NULL value,
    the mean skips them. The mean is an exact decimal sum over a count, so it
    does not change with partitioning. Partial aggregation runs before the
    shuffle, which absorbs cities that hold a large share of the rows.
    """
    return (
        staged.groupBy("city", reading_date().alias("reading_date"))
        .agg(
            F.sum("pm25_value").alias("_sum"),
            F.count("pm25_value").alias("_n"),
            F.max("pm25_value").alias("_max"),
            F.count(F.lit(1)).alias("num_readings"),
        )
        .select(
            "city",
            "reading_date",
            exact_mean(F.col("_sum"), F.col("_n")).alias("avg_pm25"),
            F.col("_max").cast("double").alias("max_pm25"),
            "num_readings",
        )
    )


def flag_sensor_errors(daily: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """Add ``likely_sensor_error``: the day's maximum is above ``threshold``.

    Strict and never NULL: 500 is not flagged, 500.01 is, a NULL maximum is not.
    No row is removed.
    """
    flag = F.coalesce(F.col("max_pm25") > F.lit(threshold), F.lit(False))
    return daily.withColumn("likely_sensor_error", flag)


def city_pollution_trends(raw_air: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """Flagged daily city figures straight from the raw air table."""
    return flag_sensor_errors(daily_pm25(stage_readings(raw_air)), threshold)


def order_by_city_date(df: DataFrame) -> DataFrame:
    """Presentation order of the daily tables: city, then date, NULLs last.

    Apply it to outputs only; a sort inside a pipeline is wasted work.
    """
    return df.orderBy(F.col("city").asc_nulls_last(), F.col("reading_date").asc_nulls_last())


def aqi_categories(trends: DataFrame) -> DataFrame:
    """Band of each city-day's unrounded mean; flagged days are kept."""
    return trends.select(
        "city",
        "reading_date",
        "avg_pm25",
        aqi_category("avg_pm25").alias("aqi_category"),
        "likely_sensor_error",
    )


def rounded_mean(total: str, count: str, places: int = 2) -> Column:
    """Mean rounded once to ``places`` with halves away from zero, from an exact decimal sum and a count.

    Integer arithmetic on micro-units S: ``sign(S) * ((2|S| + d) div 2d)`` with
    ``d = count * 10^(6 - places)``. NULL for a zero count.
    """
    s = f"cast({total} * 1000000 AS decimal(38,0))"
    d = f"cast({count} * {10 ** (6 - places)}L AS decimal(38,0))"
    units = F.expr(f"signum({s}) * ((abs({s}) * 2 + {d}) div ({d} * 2))")
    return F.when(F.col(count) > 0, units.cast("double") / F.lit(float(10 ** places)))


def daily_weather(raw_weather: DataFrame) -> DataFrame:
    """Per city and day: mean temperature, humidity and wind, to 2 places.

    Means are exact sums over counts, rounded with halves away from zero.
    Repeated observations count each time.
    """
    aggs, outs = [], []
    for column, name in (("temperature", "avg_temp"), ("humidity", "avg_humidity"), ("wind_speed", "avg_wind_speed")):
        aggs += [F.sum(column).alias(f"_s_{column}"), F.count(column).alias(f"_n_{column}")]
        outs.append(rounded_mean(f"_s_{column}", f"_n_{column}").alias(name))
    return (
        raw_weather.groupBy("city", reading_date().alias("reading_date"))
        .agg(*aggs)
        .select("city", "reading_date", *outs)
    )


def flagged_cities(trends: DataFrame) -> DataFrame:
    """Distinct cities with at least one flagged day (a NULL city included)."""
    return trends.where(F.col("likely_sensor_error")).select("city").distinct()


def band_day_counts(categories: DataFrame) -> DataFrame:
    """Days each city spent in each band over all history."""
    return categories.groupBy("city", "aqi_category").agg(F.count(F.lit(1)).alias("days"))


def daily_band_city_counts(categories: DataFrame) -> DataFrame:
    """For each date, the number of unflagged city-days in each band."""
    return (
        categories.where(~F.col("likely_sensor_error") & F.col("reading_date").isNotNull())
        .groupBy("reading_date", "aqi_category")
        .agg(F.count(F.lit(1)).alias("cities"))
    )


def daily_pm25_distinct(raw_air: DataFrame) -> DataFrame:
    """Daily figures counting each distinct reading once, beside the raw row count.

    A reading is a distinct (city, location_id, value, recorded_at); NULLs are
    equal. The first aggregation collapses repeats (one shuffle on the reading
    key, partially aggregated map-side), the second rolls readings up to days.
    """
    readings = raw_air.groupBy("city", "location_id", "value", "recorded_at").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        readings.groupBy("city", reading_date().alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("distinct_readings"),
            F.sum("value").alias("_sum"),
            F.count("value").alias("_n"),
            F.sum("_rows").alias("num_rows"),
        )
        .select(
            "city",
            "reading_date",
            "distinct_readings",
            exact_mean(F.col("_sum"), F.col("_n")).alias("avg_pm25_distinct"),
            F.col("num_rows").cast("long").alias("num_rows"),
        )
    )
