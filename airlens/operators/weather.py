"""Same-day join of clean pollution days with daily weather, and its summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import decimal_mean, pearson, round_half_even, weather_pattern
from airlens.operators.daily import daily_weather

JOINED_COLUMNS = [
    "city",
    "reading_date",
    "avg_pm25",
    "avg_temp",
    "avg_humidity",
    "avg_wind_speed",
    "weather_pollution_pattern",
]


def clean_days(trends: DataFrame, include_flagged: bool = False) -> DataFrame:
    """City-days without a sensor-error flag, unless flagged days are asked for."""
    return trends if include_flagged else trends.where(~F.col("likely_sensor_error"))


def join_pollution_weather(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner equi-join on city and the same date; NULL keys never match.

    Both sides are already reduced to one row per city-day, so the shuffle moves
    daily rows, not readings.
    """
    return pollution.join(weather, ["city", "reading_date"], "inner")


def pollution_weather_correlation(trends: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Unflagged city-days with same-day mean weather and a pattern label.

    The label compares the rounded weather means with the unrounded PM2.5 mean.
    """
    pollution = clean_days(trends).select("city", "reading_date", "avg_pm25")
    joined = join_pollution_weather(pollution, daily_weather(raw_weather))
    return joined.select(
        *JOINED_COLUMNS[:-1],
        weather_pattern("avg_pm25", "avg_humidity", "avg_wind_speed").alias("weather_pollution_pattern"),
    )


def weather_overview(joined: DataFrame) -> DataFrame:
    """Headline figures: rows, distinct cities, mean wind (1 place), mean humidity (0 places).

    The weather means are 2-place values, so their mean is exact in decimals and
    the half-to-even rounding is decided on the exact value.
    """
    return joined.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("city").alias("cities"),
        round_half_even(decimal_mean("avg_wind_speed"), 1).alias("avg_wind_speed"),
        round_half_even(decimal_mean("avg_humidity"), 0).alias("avg_humidity"),
    )


def pattern_counts(joined: DataFrame) -> DataFrame:
    """City-days per observed pattern."""
    return joined.groupBy(F.col("weather_pollution_pattern").alias("pattern")).agg(
        F.count(F.lit(1)).alias("days")
    )


def city_pattern_counts(joined: DataFrame) -> DataFrame:
    """City-days per city and observed pattern."""
    return joined.groupBy("city", F.col("weather_pollution_pattern").alias("pattern")).agg(
        F.count(F.lit(1)).alias("days")
    )


def weather_correlations(joined: DataFrame) -> DataFrame:
    """Pooled Pearson r of wind and of humidity against daily PM2.5."""
    return joined.agg(
        pearson("avg_wind_speed", "avg_pm25").alias("wind_corr"),
        pearson("avg_humidity", "avg_pm25").alias("humidity_corr"),
    )


def city_weather_correlations(joined: DataFrame) -> DataFrame:
    """Per-city Pearson r of wind and humidity against daily PM2.5."""
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"),
        pearson("avg_wind_speed", "avg_pm25").alias("wind_corr"),
        pearson("avg_humidity", "avg_pm25").alias("humidity_corr"),
    )


def unmatched_city_days(trends: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """City-days present on only one side of the same-day join.

    A full outer join of the two distinct day sets; NULL cities and dates are
    ignored.
    """
    air = (
        trends.where(F.col("city").isNotNull() & F.col("reading_date").isNotNull())
        .select("city", "reading_date", F.lit(True).alias("_air"))
    )
    weather = (
        raw_weather.select("city", F.to_date("recorded_at").alias("reading_date"))
        .where(F.col("city").isNotNull() & F.col("reading_date").isNotNull())
        .distinct()
        .withColumn("_weather", F.lit(True))
    )
    both = air.join(weather, ["city", "reading_date"], "full_outer")
    return both.where(F.col("_air").isNull() | F.col("_weather").isNull()).select(
        "city",
        "reading_date",
        F.when(F.col("_air").isNull(), "weather_only").otherwise("air_only").alias("side"),
    )


def readings_with_weather(raw_air: DataFrame, raw_weather: DataFrame, max_age_hours: int = 2) -> DataFrame:
    """Every air reading with the latest weather observed in its city up to that moment, at most so many hours old.

    Cities match by exact text. Of observations at the same time the one with
    the largest id counts. Readings without a city, a time or such an
    observation keep their row, with NULL weather.

    Readings and observations are sorted together by time, and each reading
    takes the last observation before it. Time is cut into buckets of whole
    days, so that a city with most of the rows spreads over as many tasks as it
    has buckets. An observation that can serve readings of the next bucket is
    carried there.
    """
    days = max(1, -(-max_age_hours // 24))
    age = F.make_dt_interval(hours=F.lit(max_age_hours))

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(time)) / days)

    time = F.col("recorded_at")
    figures = F.struct(F.col("id").alias("weather_id"), time.alias("observed_at"), "temperature", "humidity", "wind_speed")
    observed = raw_weather.where(F.col("city").isNotNull() & time.isNotNull()).select(
        "city", "recorded_at", figures.alias("_weather"), F.explode(F.sequence(bucket(time), bucket(time + age))).alias("_bucket")
    )
    readings = raw_air.select("id", "city", "recorded_at", "value", bucket(time).alias("_bucket"), F.lit(True).alias("_reading"))
    # At equal times observations come first, the largest id last.
    order = F.col("_reading").asc_nulls_first(), F.col("_weather.weather_id").asc_nulls_first()
    before = Window.partitionBy("city", "_bucket").orderBy("recorded_at", *order).rowsBetween(Window.unboundedPreceding, 0)
    latest = readings.unionByName(observed, allowMissingColumns=True).withColumn("_latest", F.last("_weather", True).over(before))
    fitting = F.when(F.col("_latest.observed_at") >= time - age, F.col("_latest"))
    return latest.where("_reading").withColumn("_latest", fitting).select(
        "id", "city", "recorded_at", "value", "_latest.weather_id", "_latest.observed_at",
        "_latest.temperature", "_latest.humidity", "_latest.wind_speed",
    )
