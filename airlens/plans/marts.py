"""The derived relations over the raw tables, and reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import daily as D
from airlens.operators import quality as Q
from airlens.operators import ranking as R
from airlens.operators import weather as W
from airlens.sources.tables import read_table


def _raw_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_air_quality")


def _raw_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_weather")


def _trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_pollution_trends(_raw_air(spark, tables_dir))


def staged_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw air row, ``id`` dropped and ``value`` renamed to ``pm25_value``."""
    return D.stage_readings(_raw_air(spark, tables_dir))


def daily_city_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PM2.5 mean, maximum and polled-row count per city."""
    return D.daily_pm25(D.stage_readings(_raw_air(spark, tables_dir)))


def city_pollution_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily city figures with the likely-sensor-error flag, by city and date."""
    return D.order_by_city_date(_trends(spark, tables_dir))


def aqi_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality band of every city-day, flagged days kept, by city and date."""
    return D.order_by_city_date(D.aqi_categories(_trends(spark, tables_dir)))


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-flagged cities ranked by mean daily PM2.5, dirtiest first."""
    from pyspark.sql import functions as F

    return R.city_ranking(daily_city_pm25(spark, tables_dir)).orderBy("pollution_rank", F.col("city").asc_nulls_last())


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature, humidity and wind per city."""
    return D.daily_weather(_raw_weather(spark, tables_dir))


def _joined_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unflagged city-days with their weather, in no order: summaries need none."""
    return W.pollution_weather_correlation(_trends(spark, tables_dir), _raw_weather(spark, tables_dir))


def pollution_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unflagged city-days joined to same-day weather, with a pattern label, by city and date."""
    return D.order_by_city_date(_joined_days(spark, tables_dir))


def flagged_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with at least one flagged day."""
    return D.flagged_cities(_trends(spark, tables_dir))


def band_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per city and band over all history."""
    return D.band_day_counts(D.aqi_categories(_trends(spark, tables_dir)))


def daily_band_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the number of unflagged city-days in each band."""
    return D.daily_band_city_counts(D.aqi_categories(_trends(spark, tables_dir)))


def daily_pm25_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures over distinct readings beside the polled-row count."""
    return D.daily_pm25_distinct(_raw_air(spark, tables_dir))


def pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined city-days per pattern, most frequent first."""
    from pyspark.sql import functions as F

    return W.pattern_counts(_joined_days(spark, tables_dir)).orderBy(
        F.col("days").desc(), F.col("pattern")
    )


def city_pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined city-days per city and pattern."""
    return W.city_pattern_counts(_joined_days(spark, tables_dir))


def weather_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the joined weather-pollution days."""
    return W.weather_overview(_joined_days(spark, tables_dir))


def weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled Pearson r of wind and humidity against daily PM2.5."""
    return W.weather_correlations(_joined_days(spark, tables_dir))


def city_weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city Pearson r of wind and humidity against daily PM2.5."""
    return W.city_weather_correlations(_joined_days(spark, tables_dir))


def unmatched_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days with air but no weather, or weather but no air."""
    return W.unmatched_city_days(_trends(spark, tables_dir), _raw_weather(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing a city, a value or a recorded time, one row per gap."""
    return Q.check_not_null(staged_air_quality(spark, tables_dir))


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a negative PM2.5 value."""
    return Q.check_non_negative(staged_air_quality(spark, tables_dir))


def check_flag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days above the threshold that are not flagged (empty by construction)."""
    return Q.check_flag_consistency(_trends(spark, tables_dir))


def readings_with_weather(spark: SparkSession, tables_dir: str, max_age_hours: int = 2) -> DataFrame:
    """Every air reading with the latest weather of its city, at most ``max_age_hours`` older."""
    return W.readings_with_weather(_raw_air(spark, tables_dir), _raw_weather(spark, tables_dir), max_age_hours)
