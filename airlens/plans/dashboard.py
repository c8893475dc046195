"""Dashboard panels read straight from the raw air table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import dashboard as P
from airlens.operators import forecast as FC
from airlens.operators.daily import city_pollution_trends
from airlens.operators.weather import clean_days
from airlens.sources.tables import read_table

DEFAULT_SINCE = P.DEFAULT_SINCE


def _recent(spark: SparkSession, tables_dir: str, since: str) -> DataFrame:
    return P.recent_trends(city_pollution_trends(read_table(spark, tables_dir, "raw_air_quality")), since)


def _clean(spark: SparkSession, tables_dir: str, since: str) -> DataFrame:
    return clean_days(_recent(spark, tables_dir, since))


def recent_trends(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Daily city rows since ``since``, flagged days included, by city and date."""
    from airlens.operators.daily import order_by_city_date

    return order_by_city_date(_recent(spark, tables_dir, since))


def current_status(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Latest clean status per city with band and advice."""
    return P.current_status(_clean(spark, tables_dir, since))


def last_updated(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Label of the latest clean date."""
    return P.last_updated(_clean(spark, tables_dir, since))


def city_leaderboard(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Cities cleanest first with band and exercise advice."""
    return P.city_leaderboard(_clean(spark, tables_dir, since)).orderBy("avg_pm25", "city")


def list_cities(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Sorted cities with clean days."""
    return P.list_cities(_clean(spark, tables_dir, since)).orderBy("city")


def trend_series(
    spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE, cities: list[str] | None = None
) -> DataFrame:
    """Clean daily series for chosen cities (all by default)."""
    return P.trend_series(_clean(spark, tables_dir, since), cities)


def forecast_next_day(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Next-day forecast per city from its clean daily trend."""
    return FC.forecast_next_day(_clean(spark, tables_dir, since))


def forecast_accuracy(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """How well the next-day forecast would have done per city on every past day."""
    return FC.forecast_accuracy(_clean(spark, tables_dir, since))


def daily_listing(
    spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE, include_flagged: bool = False
) -> DataFrame:
    """Recent daily rows, newest first."""
    return P.daily_listing(_recent(spark, tables_dir, since), include_flagged)


def quality_summary(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Counts of recent city-days: total, clean, flagged, clean dates."""
    return P.quality_summary(_recent(spark, tables_dir, since))


def panel_frames(trends: DataFrame, joined: DataFrame, since: str = DEFAULT_SINCE) -> dict[str, DataFrame]:
    """Every dashboard panel as a DataFrame over one daily table and one joined table."""
    from airlens.operators import weather as W

    recent = P.recent_trends(trends, since)
    clean = clean_days(recent)
    return {
        "recent_trends": recent,
        "current_status": P.current_status(clean),
        "last_updated": P.last_updated(clean),
        "city_leaderboard": P.city_leaderboard(clean),
        "list_cities": P.list_cities(clean),
        "forecast_next_day": FC.forecast_next_day(clean),
        "weather_overview": W.weather_overview(joined),
        "pattern_counts": W.pattern_counts(joined),
        "weather_correlations": W.weather_correlations(joined),
        "daily_listing": clean_days(recent),
        "quality_summary": P.quality_summary(recent),
    }


