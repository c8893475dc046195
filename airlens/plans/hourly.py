"""One hourly run: landed polls of both feeds become raw rows in a store, and the reports follow from those rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators.dashboard import DEFAULT_SINCE, current_status, recent_trends
from airlens.operators.weather import clean_days
from airlens.plans.ingestion import load_air_polls, load_weather_polls
from airlens.plans.storage import RAW_TABLES, store_marts, store_quality_tests
from airlens.sources.store import RunStore
from airlens.sources.tables import new_run_dir


def build_from_store(spark: SparkSession, target: str) -> RunStore:
    """Build and store the derived relations and the data tests' outcome from the raw rows stored under ``target``.

    The committed loads are listed once, so everything describes the same rows
    even while further loads arrive.
    """
    store = RunStore(spark, target)
    raw_air, raw_weather = (store.read_all(name, schema) for name, schema in RAW_TABLES.items())
    store_marts(store, raw_air, raw_weather)
    store_quality_tests(store, raw_air)
    return store


def city_report(store: RunStore, since: str = DEFAULT_SINCE) -> DataFrame:
    """One row per city in the store: its raw rows, rank, latest clean day and days joined with weather.

    Columns: city, air_rows, weather_rows, overall_avg_pm25, pollution_rank,
    reading_date, avg_pm25, aqi_category, matched_days. Counts are 0 and the
    other figures NULL for a city that the table behind them leaves out.
    """
    counts = [
        store.read_all(name, schema).groupBy("city").agg(F.count(F.lit(1)).alias(column))
        for (name, schema), column in zip(RAW_TABLES.items(), ("air_rows", "weather_rows"))
    ]
    ranking = store.read_latest("city_ranking").select("city", "overall_avg_pm25", "pollution_rank")
    status = current_status(clean_days(recent_trends(store.read_latest("city_pollution_trends"), since)))
    matched = store.read_latest("pollution_weather_correlation").groupBy("city").agg(F.count(F.lit(1)).alias("matched_days"))
    tables = [*counts, ranking, status.select("city", "reading_date", "avg_pm25", "aqi_category"), matched]
    figures = [c for table in tables for c in table.columns if c != "city"]
    # Each table has one row per city at most, so each figure has one value.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    found = rows.groupBy("city").agg(*(F.max(c).alias(c) for c in figures))
    return found.fillna(0, ["air_rows", "weather_rows", "matched_days"])


def load_and_build_marts(spark: SparkSession, tables_dir: str, target: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Append the landed polls of both feeds to the store under ``target``, rebuild all reports from it, and sum them up."""
    load_air_polls(spark, tables_dir, target)
    load_weather_polls(spark, tables_dir, target)
    return city_report(build_from_store(spark, target), since)


def load_and_build_marts_in_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed polls into a fresh store in the shared folder and build every report from it."""
    return load_and_build_marts(spark, tables_dir, new_run_dir(spark, "hourly"))
