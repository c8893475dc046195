"""The job that fits, stores and tests the weather-based forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import weather_forecast as WF
from airlens.operators.daily import city_pollution_trends
from airlens.operators.expected import weather_adjusted
from airlens.operators.weather import pollution_weather_correlation
from airlens.sources.store import RunStore, new_run_id
from airlens.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table

MODEL, FORECASTS, ERRORS = "weather_forecast_model", "weather_forecasts", "weather_forecast_errors"


def weather_forecast_next_day(spark: SparkSession, tables_dir: str, target: str, test_from: str = "2026-10-01") -> RunStore:
    """Fit the forecast on days before ``test_from`` and store it with its forecasts for later days and their errors.

    The three tables are committed together. Nothing recorded on or after a
    forecast's day takes part in it.
    """
    ensure_checkpoint_dir(spark)
    trends = city_pollution_trends(read_table(spark, tables_dir, "raw_air_quality")).checkpoint()
    joined = pollution_weather_correlation(trends, read_table(spark, tables_dir, "raw_weather"))
    pairs = WF.next_day_pairs(joined, trends).checkpoint()
    tested = F.col("forecast_date") >= F.lit(test_from).cast("date")
    model = WF.fit(pairs.where(~tested))
    store, run_id = RunStore(spark, target), new_run_id()
    store.write(spark.createDataFrame([model], "change double, means array<double>, weights array<double>"), MODEL, run_id)
    store.write(WF.forecast(pairs.where(tested), model), FORECASTS, run_id)
    store.write(WF.errors(store.read_runs(FORECASTS, [run_id])), ERRORS, run_id)
    store.commit(run_id, {t: store.read_runs(t, [run_id]).count() for t in (MODEL, FORECASTS, ERRORS)})
    return store


def stored_model(store: RunStore) -> WF.Model:
    """The model that was stored last."""
    return WF.Model(*store.read_latest(MODEL).select("change", "means", "weights").first())


def weather_forecast_in_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every tested day with a model stored in the shared folder."""
    return weather_forecast_next_day(spark, tables_dir, new_run_dir(spark, "weather_forecast")).read_latest(FORECASTS)


def weather_adjusted_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city-day's PM2.5 beside what its weather would lead one to expect in that city."""
    ensure_checkpoint_dir(spark)
    trends = city_pollution_trends(read_table(spark, tables_dir, "raw_air_quality"))
    return weather_adjusted(pollution_weather_correlation(trends, read_table(spark, tables_dir, "raw_weather")).checkpoint())
