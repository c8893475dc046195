"""Daily figures for every pollutant that the polled stations measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.daily import exact_mean, reading_date
from airlens.operators.ingest import attach_city, freshest_reading, open_air_payloads, parameter_sensors

DEFAULT_POLLUTANTS = ("pm25", "pm10", "no2", "o3")


def pollutant_readings(polls: DataFrame, pollutants: Sequence[str] = DEFAULT_POLLUTANTS) -> DataFrame:
    """The freshest reading of each pollutant in each poll, with the unit its sensor reports.

    Columns: poll_id, location_id, pollutant, unit, value, recorded_at. A poll
    has no row for a pollutant that it lacks. Documents are parsed once for all
    pollutants, and only the small chosen readings are shuffled, to drop
    repeated deliveries of a poll.
    """
    names = F.array(*[F.lit(name) for name in dict.fromkeys(pollutants)]).cast("array<string>")
    each = open_air_payloads(polls).where("_usable").select(
        "poll_id",
        "location_id",
        "_latest",
        F.get("_stations", 0).alias("_station"),
        F.explode(names).alias("pollutant"),
    )
    each = each.withColumn("_ids", parameter_sensors(F.col("_station"), F.col("pollutant")))
    each = each.withColumn("_chosen", freshest_reading(F.col("_latest"), F.col("_ids")))
    sensor = F.get(
        F.filter(
            F.col("_station.sensors"),
            lambda s: (s["id"] == F.col("_chosen.sensor_id")) & (s["parameter"]["name"] == F.col("pollutant")),
        ),
        0,
    )
    return each.where(F.col("_chosen").isNotNull()).select(
        "poll_id",
        "location_id",
        "pollutant",
        sensor["parameter"]["units"].alias("unit"),
        F.col("_chosen.value").alias("value"),
        F.col("_chosen.recorded_at").alias("recorded_at"),
    ).distinct()


def daily_pollutants(polls: DataFrame, cities: DataFrame, pollutants: Sequence[str] = DEFAULT_POLLUTANTS) -> DataFrame:
    """Per city, pollutant, unit and day: mean, maximum and number of readings.

    Units are neither mixed nor converted; a missing unit or date forms a group
    of its own. ``num_readings`` includes readings without a value.
    """
    readings = attach_city(pollutant_readings(polls, pollutants), cities, "location_id")
    return (
        readings.groupBy("city", "pollutant", "unit", reading_date().alias("reading_date"))
        .agg(
            F.sum("value").alias("_sum"),
            F.count("value").alias("_n"),
            F.max("value").alias("_max"),
            F.count(F.lit(1)).alias("num_readings"),
        )
        .select(
            "city",
            "pollutant",
            "unit",
            "reading_date",
            exact_mean(F.col("_sum"), F.col("_n")).alias("avg_value"),
            F.col("_max").cast("double").alias("max_value"),
            "num_readings",
        )
    )
