"""Stations compared with their neighbours, to find sensors that read too high or too low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.daily import exact_mean, reading_date
from airlens.operators.stations import DEFAULT_RADIUS_M, stations_near


def station_levels(raw_air: DataFrame) -> DataFrame:
    """Mean PM2.5 of each station and day over all polled rows that have a value."""
    known = raw_air.where("location_id IS NOT NULL AND recorded_at IS NOT NULL AND value IS NOT NULL")
    return (
        known.groupBy("location_id", reading_date().alias("reading_date"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
        .select("location_id", "reading_date", exact_mean(F.col("_sum"), F.col("_n")).alias("level"))
    )


def neighbour_pairs(stations: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Pairs of different stations at most ``radius_m`` metres apart, in both directions.

    Stations without coordinates have no neighbours. Stations meet in grid
    cells, so distant ones are never paired.
    """
    places = stations.select("location_id", "lat", "lon")
    centres = places.withColumnRenamed("location_id", "city")
    return stations_near(places, centres, radius_m).where("city != location_id").select(
        F.col("city").alias("location_id"), F.col("location_id").alias("neighbour_id")
    )


def compare_nearby_stations(levels: DataFrame, catalog: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Median daily level of each station beside that of its neighbours on the same days.

    ``levels`` come from ``station_levels``. A day counts where the station and
    at least one neighbour have a level; the neighbours' level of a day is the
    median over them. With one row per station and day, a station that is polled
    very often weighs no more in the joins than any other. Only stations with
    readings are paired.
    """
    reporting = catalog.join(levels.select("location_id").distinct(), "location_id", "left_semi")
    around = (
        neighbour_pairs(reporting, radius_m)
        .join(levels.withColumnRenamed("location_id", "neighbour_id"), "neighbour_id")
        .groupBy("location_id", "reading_date")
        .agg(F.median("level").alias("around"))
    )
    return (
        levels.join(around, ["location_id", "reading_date"])
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("days_compared"),
            F.median("level").alias("station_pm25"),
            F.median("around").alias("neighbours_pm25"),
        )
    )
