"""Feed-health reports over the raw air table and the station catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import calibration
from airlens.operators import monitoring as M
from airlens.operators.stations import DEFAULT_RADIUS_M, station_catalog
from airlens.sources.tables import ensure_checkpoint_dir, read_table


def approx_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: rows and an estimate of distinct readings."""
    return M.approx_distinct_readings(read_table(spark, tables_dir, "raw_air_quality"))


def stale_sensor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and station: how often readings repeat."""
    return M.stale_sensor_report(read_table(spark, tables_dir, "raw_air_quality"))


def late_readings(spark: SparkSession, tables_dir: str, min_lag_hours: float = M.DEFAULT_MIN_LAG_HOURS) -> DataFrame:
    """Raw rows inserted long after they were recorded."""
    return M.late_readings(read_table(spark, tables_dir, "raw_air_quality"), min_lag_hours)


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations fed each city, and when."""
    return M.station_history(read_table(spark, tables_dir, "raw_air_quality"))


def poll_gaps(spark: SparkSession, tables_dir: str, max_gap_hours: float = M.DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """Stretches without air rows longer than the cadence allows."""
    return M.poll_gaps(read_table(spark, tables_dir, "raw_air_quality"), max_gap_hours)


def compare_nearby_stations(spark: SparkSession, tables_dir: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Each station's PM2.5 beside that of stations nearby on the same days, to expose miscalibrated sensors."""
    ensure_checkpoint_dir(spark)
    levels = calibration.station_levels(read_table(spark, tables_dir, "raw_air_quality"))
    catalog = station_catalog(read_table(spark, tables_dir, "station_listings"))
    # Three joins read the levels; stored once, the raw table is scanned once.
    return calibration.compare_nearby_stations(levels.checkpoint(), catalog, radius_m)
