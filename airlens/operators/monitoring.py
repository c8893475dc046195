"""Feed-health reports over the raw air table: repeats, lateness, stations, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.ordering import next_time_in_group

DEFAULT_MIN_LAG_HOURS = 24
DEFAULT_MAX_GAP_HOURS = 2

# Size of the distinct-reading sketch: 2^14 buckets, a relative standard error
# of about 0.8%, so a 5% error is over six standard errors. While a city has few
# readings the sketch keeps exact 26-bit coupons instead of buckets.
SKETCH_LG_K = 14


def _hours_between(later, earlier):
    micros = F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def approx_distinct_readings(raw_air: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per city: exact row count and a HyperLogLog estimate of distinct readings.

    A reading is (location_id, value, recorded_at) with NULLs equal: each row is
    reduced to a 64-bit hash of the three values as one struct (a NULL field
    leaves its position out of the hash), and the hashes feed a DataSketches
    HLL sketch per city. Sketches merge map-side, so the shuffle carries one
    small sketch per task and city, however many rows a city has.
    """
    reading = F.xxhash64(F.struct("location_id", "value", "recorded_at"))
    return raw_air.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(reading, lg_k)).cast("double").alias("distinct_readings_est"),
    )


def stale_sensor_report(raw_air: DataFrame) -> DataFrame:
    """Per city and station: rows, distinct readings, the most repeats, last reading time.

    Two aggregations: (city, station, value, time) collapses repeats, then the
    counts roll up per station.
    """
    readings = raw_air.groupBy("city", "location_id", "value", "recorded_at").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return readings.groupBy("city", "location_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.max("_rows").alias("max_repeats"),
        F.max("recorded_at").alias("last_recorded"),
    )


def late_readings(raw_air: DataFrame, min_lag_hours: float = DEFAULT_MIN_LAG_HOURS) -> DataFrame:
    """Raw rows inserted more than ``min_lag_hours`` after they were recorded."""
    lag = _hours_between("inserted_at", "recorded_at")
    return (
        raw_air.where(F.col("recorded_at").isNotNull())
        .select("id", "city", "location_id", "recorded_at", "inserted_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > F.lit(float(min_lag_hours)))
    )


def station_history(raw_air: DataFrame) -> DataFrame:
    """Per city and station: rows and the first and last recorded and inserted times."""
    return raw_air.groupBy("city", "location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        F.min("inserted_at").alias("first_inserted"),
        F.max("inserted_at").alias("last_inserted"),
    )


def poll_gaps(raw_air: DataFrame, max_gap_hours: float = DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """Stretches longer than ``max_gap_hours`` between a city's consecutive poll times.

    Poll times are first reduced to distinct (city, inserted_at) pairs, then
    each pair is given the city's next poll time by ``lead`` within 30-day
    buckets, so no city's whole history has to fit in one task.
    """
    polls = raw_air.where(F.col("city").isNotNull() & F.col("inserted_at").isNotNull()).select(
        "city", "inserted_at"
    ).distinct()
    gaps = next_time_in_group(polls, "city", "inserted_at", "gap_end").select(
        "city", F.col("inserted_at").alias("gap_start"), "gap_end"
    )
    return (
        gaps.where(F.col("gap_end").isNotNull())
        .withColumn("gap_hours", _hours_between("gap_end", "gap_start"))
        .where(F.col("gap_hours") > F.lit(float(max_gap_hours)))
    )
