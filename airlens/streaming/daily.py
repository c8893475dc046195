"""Keep the stored daily city table current as raw readings arrive.

The raw air table is read as a file stream. A streaming aggregation in update
mode keeps, per city and day, the exact sum of readings, the value count, the
maximum and the row count in the state store, with no watermark: a reading
recorded years before it arrives still updates its own day, as a view over
the raw table would. Each micro-batch emits only the city-days it touched.
``foreachBatch`` appends them to a run store as a newer version of these
city-days and then commits the run; readers take the newest committed version
of each. Nothing stored is ever overwritten, so a job that dies midway changes
nothing, and a replayed batch writes the same version again or, if it was
committed, is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.daily import SENSOR_ERROR_THRESHOLD, TRENDS_COLUMNS, exact_mean, reading_date
from airlens.schemas import RAW_AIR_QUALITY
from airlens.sources.store import RunStore
from airlens.sources.tables import new_run_dir, stream_parquet, table_path
from airlens.streaming.ingest import batch_run_id

DAILY = "daily_city_pm25"
VERSIONS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("reading_date", T.DateType()),
    T.StructField("avg_pm25", T.DoubleType()),
    T.StructField("max_pm25", T.DoubleType()),
    T.StructField("num_readings", T.LongType()),
    T.StructField("likely_sensor_error", T.BooleanType()),
    T.StructField("version", T.LongType()),
])


def append_daily(updates: DataFrame, store: RunStore, run_id: str, threshold: float) -> None:
    """Store the touched city-days as their newest version, then commit the run."""
    version = store.max_id(DAILY, exclude_run=run_id) + 1
    fresh = updates.select(
        "city",
        "reading_date",
        exact_mean(F.col("_sum"), F.col("_n")).alias("avg_pm25"),
        F.col("_max").cast("double").alias("max_pm25"),
        "num_readings",
        F.coalesce(F.col("_max") > F.lit(threshold), F.lit(False)).alias("likely_sensor_error"),
        F.lit(version).cast("bigint").alias("version"),
    )
    path = store.write(fresh, DAILY, run_id)
    rows = store.spark.read.schema(VERSIONS).parquet(path).count()
    store.commit(run_id, {DAILY: rows}, {DAILY: version})


def stream_refresh_daily(
    spark: SparkSession,
    raw_location: str,
    target: str,
    checkpoint: str,
    threshold: float = SENSOR_ERROR_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> str:
    """Fold every raw air file landed since the last run into the daily table stored under ``target``."""
    store = RunStore(spark, target)
    raw = stream_parquet(spark, raw_location, RAW_AIR_QUALITY, max_files_per_trigger)
    totals = raw.groupBy("city", reading_date().alias("reading_date")).agg(
        F.sum("value").alias("_sum"),
        F.count("value").alias("_n"),
        F.max("value").alias("_max"),
        F.count(F.lit(1)).alias("num_readings"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch, "daily", batch_id)
        if not store.is_committed(run_id):
            append_daily(batch, store, run_id, threshold)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily table: the newest committed version of every city-day, none before the first run."""
    figures = [c for c in TRENDS_COLUMNS if c not in ("city", "reading_date")]
    newest = RunStore(spark, target).read_all(DAILY, VERSIONS).groupBy("city", "reading_date").agg(
        F.max_by(F.struct(*figures), "version").alias("_newest")
    )
    return newest.select("city", "reading_date", "_newest.*").select(*TRENDS_COLUMNS)


def stream_refresh_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored raw air table into a fresh daily table and return it."""
    root = new_run_dir(spark, "stream_refresh_daily")
    target = stream_refresh_daily(
        spark, table_path(tables_dir, "raw_air_quality"), f"{root}/daily", f"{root}/checkpoint"
    )
    return read_daily(spark, target)
