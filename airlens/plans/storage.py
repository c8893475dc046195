"""Storage jobs: load a text export, copy the raw tables, build and store the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators import daily as D
from airlens.operators import quality as Q
from airlens.operators import ranking as R
from airlens.operators import weather as W
from airlens.plans.dashboard import panel_frames
from airlens.schemas import RAW_AIR_QUALITY, RAW_WEATHER
from airlens.sources import snapshot as SN
from airlens.sources.store import TARGET_BYTES, RunStore, new_run_id
from airlens.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table

AIR_COPY_COLUMNS = ["city", "location_id", "value", "recorded_at"]
WEATHER_COPY_COLUMNS = ["city", "temperature", "humidity", "wind_speed", "weather_description", "recorded_at"]
RAW_TABLES = {"raw_air_quality": RAW_AIR_QUALITY, "raw_weather": RAW_WEATHER}


def _count(store: RunStore, table: str, run_id: str) -> int:
    return store.spark.read.parquet(store.run_path(table, run_id)).count()


def import_snapshot(spark: SparkSession, lines: DataFrame, target: str) -> tuple[RunStore, str]:
    """Write the typed rows of both tables, the rejected lines and each line's outcome."""
    store, run_id = RunStore(spark, target), new_run_id()
    ensure_checkpoint_dir(spark)
    parsed = SN.parse_snapshot(lines).checkpoint()  # read four times below
    counts = {}
    for table in SN.SNAPSHOT_TABLES:
        store.write(SN.snapshot_rows(parsed, table), table, run_id)
        counts[table] = _count(store, table, run_id)
    store.write(SN.snapshot_rejects(parsed), "snapshot_rejects", run_id)
    store.write(parsed.select(*SN.OUTCOME_COLUMNS), "snapshot_outcome", run_id)
    counts["snapshot_rejects"] = _count(store, "snapshot_rejects", run_id)
    counts["snapshot_outcome"] = _count(store, "snapshot_outcome", run_id)
    store.commit(run_id, counts)
    return store, run_id


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored export into typed tables; return each data line's outcome."""
    store, _ = import_snapshot(spark, read_table(spark, tables_dir, "snapshot_lines"), new_run_dir(spark, "load_snapshot"))
    return store.read_latest("snapshot_outcome")


def append_with_new_ids(
    df: DataFrame, store: RunStore, table: str, run_id: str, schema: T.StructType, inserted_at: str | None = None
) -> tuple[int, int | None]:
    """Append rows as one run, stamping ids above every committed id and one insertion time.

    Returns the rows written and the largest id, for the run's commit marker.
    """
    top = store.max_id(table, exclude_run=run_id)
    stamp = F.lit(inserted_at).cast("timestamp_ntz") if inserted_at else F.localtimestamp()
    stamped = df.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"), *df.columns, stamp.alias("inserted_at")
    ).select(*schema.fieldNames())
    store.write(stamped, table, run_id)
    return store.written_stats(table, run_id)


def append_air_readings(df: DataFrame, target: str, inserted_at: str | None = None) -> int:
    """Append (city, location_id, value, recorded_at) rows to the raw air table under ``target``.

    Every row is appended, repeats included; the run is one commit.
    """
    store, run_id = RunStore(df.sparkSession, target), new_run_id()
    n, top = append_with_new_ids(
        df.select(*AIR_COPY_COLUMNS), store, "raw_air_quality", run_id, RAW_AIR_QUALITY, inserted_at
    )
    store.commit(run_id, {"raw_air_quality": n}, {"raw_air_quality": top})
    return n


def append_weather_readings(df: DataFrame, target: str, inserted_at: str | None = None) -> int:
    """Append the six weather columns to the raw weather table under ``target``, as one commit."""
    store, run_id = RunStore(df.sparkSession, target), new_run_id()
    n, top = append_with_new_ids(
        df.select(*WEATHER_COPY_COLUMNS), store, "raw_weather", run_id, RAW_WEATHER, inserted_at
    )
    store.commit(run_id, {"raw_weather": n}, {"raw_weather": top})
    return n


def copy_raw_tables(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Copy both raw tables without ids and insertion stamps; commit both together.

    The target stamps its own ids and insertion time. Each call is a new run,
    so running it twice appends the rows twice. Returns the rows copied per
    table, read from the commit marker of this run.
    """
    store, run_id = RunStore(spark, target), new_run_id()
    air_n, air_top = append_with_new_ids(
        read_table(spark, source_dir, "raw_air_quality").select(*AIR_COPY_COLUMNS),
        store, "raw_air_quality", run_id, RAW_AIR_QUALITY)
    weather_n, weather_top = append_with_new_ids(
        read_table(spark, source_dir, "raw_weather").select(*WEATHER_COPY_COLUMNS),
        store, "raw_weather", run_id, RAW_WEATHER)
    store.commit(
        run_id,
        {"raw_air_quality": air_n, "raw_weather": weather_n},
        {"raw_air_quality": air_top, "raw_weather": weather_top},
    )
    return store.commits().where(F.col("run_id") == run_id).select(
        "table_name", F.col("rows").alias("rows_copied")
    )


def compact_raw_tables(spark: SparkSession, target: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small loads of both raw tables under ``target`` into few files; what the store then holds by load date.

    Columns: table_name, load_date (the date of inserted_at), rows, first_id,
    last_id. No row is lost, doubled or changed; a compaction that stops midway
    changes nothing, and readers see the old files or the new ones.
    """
    store = RunStore(spark, target)
    store.compact(RAW_TABLES, target_bytes)
    held = [store.read_all(name, schema).select(F.lit(name).alias("table_name"), "id", "inserted_at") for name, schema in RAW_TABLES.items()]
    return held[0].unionAll(held[1]).groupBy("table_name", F.to_date("inserted_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )


def copy_raw_tables_to_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy both raw tables into a fresh store in the shared folder."""
    return copy_raw_tables(spark, tables_dir, new_run_dir(spark, "copy_raw_tables"))


MART_ORDER = [
    "staged_air_quality",
    "daily_city_pm25",
    "city_pollution_trends",
    "aqi_categories",
    "city_ranking",
    "pollution_weather_correlation",
]


def build_marts(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Build the six derived relations from a folder of raw tables and commit them together."""
    raw_air, raw_weather = (read_table(spark, raw_dir, t) for t in ("raw_air_quality", "raw_weather"))
    return store_marts(RunStore(spark, target), raw_air, raw_weather)


def store_marts(store: RunStore, raw_air: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Build the six derived relations in dependency order and commit them together; their row counts.

    Each relation is built from the stored tables it reads, so no plan carries
    the lineage of the ones before it; readers see the new set of tables only
    when the run's marker is written.
    """
    run_id = new_run_id()

    def stored(name: str) -> DataFrame:
        return store.read_runs(name, [run_id])

    steps = {
        "staged_air_quality": lambda: D.stage_readings(raw_air),
        "daily_city_pm25": lambda: D.daily_pm25(stored("staged_air_quality")),
        "city_pollution_trends": lambda: D.flag_sensor_errors(stored("daily_city_pm25")),
        "aqi_categories": lambda: D.aqi_categories(stored("city_pollution_trends")),
        "city_ranking": lambda: R.city_ranking(stored("daily_city_pm25")),
        "pollution_weather_correlation": lambda: W.pollution_weather_correlation(
            stored("city_pollution_trends"), raw_weather
        ),
    }
    counts = {}
    for name in MART_ORDER:
        store.write(steps[name](), name, run_id)
        counts[name] = stored(name).count()
    store.commit(run_id, counts)
    return store.commits().where(F.col("run_id") == run_id).select(
        F.col("table_name").alias("model"), "rows"
    )


def build_marts_in_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts from the raw tables into a fresh store in the shared folder."""
    return build_marts(spark, tables_dir, new_run_dir(spark, "build_marts"))


PANEL_ORDER = [
    "recent_trends",
    "current_status",
    "last_updated",
    "city_leaderboard",
    "list_cities",
    "forecast_next_day",
    "weather_overview",
    "pattern_counts",
    "weather_correlations",
    "daily_listing",
    "quality_summary",
]


def refresh_dashboard_tables(spark: SparkSession, raw_dir: str, target: str, since: str = "2026-06-01") -> DataFrame:
    """Recompute and store every panel from one version of the raw tables.

    The raw tables are listed once; the daily table and the joined weather
    table are stored first, and every panel is computed from those two stored
    tables, so all panels describe the same raw rows.
    """
    store, run_id = RunStore(spark, target), new_run_id()
    raw_air = read_table(spark, raw_dir, "raw_air_quality")
    raw_weather = read_table(spark, raw_dir, "raw_weather")
    store.write(D.city_pollution_trends(raw_air), "_daily", run_id)
    trends = spark.read.parquet(store.run_path("_daily", run_id))
    store.write(W.pollution_weather_correlation(trends, raw_weather), "_joined", run_id)
    joined = spark.read.parquet(store.run_path("_joined", run_id))
    frames = panel_frames(trends, joined, since)
    counts = {}
    for name in PANEL_ORDER:
        store.write(frames[name], name, run_id)
        counts[name] = _count(store, name, run_id)
    store.commit(run_id, counts)
    return store.commits().where(
        (F.col("run_id") == run_id) & F.col("table_name").isin(PANEL_ORDER)
    ).select(F.col("table_name").alias("panel"), "rows")


def refresh_dashboard_in_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every panel from the raw tables into a fresh store in the shared folder."""
    return refresh_dashboard_tables(spark, tables_dir, new_run_dir(spark, "refresh_dashboard_tables"))


def run_quality_tests(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Run all five data tests on a folder of raw tables, store the outcome table, and return it."""
    return store_quality_tests(RunStore(spark, target), read_table(spark, raw_dir, "raw_air_quality"))


def store_quality_tests(store: RunStore, raw_air: DataFrame) -> DataFrame:
    """Run all five data tests, store the outcome table, and return it."""
    run_id = new_run_id()
    staged = D.stage_readings(raw_air)
    report = Q.quality_report(staged, D.flag_sensor_errors(D.daily_pm25(staged)))
    store.write(report, "quality_tests", run_id)
    store.commit(run_id, {"quality_tests": _count(store, "quality_tests", run_id)})
    return store.read_latest("quality_tests")


def run_quality_tests_in_new_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the data tests over the raw tables, storing the outcome in a fresh store."""
    return run_quality_tests(spark, tables_dir, new_run_dir(spark, "run_quality_tests"))
