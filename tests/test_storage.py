"""Round trips and invariants of the storage jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airlens.operators import daily as D
from airlens.plans import dashboard, marts, storage
from airlens.schemas import RAW_AIR_QUALITY, RAW_WEATHER, SNAPSHOT_LINES
from airlens.sources.store import RunStore
from airlens.sources.tables import read_table
from tests.helpers import as_bag


def test_snapshot_sections_types_and_rejects(spark, tmp_path):
    # A made-up export: one section per table, a comment, blanks and bad lines.
    text = [
        "-- exported rows",
        "",
        "COPY public.raw_air_quality (id, city, location_id, value, recorded_at, inserted_at) FROM stdin;",
        "1\tAlpha\t7\t12.5\t2026-01-01 02:06:16.427110\t2026-01-01 03:00:00",
        "2\t\\N\t7\t\\N\t2026-01-01 02:06:16\t2026-01-01 03:00:00",
        "3\tAlpha\t7\tabc\t2026-01-01 02:06:16\t2026-01-01 03:00:00",
        "4\tAlpha\t7\t1.0",
        "5\tAlpha\t7\t1.0\t2026\t2026-01-01 03:00:00",
        "\\.",
        "not inside any section",
        "COPY public.raw_weather (id, city, temperature, humidity, wind_speed, weather_description, recorded_at, inserted_at) FROM stdin;",
        "9\tBeta\t20.5\t60\t3.2\thaze\t2026-01-02 00:00:00\t2026-01-02 00:10:00",
        "\\.",
    ]
    lines = spark.createDataFrame(list(enumerate(text, 1)), SNAPSHOT_LINES)
    store, _ = storage.import_snapshot(spark, lines, str(tmp_path / "snap"))
    outcome = {r.line_no: (r.table_name, r.loaded, r.id, r.city) for r in store.read_latest("snapshot_outcome").collect()}
    assert outcome == {
        4: ("raw_air_quality", True, 1, "Alpha"),
        5: ("raw_air_quality", True, 2, None),
        6: ("raw_air_quality", False, None, None),
        7: ("raw_air_quality", False, None, None),
        8: ("raw_air_quality", False, None, None),
        12: ("raw_weather", True, 9, "Beta"),
    }
    air = store.read_latest("raw_air_quality")
    assert air.schema == RAW_AIR_QUALITY
    assert air.count() == 2
    assert store.read_latest("raw_weather").schema == RAW_WEATHER
    assert {r.line_no for r in store.read_latest("snapshot_rejects").collect()} == {6, 7, 8}


def test_copy_twice_appends_again(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    target = str(tmp_path / "copy")
    first = {r.table_name: r.rows_copied for r in storage.copy_raw_tables(spark, tables, target).collect()}
    storage.copy_raw_tables(spark, tables, target)
    store = RunStore(spark, target)
    raw = read_table(spark, tables, "raw_air_quality")
    assert first == {"raw_air_quality": raw.count(), "raw_weather": read_table(spark, tables, "raw_weather").count()}
    copied = store.read_all("raw_air_quality", RAW_AIR_QUALITY)
    assert copied.count() == 2 * raw.count()
    assert copied.select("id").distinct().count() == copied.count()
    # Values are unchanged: the copied multiset equals the source twice over.
    cols = ["city", "location_id", "value", "recorded_at"]
    assert copied.select(*cols).exceptAll(raw.select(*cols).unionAll(raw.select(*cols))).count() == 0


def test_marts_are_replaced_as_a_set(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    target = str(tmp_path / "marts")
    counts = {r.model: r.rows for r in storage.build_marts(spark, tables, target).collect()}
    storage.build_marts(spark, tables, target)
    store = RunStore(spark, target)
    assert store.commits().select("run_id").distinct().count() == 2
    assert store.read_latest("daily_city_pm25").count() == counts["daily_city_pm25"]
    assert list(counts) == storage.MART_ORDER


def test_invariants_on_the_whole_tables(spark, sf001):
    raw = read_table(spark, sf001, "raw_air_quality")
    trends = D.city_pollution_trends(raw)
    assert trends.agg(F.sum("num_readings")).first()[0] == raw.count()
    again = D.city_pollution_trends(raw.repartition(13, "id"))
    assert as_bag(trends.collect()) == as_bag(again.collect())
    plan = trends._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_distinct_reading_estimate_within_five_percent(spark, data_root):
    from airlens.operators.monitoring import approx_distinct_readings

    for folder in ("sf0.01", "odd"):
        raw = read_table(spark, f"{data_root}/{folder}", "raw_air_quality")
        est = {r.city: (r.rows, r.distinct_readings_est) for r in approx_distinct_readings(raw).collect()}
        exact = {
            r.city: (r.rows, r.n)
            for r in raw.groupBy("city").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct("location_id", "value", "recorded_at")).alias("n"),
            ).collect()
        }
        assert est.keys() == exact.keys()
        for city, (rows, n) in exact.items():
            assert est[city][0] == rows
            assert abs(est[city][1] - n) <= 0.05 * n


def test_stored_job_counts_equal_the_queries(spark, sf001, tmp_path):
    from airlens.operators.quality import NOT_NULL_COLUMNS

    built = {r.model: r.rows for r in storage.build_marts(spark, sf001, str(tmp_path / "m")).collect()}
    assert built == {name: getattr(marts, name)(spark, sf001).count() for name in storage.MART_ORDER}
    panels = {r.panel: r.rows for r in storage.refresh_dashboard_tables(spark, sf001, str(tmp_path / "d")).collect()}
    def panel(name):
        return getattr(dashboard, name, None) or getattr(marts, name)

    assert panels == {name: panel(name)(spark, sf001).count() for name in storage.PANEL_ORDER}
    tests = {r.check_name: (r.failures, r.passed) for r in storage.run_quality_tests(spark, sf001, str(tmp_path / "q")).collect()}
    nulls = marts.check_not_null(spark, sf001)
    for column in NOT_NULL_COLUMNS:
        n = nulls.where(F.col("check_column") == column).count()
        assert tests[f"not_null_{column}"] == (n, n == 0)
    assert tests["no_negative_pm25"][0] == marts.check_non_negative(spark, sf001).count()
    assert tests["flag_consistency"] == (0, True)


def test_ranking_exclusion_agrees_with_day_level_anti_join(spark, data_root):
    from airlens.operators import ranking as R

    for folder in ("sf0.01", "odd"):
        daily = D.daily_pm25(D.stage_readings(read_table(spark, f"{data_root}/{folder}", "raw_air_quality")))
        by_days = {r.city for r in R.exclude_flagged_cities(daily).select("city").distinct().collect()}
        ranked = {r.city for r in R.city_ranking(daily).collect()}
        assert by_days == ranked


def _loads(spark, data_root, target: str, rows: int = 40) -> RunStore:
    """A store with a load for each of several runs of ids."""
    store = RunStore(spark, target)
    for table in storage.RAW_TABLES:
        raw = read_table(spark, f"{data_root}/odd", table).orderBy("id").limit(4 * rows).withColumn("_n", F.ntile(4).over(Window.orderBy("id")))
        for n in range(1, 5):
            part = raw.where(F.col("_n") == n).drop("_n")
            store.write(part, table, f"{table}-{n}")
            store.commit(f"{table}-{n}", {table: part.count()}, {table: part.agg(F.max("id")).first()[0]})
    return store


def _held(store: RunStore) -> dict:
    return {t: as_bag(store.read_all(t, schema).collect()) for t, schema in storage.RAW_TABLES.items()}


def test_compaction_keeps_every_row_in_fewer_files(spark, data_root, tmp_path):
    store = _loads(spark, data_root, str(tmp_path / "s"))
    before, earlier = _held(store), store.read_all("raw_air_quality", RAW_AIR_QUALITY)
    top = store.max_id("raw_air_quality")
    report = storage.compact_raw_tables(spark, store.root)
    assert sum(r.rows for r in report.collect()) == sum(map(len, before.values()))
    assert _held(store) == before
    assert len(store.read_all("raw_air_quality", RAW_AIR_QUALITY).inputFiles()) == 1
    assert store.max_id("raw_air_quality") == top
    # A reader that began before goes on with the old files.
    assert as_bag(earlier.collect()) == before["raw_air_quality"]
    # One run is left, so there is nothing to merge.
    assert store.compact(storage.RAW_TABLES) == {}
    # Loads that come later count beside the merged ones, and only once.
    storage.append_air_readings(spark.createDataFrame([("A", 1, None, None)], "city string, location_id long, value decimal(18,6), recorded_at timestamp_ntz"), store.root)
    assert store.read_all("raw_air_quality", RAW_AIR_QUALITY).count() == len(before["raw_air_quality"]) + 1
    assert store.max_id("raw_air_quality") > top
    assert store.compact(storage.RAW_TABLES) == {"raw_air_quality": 2}
    assert store.read_all("raw_air_quality", RAW_AIR_QUALITY).count() == len(before["raw_air_quality"]) + 1


def test_compaction_that_stops_midway_or_is_overtaken_changes_nothing(spark, data_root, tmp_path, monkeypatch):
    store = _loads(spark, data_root, str(tmp_path / "s"), rows=10)
    before = _held(store)
    publish = RunStore._publish

    def fail(*args):
        raise OSError("stopped before the manifest")

    with monkeypatch.context() as broken:
        broken.setattr(RunStore, "_publish", fail)
        with pytest.raises(OSError):
            store.compact(storage.RAW_TABLES)
    assert _held(store) == before

    def overtaken(self, *args):
        monkeypatch.setattr(RunStore, "_publish", publish)
        assert RunStore(spark, store.root).compact(storage.RAW_TABLES)
        publish(self, *args)

    monkeypatch.setattr(RunStore, "_publish", overtaken)
    store.compact(storage.RAW_TABLES)
    assert _held(store) == before


def test_large_runs_are_left_alone(spark, data_root, tmp_path):
    store = _loads(spark, data_root, str(tmp_path / "s"), rows=10)
    assert store.compact(storage.RAW_TABLES, target_bytes=1) == {}


def test_appended_weather_gets_ids_and_one_insertion_time(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/odd", "raw_weather")
    assert storage.append_weather_readings(raw, str(tmp_path / "w"), "2026-03-01 10:00:00") == raw.count()
    stored = RunStore(spark, str(tmp_path / "w")).read_all("raw_weather", RAW_WEATHER)
    assert as_bag(stored.select(*storage.WEATHER_COPY_COLUMNS).collect()) == as_bag(raw.select(*storage.WEATHER_COPY_COLUMNS).collect())
    assert stored.select("inserted_at").distinct().count() == 1
    assert stored.select("id").distinct().count() == raw.count()
