"""Raw tables by date: rows stay as they are, and reports skip the days they don't need."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlens.plans import by_date, dashboard
from airlens.sources.store import RunStore
from airlens.sources.tables import read_table
from tests.helpers import as_bag, duck


def test_loads_in_parts_hold_the_same_rows_by_date(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    raw = {name: read_table(spark, tables, name) for name in by_date.RAW_TABLES}
    store = RunStore(spark, str(tmp_path / "dated"))
    for part in (1, 0):
        by_date.append_by_date(store, {name: rows.where(F.pmod("id", F.lit(2)) == part) for name, rows in raw.items()})
    expected = as_bag(duck(tables).execute("""
        SELECT 'raw_air_quality', CAST(recorded_at AS DATE) AS d, count(*), min(inserted_at), max(inserted_at) FROM raw_air_quality GROUP BY d
        UNION ALL
        SELECT 'raw_weather', CAST(recorded_at AS DATE) AS d, count(*), min(inserted_at), max(inserted_at) FROM raw_weather GROUP BY d
    """).fetchall())
    for merged in ({}, {"raw_air_quality": 2, "raw_weather": 2}):
        if merged:
            assert by_date.compact_by_date(store) == merged
        assert as_bag(by_date.dates_held(store).collect()) == expected
        for name, rows in raw.items():
            assert as_bag(by_date.read_since(store, name).collect()) == as_bag(rows.collect())


def test_recent_trends_read_only_their_days(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    store = RunStore(spark, str(tmp_path / "dated"))
    by_date.append_by_date(store, {"raw_air_quality": read_table(spark, tables, "raw_air_quality")})
    trends = by_date.stored_recent_trends(store, "2026-11-01")
    assert as_bag(trends.collect()) == as_bag(dashboard.recent_trends(spark, tables, "2026-11-01").collect())
    plan = trends._jdf.queryExecution().executedPlan().toString()
    (filters,) = {line.partition("PartitionFilters: ")[2].partition("], ")[0] for line in plan.splitlines() if "PartitionFilters: " in line}
    assert "reading_date" in filters and "2026-11-01" in filters
