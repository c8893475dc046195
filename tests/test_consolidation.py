"""Consolidated readings, station failover and weather-adjusted PM2.5 against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from airlens.operators.consolidate import READING, consolidate
from airlens.operators.expected import INPUTS, weather_adjusted
from airlens.plans import consolidation, forecasting, marts, stations
from airlens.sources.store import RunStore
from airlens.sources.tables import read_table


def test_merging_a_source_again_adds_nothing(spark, tmp_path):
    kinds = "city string, location_id bigint, value decimal(18,6), recorded_at timestamp_ntz"
    one = spark.createDataFrame([("A", 1, None, None), ("A", 1, None, None), (None, None, None, None)], kinds)
    other = spark.createDataFrame([("A", 1, None, None), ("a", 1, None, None)], kinds)
    store = RunStore(spark, str(tmp_path / "readings"))
    whole = sorted(consolidate({"x": one, "y": other}).collect(), key=str)
    assert sorted((r.x, r.y) for r in whole) == [(0, 1), (1, 0), (2, 1)]
    for sources in ({"x": one}, {"y": other}, {"x": one}):
        merged = consolidation.merge_sources(store, sources)
    assert sorted(merged.select(*READING, "x", "y").collect(), key=str) == whole


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cities_move_to_the_nearest_live_station(spark, data_root, folder):
    tables, since = f"{data_root}/{folder}", "2026-06-01 00:00:00"
    found = stations.station_failover(spark, tables, as_of="2026-06-08 00:00:00").collect()
    live = {r.location_id for r in stations.station_catalog(spark, tables).where(f"measures_pm25 and last_seen >= timestamp_ntz'{since}'").collect()}
    near = {r.city: r for r in stations.discover_stations(spark, tables, active_since=since).where("rank = 1").collect()}
    expected = []
    for r in read_table(spark, tables, "cities").collect():
        other = near.get(r.city)
        if r.location_id in live:
            expected.append((r.city, r.location_id, "keep", r.location_id, None))
        elif other:
            expected.append((r.city, r.location_id, "switch", other.location_id, other.distance_m))
        else:
            expected.append((r.city, r.location_id, "none", None, None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_expected_pm25_equals_a_fit_per_city(spark, sf001):
    rows = {}
    for r in marts.pollution_weather_correlation(spark, sf001).collect():
        rows.setdefault(r.city, []).append(r)
    found = {(r.city, r.reading_date): r.expected_pm25 for r in forecasting.weather_adjusted_pm25(spark, sf001).collect()}
    assert len(found) == sum(map(len, rows.values()))
    for city, days in rows.items():
        complete = [d for d in days if None not in (d.avg_pm25, *(d[c] for c in INPUTS))]
        assert all(found[city, d.reading_date] is None for d in days if d not in complete)
        if complete:
            inputs = np.array([[1.0, *(float(d[c]) for c in INPUTS)] for d in complete])
            levels = np.array([float(d.avg_pm25) for d in complete])
            fitted = inputs @ np.linalg.lstsq(inputs, levels, rcond=None)[0]
            assert np.allclose([found[city, d.reading_date] for d in complete], fitted, rtol=1e-6, atol=1e-6)


def test_cities_with_few_days_or_constant_weather(spark):
    kinds = "city string, reading_date int, avg_pm25 double, avg_temp double, avg_humidity double, avg_wind_speed double"
    days = [("one", 1, 40.0, 20.0, 50.0, 1.0), ("same", 1, 10.0, 20.0, 50.0, 1.0), ("same", 2, 30.0, 20.0, 50.0, 1.0),
            ("none", 1, None, 20.0, 50.0, 1.0), ("same", 3, 90.0, None, 50.0, 1.0)]
    found = {(r.city, r.reading_date): r.expected_pm25 for r in weather_adjusted(spark.createDataFrame(days, kinds)).collect()}
    assert found == {("one", 1): 40.0, ("same", 1): 20.0, ("same", 2): 20.0, ("none", 1): None, ("same", 3): None}
