"""Pollutant figures and station comparison, against plain Python and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from airlens.operators.calibration import compare_nearby_stations, station_levels
from airlens.operators.pollutants import daily_pollutants
from airlens.plans import monitoring
from airlens.schemas import AIR_POLLS, CITIES, RAW_AIR_QUALITY
from tests.helpers import as_bag, duck
from tests.test_brute_force import _haversine, _instant, _loads, _q6, expected_catalog

FOLDERS = ["sf0.01", "odd"]


def expected_pollutants(con, names=("pm25", "pm10", "no2", "o3")):
    cities = defaultdict(list)
    for city, location_id in con.execute("SELECT city, location_id FROM cities").fetchall():
        cities[location_id].append(city)
    groups = defaultdict(list)
    for _, location_id, _, station, latest in con.execute("SELECT DISTINCT * FROM air_polls").fetchall():
        station, latest = _loads(station), _loads(latest)
        if not isinstance(station, dict) or not isinstance(latest, dict) or location_id is None:
            continue
        if not station.get("results") or not isinstance(latest.get("results"), list):
            continue
        sensors = station["results"][0].get("sensors") or []
        for name in names:
            units = {}
            for s in sensors:
                if (s.get("parameter") or {}).get("name") == name:
                    units.setdefault(s["id"], s["parameter"].get("units"))
            found = [(_instant(r["datetime"]["utc"]), -i, r) for i, r in enumerate(latest["results"])
                     if r.get("sensorsId") in units]
            if found:
                best = max(found, key=lambda t: t[:2])[2]
                day = dt.datetime.fromisoformat(best["datetime"]["local"]).date()
                for city in cities[location_id]:
                    groups[city, name, units[best["sensorsId"]], day].append(_q6(best["value"]))
    rows = []
    for key, values in groups.items():
        known = [v for v in values if v is not None]
        mean = float(sum(known)) / len(known) if known else None
        rows.append((*key, mean, float(max(known)) if known else None, len(values)))
    return rows


def _poll(poll_id, sensors, readings, location_id=1):
    station = {"results": [{"id": location_id, "sensors": [
        {"id": i, "parameter": {"name": name, "units": units}} for i, name, units in sensors]}]}
    latest = {"results": [{"datetime": {"utc": f"{day}T06:00:00Z", "local": f"{day}T11:30:00+05:30"}, "value": value,
                           "sensorsId": i} for i, day, value in readings]}
    return poll_id, location_id, dt.datetime(2026, 1, 3), json.dumps(station), json.dumps(latest)


def test_units_stay_apart_and_missing_pollutants_cost_nothing(spark):
    polls = [
        _poll(1, [(7, "no2", "ppm"), (8, "o3", None)], [(7, "2026-01-01", 0.5), (8, "2026-01-01", None)]),
        _poll(2, [(7, "no2", "ppb")], [(7, "2026-01-01", 500)]),
        _poll(3, [(7, "no2", "ppm"), (9, "no2", "ppb")], [(7, "2025-01-01", 9), (9, "2026-01-01", 300)]),
        (4, 1, dt.datetime(2026, 1, 3), "{", None),
    ]
    polls.append(polls[0])  # delivered twice
    cities = spark.createDataFrame([("A", 1, None, None, None), ("B", 1, None, None, None)], CITIES)
    got = daily_pollutants(spark.createDataFrame(polls, AIR_POLLS), cities, ["no2", "o3", "no2"])
    day = dt.date(2026, 1, 1)
    assert as_bag(got.collect()) == as_bag(
        row for city in "AB" for row in [
            (city, "no2", "ppm", day, 0.5, 0.5, 1), (city, "no2", "ppb", day, 400.0, 500.0, 2),
            (city, "o3", None, day, None, None, 1),
        ]
    )
    assert daily_pollutants(spark.createDataFrame([], AIR_POLLS), cities).count() == 0


def expected_comparison(con, radius_m=25_000):
    places = {}
    for station, entry in expected_catalog(con)[0].items():
        at = entry.get("coordinates") or {}
        if at.get("latitude") is not None and at.get("longitude") is not None:
            places[station] = at["latitude"], at["longitude"]
    values = defaultdict(list)
    for station, day, value in con.execute(
        "SELECT location_id, recorded_at::DATE, value FROM raw_air_quality "
        "WHERE location_id IS NOT NULL AND recorded_at IS NOT NULL AND value IS NOT NULL"
    ).fetchall():
        values[station, day].append(value)
    levels = defaultdict(dict)
    for (station, day), found in values.items():
        levels[station][day] = float(sum(found)) / len(found)
    rows = []
    for a in places.keys() & levels.keys():
        near = [b for b in places.keys() & levels.keys() if b != a and _haversine(*places[a], *places[b]) <= radius_m]
        days = {}
        for day in levels[a]:
            around = [levels[b][day] for b in near if day in levels[b]]
            if around:
                days[day] = statistics.median(around)
        if days:
            rows.append((a, len(days), statistics.median(levels[a][d] for d in days), statistics.median(days.values())))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_comparison_equals_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = expected_comparison(duck(tables))
    assert expected
    assert as_bag(monitoring.compare_nearby_stations(spark, tables).collect()) == as_bag(expected)


def test_a_station_that_reads_high_stands_out(spark):
    catalog = spark.createDataFrame(
        [(1, 20.0, 80.0), (2, 20.1, 80.0), (3, 20.0, 80.1), (4, 25.0, 80.0), (5, None, None), (6, 20.0, 80.0)],
        "location_id long, lat double, lon double",
    )
    rows = [
        (station, Decimal(value), dt.datetime(2026, 1, day, 9))
        for day in (1, 2) for station, value in [(1, 90 + day), (2, 30), (3, 40), (4, 50), (5, 60)]
    ] + [(1, Decimal(500), dt.datetime(2026, 1, 3)), (None, Decimal(1), dt.datetime(2026, 1, 1)), (2, Decimal(1), None),
         (6, None, dt.datetime(2026, 1, 1))]
    raw = spark.createDataFrame(
        [(i, "any", station, value, at, dt.datetime(2026, 2, 1)) for i, (station, value, at) in enumerate(rows)],
        RAW_AIR_QUALITY,
    )
    # Day 3 has no neighbour; stations 4 and 5 have none at all; station 6 has no value.
    assert as_bag(compare_nearby_stations(station_levels(raw), catalog).collect()) == as_bag(
        [(1, 2, 91.5, 35.0), (2, 2, 30.0, 65.75), (3, 2, 40.0, 60.75)]
    )
    assert compare_nearby_stations(station_levels(raw.limit(0)), catalog).count() == 0
