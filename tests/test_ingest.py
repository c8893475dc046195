"""Payload parsing, the freshest-reading choice, reject reasons and station search.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from airlens.operators import stations as S
from airlens.schemas import CITIES, STATION_LISTINGS

T0 = dt.datetime(2026, 6, 25, 2, 0)


def station_doc(sensors):
    return json.dumps({"results": [{"id": 7, "sensors": [
        {"id": sid, "parameter": {"id": pid, "name": name}} for sid, pid, name in sensors
    ]}]})


def latest_doc(readings):
    return json.dumps({"results": [
        {"sensorsId": sid, "value": v, "datetime": {"utc": utc, "local": local}} for sid, v, utc, local in readings
    ]})


def cities_df(spark):
    return spark.createDataFrame(
        [("Alpha", 7, "Alpha,IN", 10.0, 20.0), ("Beta", 8, "Beta,IN", None, None)], CITIES
    )


def weather_body(temp=20.5, humidity=60, wind=3.2, desc="haze", dt_s=1784392147):
    doc = {"main": {"temp": temp, "humidity": humidity}, "dt": dt_s, "name": "x", "cod": 200}
    if wind is not None:
        doc["wind"] = {"speed": wind}
    doc["weather"] = [{"description": desc}] if desc is not None else []
    return json.dumps(doc)


def page(stations):
    return json.dumps({"meta": {"page": 1}, "results": stations})


def station_entry(sid, lat, lon, last="2026-06-01T00:00:00Z", params=(2,)):
    return {
        "id": sid, "name": f"S{sid}", "locality": "L",
        "sensors": [{"id": sid * 10 + p, "parameter": {"id": p, "name": "x"}} for p in params],
        "coordinates": None if lat is None else {"latitude": lat, "longitude": lon},
        "datetimeLast": None if last is None else {"utc": last},
    }


def test_radius_is_inclusive_great_circle(spark):
    pages = spark.createDataFrame(
        [(1, T0, page([station_entry(1, 10.22, 20.0), station_entry(2, 10.23, 20.0),
                       station_entry(3, 10.0, 20.1, params=(1,)), station_entry(4, None, None)]))],
        STATION_LISTINGS,
    )
    found = S.discover_stations(S.station_catalog(pages), cities_df(spark)).collect()
    assert [(r.city, r.location_id, r.rank) for r in found] == [("Alpha", 1, 1)]
    assert abs(found[0].distance_m - 24463) < 1


def test_latest_page_wins_in_catalogue(spark):
    pages = spark.createDataFrame(
        [
            (1, T0, page([station_entry(1, 10.0, 20.0, last="2026-01-01T00:00:00Z")])),
            (2, T0 + dt.timedelta(days=1), page([station_entry(1, 10.0, 20.0, last="2026-02-01T00:00:00Z")])),
            (3, T0, "not json"),
        ],
        STATION_LISTINGS,
    )
    row = S.station_catalog(pages).first()
    assert row.last_seen == dt.datetime(2026, 2, 1) and row.pages == 2 and row.measures_pm25


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * S.EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def test_grid_join_equals_brute_force(spark):
    # Centres include the date line and high latitudes, where the box wraps and widens.
    centres = [("c1", 10.0, 20.0), ("c2", 0.0, 179.9), ("c3", 70.0, -179.95), ("c4", 89.95, 0.0), ("c5", -45.0, 100.0)]
    stations = []
    sid = 0
    for _, lat, lon in centres:
        for k in range(60):
            sid += 1
            dlat = ((k * 37) % 61 - 30) / 100.0
            dlon = ((k * 53) % 71 - 35) / 100.0 * (3 if abs(lat) > 60 else 1)
            slon = ((lon + dlon + 180) % 360) - 180
            stations.append((sid, max(-90.0, min(90.0, lat + dlat)), slon))
    st = spark.createDataFrame(stations, "location_id long, lat double, lon double")
    cs = spark.createDataFrame(centres, "city string, lat double, lon double")
    got = {(r.city, r.location_id) for r in S.stations_near(st, cs, 25_000).collect()}
    expected = {
        (c, s) for c, clat, clon in centres for s, slat, slon in stations
        if haversine(clat, clon, slat, slon) <= 25_000
    }
    assert got == expected and len(expected) > 50


def test_append_readings_stamps_one_time_per_run(spark, tmp_path):
    from airlens.plans.storage import append_air_readings
    from airlens.schemas import RAW_AIR_QUALITY
    from airlens.sources.store import RunStore

    rows = spark.createDataFrame(
        [("Alpha", 7, Decimal("1.5"), T0), ("Alpha", 7, Decimal("1.5"), T0)],
        "city string, location_id long, value decimal(18,6), recorded_at timestamp_ntz",
    )
    target = str(tmp_path / "raw")
    assert append_air_readings(rows, target, "2026-06-25 03:00:00") == 2
    append_air_readings(rows, target)
    stored = RunStore(spark, target).read_all("raw_air_quality", RAW_AIR_QUALITY)
    assert stored.count() == 4 and stored.select("id").distinct().count() == 4
    assert stored.select("inserted_at").distinct().count() == 2
