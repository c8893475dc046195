"""Queries without reference SQL, checked against plain-Python re-implementations.

The expected rows are computed with the json, datetime and decimal modules
straight from the stored tables (read with DuckDB), row for row.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import zoneinfo
from decimal import Decimal, InvalidOperation

import pytest

from airlens.plans import stations, storage
from tests.helpers import duck

FOLDERS = ["sf0.01", "odd"]
Q6 = Decimal("0.000001")


def _loads(text, parse_float=Decimal):
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=parse_float)
    except ValueError:
        return None


def _instant(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def _q6(x):
    return None if x is None else Decimal(x).quantize(Q6)


def expected_ingestion(con):
    cities = con.execute("SELECT city, location_id, weather_query FROM cities").fetchall()
    air, weather, rejects = set(), set(), set()
    for poll_id, loc, _, sb, lb in con.execute("SELECT DISTINCT * FROM air_polls").fetchall():
        st, la = _loads(sb), _loads(lb)
        names = sorted(c for c, l, _ in cities if l == loc)
        first = names[0] if names else None
        if not isinstance(st, dict) or not isinstance(la, dict) or not isinstance(la.get("results"), list) \
                or not st.get("results"):
            rejects.add(("air", poll_id, first, "malformed payload"))
            continue
        if not names:
            rejects.add(("air", poll_id, None, "unknown station"))
            continue
        sensors = [s["id"] for s in st["results"][0].get("sensors") or []
                   if (s.get("parameter") or {}).get("name") == "pm25"]
        if not sensors:
            rejects.add(("air", poll_id, first, "no PM2.5 sensor found"))
            continue
        cands = [(_instant(r["datetime"]["utc"]), -i, r) for i, r in enumerate(la["results"])
                 if r.get("sensorsId") in sensors]
        if not cands:
            rejects.add(("air", poll_id, first, "no recent PM2.5 reading found"))
            continue
        best = max(cands, key=lambda t: (t[0], t[1]))[2]
        local = dt.datetime.fromisoformat(best["datetime"]["local"]).replace(tzinfo=None)
        for c in names:
            air.add((poll_id, c, loc, _q6(best["value"]), local))
    tz = zoneinfo.ZoneInfo("Asia/Kolkata")
    for poll_id, query, _, status, body in con.execute("SELECT DISTINCT * FROM weather_polls").fetchall():
        doc = _loads(body)
        names = sorted(c for c, _, q in cities if q == query)
        first = names[0] if names else None
        if status != 200:
            msg = doc.get("message") if isinstance(doc, dict) else None
            rejects.add(("weather", poll_id, first, msg if msg is not None else "unknown error"))
            continue
        if not isinstance(doc, dict):
            rejects.add(("weather", poll_id, first, "malformed payload"))
            continue
        if not names:
            rejects.add(("weather", poll_id, None, "unknown city"))
            continue
        main, wind, w = doc.get("main") or {}, doc.get("wind") or {}, doc.get("weather") or []
        when = dt.datetime.fromtimestamp(doc["dt"], tz).replace(tzinfo=None) if doc.get("dt") is not None else None
        for c in names:
            weather.add((poll_id, c, _q6(main.get("temp")), _q6(main.get("humidity")), _q6(wind.get("speed")),
                         w[0].get("description") if w else None, when))
    return air, weather, rejects


def _last_seen(entry):
    u = (entry.get("datetimeLast") or {}).get("utc")
    return _instant(u).replace(tzinfo=None) if u else None


def expected_catalog(con):
    best, pages = {}, {}
    for page_id, fetched_at, body in con.execute("SELECT page_id, fetched_at, body FROM station_listings").fetchall():
        doc = _loads(body, parse_float=float)
        if not isinstance(doc, dict):
            continue
        for pos, s in enumerate(doc.get("results") or []):
            if s.get("id") is None:
                continue
            pages.setdefault(s["id"], set()).add(page_id)
            key = (fetched_at, page_id, _last_seen(s) or dt.datetime.min, pos)
            if s["id"] not in best or key > best[s["id"]][0]:
                best[s["id"]] = (key, s)
    return {sid: s for sid, (_, s) in best.items()}, pages


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_and_search_equal_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    best, pages = expected_catalog(con)

    def pm25(s):
        return any((x.get("parameter") or {}).get("id") == 2 for x in s.get("sensors") or [])

    expected = {
        (sid, s.get("name"), s.get("locality"), (s.get("coordinates") or {}).get("latitude"),
         (s.get("coordinates") or {}).get("longitude"), _last_seen(s), pm25(s), len(pages[sid]))
        for sid, s in best.items()
    }
    assert set(map(tuple, stations.station_catalog(spark, tables).collect())) == expected
    near = []
    for city, lat, lon in con.execute("SELECT city, lat, lon FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL").fetchall():
        found = []
        for sid, s in best.items():
            co = s.get("coordinates") or {}
            if co.get("latitude") is None or co.get("longitude") is None or not pm25(s):
                continue
            d = _haversine(lat, lon, co["latitude"], co["longitude"])
            if d <= 25_000:
                found.append((d, sid, s))
        found.sort(key=lambda t: (t[0], t[1]))
        near += [(city, sid, s.get("name"), _last_seen(s), d, rank) for rank, (d, sid, s) in enumerate(found[:20], 1)]
    got = {(r[0], r[1]): r for r in stations.discover_stations(spark, tables).collect()}
    want = {(r[0], r[1]): r for r in near}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert (got[key][2], got[key][3], got[key][5]) == (row[2], row[3], row[5])
        assert abs(got[key][4] - row[4]) < 1e-6


HEADER = re.compile(r"^COPY\s+(?:\w+\.)?(\w+)\s*\((.*)\)\s+FROM\s+stdin;\s*$")
TYPES = {"raw_air_quality": "bsbdtt", "raw_weather": "bsdddstt"}


def _fits(value, kind):
    if value == "\\N" or kind == "s":
        return True
    try:
        if kind == "b":
            return -(2 ** 63) <= int(value.strip()) < 2 ** 63
        if kind == "d":
            x = Decimal(value.strip())
            return x.is_finite() and abs(x) < Decimal(10) ** 12
        dt.datetime.fromisoformat(value.strip())
        return True
    except (ValueError, InvalidOperation):
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_equals_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected, section = set(), None
    for no, line in duck(tables).execute("SELECT line_no, line FROM snapshot_lines ORDER BY line_no").fetchall():
        m = HEADER.match(line)
        if m:
            section = m.group(1)
            continue
        if line == "\\.":
            section = None
            continue
        if section is None or line.strip() == "" or line.startswith("--"):
            continue
        f = line.split("\t")
        kinds = TYPES.get(section, "")
        ok = len(f) == len(kinds) and all(_fits(v, k) for v, k in zip(f, kinds))
        expected.add((no, section, ok, int(f[0]) if ok else None, (None if f[1] == "\\N" else f[1]) if ok else None))
    assert set(map(tuple, storage.load_snapshot(spark, tables).collect())) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_silent_stations_equal_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    best, _ = expected_catalog(con)
    (as_of,) = con.execute("SELECT max(fetched_at) FROM station_listings").fetchone()
    cutoff = as_of - dt.timedelta(days=7)
    expected = set()
    for sid, s in best.items():
        if not any((x.get("parameter") or {}).get("id") == 2 for x in s.get("sensors") or []):
            continue
        seen = _last_seen(s)
        if seen is None or seen < cutoff:
            days = None if seen is None else math.floor((as_of - seen).total_seconds() / 86400)
            expected.add((sid, s.get("locality"), seen, days))
    assert set(map(tuple, stations.silent_stations(spark, tables).collect())) == expected
