"""Presentation order of the reports, and the choice of active stations."""

from __future__ import annotations

import datetime as dt

import pytest

from airlens.operators.stations import discover_stations
from airlens.plans import dashboard, marts
from airlens.schemas import CITIES


def _last(value):
    """Sort key of text that puts NULL last."""
    return (value is None, value or "")


def _by_city_and_date(r):
    return _last(r.city), r.reading_date is None, r.reading_date or dt.date.min


def _newest_first(r):
    return r.reading_date is None, -(r.reading_date or dt.date.min).toordinal(), _last(r.city)


ORDERS = [
    (marts.city_pollution_trends, _by_city_and_date),
    (marts.aqi_categories, _by_city_and_date),
    (marts.pollution_weather_correlation, _by_city_and_date),
    (marts.city_ranking, lambda r: (r.pollution_rank, _last(r.city))),
    (marts.pattern_counts, lambda r: (-r.days, r.pattern)),
    (dashboard.recent_trends, _by_city_and_date),
    (dashboard.city_leaderboard, lambda r: (r.avg_pm25, r.city)),
    (dashboard.list_cities, lambda r: r.city),
    (dashboard.daily_listing, _newest_first),
]


@pytest.mark.parametrize("job, key", ORDERS, ids=[job.__name__ for job, _ in ORDERS])
def test_rows_come_in_their_order(spark, sf001, job, key):
    rows = job(spark, sf001).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=key)


def test_only_stations_seen_since_a_time_are_found(spark):
    catalog = spark.createDataFrame(
        [(i, f"s{i}", 20.0, 80.0 + i / 1000, seen, [2]) for i, seen in enumerate(
            [dt.datetime(2026, 1, 9, 23, 59, 59), dt.datetime(2026, 1, 10), dt.datetime(2026, 2, 1), None])],
        "location_id long, name string, lat double, lon double, last_seen timestamp_ntz, parameter_ids array<long>",
    )
    cities = spark.createDataFrame([("A", None, None, 20.0, 80.0)], CITIES)
    found = {(r.location_id, r.rank) for r in discover_stations(catalog, cities, active_since="2026-01-10").collect()}
    assert found == {(1, 1), (2, 2)}
    assert discover_stations(catalog, cities).count() == 4
