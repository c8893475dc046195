"""Each query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from airlens.plans import dashboard, marts, monitoring
from airlens.plans.sql import available, reference_sql
from airlens.streaming import alerts
from tests.helpers import as_bag, duck

JOBS = {
    **{n: getattr(marts, n) for n in [
        "staged_air_quality", "daily_city_pm25", "city_pollution_trends", "aqi_categories", "city_ranking",
        "daily_weather", "pollution_weather_correlation", "flagged_cities", "band_day_counts",
        "daily_band_city_counts", "daily_pm25_distinct", "pattern_counts", "city_pattern_counts",
        "weather_overview", "weather_correlations", "city_weather_correlations", "unmatched_city_days", "check_not_null", "check_non_negative",
        "check_flag_consistency", "readings_with_weather",
    ]},
    **{n: getattr(dashboard, n) for n in [
        "recent_trends", "current_status", "last_updated", "city_leaderboard", "list_cities", "trend_series",
        "forecast_next_day", "forecast_accuracy", "daily_listing", "quality_summary",
    ]},
    **{n: getattr(monitoring, n) for n in ["stale_sensor_report", "late_readings", "station_history", "poll_gaps"]},
    "stream_pollution_alerts": alerts.stream_pollution_alerts_table,
}


def test_every_reference_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = JOBS[name](spark, tables)
    expected = duck(tables).execute(reference_sql(name))
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())
