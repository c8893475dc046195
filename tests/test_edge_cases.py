"""Hand-worked cases for the daily figures, bands, rankings, joins and forecasts."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.operators import daily as D
from airlens.operators import dashboard as P
from airlens.operators import forecast as FC
from airlens.operators import quality as Q
from airlens.operators import ranking as R
from airlens.operators import weather as W
from airlens.schemas import RAW_AIR_QUALITY, RAW_WEATHER
from tests.helpers import as_bag

DAY = dt.datetime(2026, 6, 1, 10, 0)


def raw_air(spark, rows):
    """rows: (city, day offset, value) with value a number or None."""
    data = [
        (i, city, 1, None if v is None else Decimal(str(v)), DAY + dt.timedelta(days=d), DAY + dt.timedelta(days=d, hours=1))
        for i, (city, d, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_AIR_QUALITY)


def trends_of(spark, rows):
    return D.city_pollution_trends(raw_air(spark, rows))


def test_repeated_polls_count(spark):
    row = trends_of(spark, [("A", 0, 43), ("A", 0, 44), ("A", 0, 44)]).first()
    assert row.avg_pm25 == pytest.approx(43.6666666667)
    assert row.max_pm25 == 44.0 and row.num_readings == 3


def test_flag_is_strict_and_never_null(spark):
    got = {
        r.city: (r.likely_sensor_error, r.num_readings, r.avg_pm25)
        for r in trends_of(spark, [("A", 0, 500), ("B", 0, 10), ("B", 0, 500.01), ("C", 0, None)]).collect()
    }
    assert got["A"][0] is False
    assert got["B"][0] is True
    assert got["C"] == (False, 1, None)


def test_bands_upper_bounds_inclusive(spark):
    values = [30, 60, 90, 120, 250, 30.01, 60.01, 90.01, 120.01, 250.01, -1, None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "avg_pm25 double")
    from airlens.functions import aqi_category

    got = [r[0] for r in df.select(aqi_category("avg_pm25")).collect()]
    assert got == [
        "Good", "Satisfactory", "Moderate", "Poor", "Very Poor",
        "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe", "Good", "Severe",
    ]


def test_round_before_band_in_leaderboard(spark):
    trends = trends_of(spark, [("A", 0, 30.04)])
    assert D.aqi_categories(trends).first().aqi_category == "Satisfactory"
    board = P.city_leaderboard(P.recent_trends(trends, "2026-01-01")).first()
    assert (board.avg_pm25, board.aqi_category, board.safe_to_exercise) == (30.0, "Good", "Yes")


RANKING_ROWS = [
    ("A", 0, 10), ("A", 0, 10), ("A", 0, 10), ("A", 1, 40),
    ("B", 0, 25), ("C", 0, 5), ("D", 0, 600), ("D", 1, 1),
]


def test_ranking_ties_and_flagged_city(spark):
    daily = D.daily_pm25(D.stage_readings(raw_air(spark, RANKING_ROWS)))
    got = {r.city: (r.overall_avg_pm25, r.pollution_rank) for r in R.city_ranking(daily).collect()}
    assert got == {"A": (25.0, 1), "B": (25.0, 1), "C": (5.0, 3)}


def test_leaderboard_keeps_flagged_cities_clean_days(spark):
    clean = W.clean_days(trends_of(spark, RANKING_ROWS))
    got = P.city_leaderboard(clean).orderBy("avg_pm25", "city").collect()
    assert [(r.city, r.avg_pm25) for r in got] == [("D", 1.0), ("C", 5.0), ("A", 25.0), ("B", 25.0)]


def test_flagged_null_city_empties_ranking(spark):
    daily = D.daily_pm25(D.stage_readings(raw_air(spark, RANKING_ROWS + [(None, 0, 600)])))
    assert R.city_ranking(daily).count() == 0
    assert R.exclude_flagged_cities(daily).count() == 0


def test_unflagged_null_city_dropped_only_when_some_city_flagged(spark):
    with_flag = D.daily_pm25(D.stage_readings(raw_air(spark, RANKING_ROWS + [(None, 0, 7)])))
    assert None not in {r.city for r in R.city_ranking(with_flag).collect()}
    no_flag = D.daily_pm25(D.stage_readings(raw_air(spark, [("A", 0, 7), (None, 0, 8)])))
    assert {r.city for r in R.city_ranking(no_flag).collect()} == {"A", None}
    assert {r.city for r in R.exclude_flagged_cities(no_flag).collect()} == {"A", None}


def test_global_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    df = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 37).cast("double").alias("v"))
    df = df.union(spark.createDataFrame([(5000, None)], "id long, v double"))
    ours = R.global_rank(df, F.col("v").desc_nulls_first(), "r", partitions=7)
    ref = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())))
    assert as_bag(ours.collect()) == as_bag(ref.collect())


def weather_raw(spark, rows):
    """rows: (city, day offset, temperature, humidity, wind)."""
    data = [
        (i, c, None if t is None else Decimal(str(t)), None if h is None else Decimal(str(h)),
         None if w is None else Decimal(str(w)), "haze", DAY + dt.timedelta(days=d), DAY + dt.timedelta(days=d))
        for i, (c, d, t, h, w) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_WEATHER)


def test_patterns_use_rounded_weather(spark):
    air = trends_of(spark, [("A", 0, 51), ("B", 0, 39), ("C", 0, 50), ("D", 0, 51), ("E", 0, 39)])
    weather = weather_raw(spark, [
        ("A", 0, 20, 71, 0), ("B", 0, 20, 0, 5.01), ("C", 0, 20, 71, 0),
        ("D", 0, 20, 70.004, 0), ("E", 0, 20, 0, 5),
    ])
    got = {r.city: r.weather_pollution_pattern for r in W.pollution_weather_correlation(air, weather).collect()}
    assert got == {
        "A": "High humidity + High pollution",
        "B": "High wind + Low pollution",
        "C": "Normal conditions",
        "D": "Normal conditions",
        "E": "Normal conditions",
    }


def test_join_needs_the_same_day(spark):
    air = trends_of(spark, [("A", 0, 10)])
    weather = weather_raw(spark, [("A", 1, 20, 50, 2)])
    assert W.pollution_weather_correlation(air, weather).count() == 0
    sides = {(r.city, r.side) for r in W.unmatched_city_days(air, weather).collect()}
    assert sides == {("A", "air_only"), ("A", "weather_only")}


def test_readings_among_very_many_observations(spark):
    """A city with 60,000 readings and as many observations around one midnight: time must not grow with their product."""
    def at(shift: float) -> Column:
        return F.timestamp_add("MILLISECOND", F.col("id") * 50 + shift, F.lit("2026-06-01 23:30:00").cast("timestamp_ntz")).alias("recorded_at")

    rows = spark.range(60_000)
    weather = rows.select("id", F.lit("A").alias("city"), at(0), *(F.col("id").alias(c) for c in ("temperature", "humidity", "wind_speed")))
    air = rows.select("id", F.lit("A").alias("city"), at(25), F.lit(1).alias("value"))
    begun = time.monotonic()
    found = W.readings_with_weather(air, weather).where("weather_id = id AND temperature = id").count()
    assert found == 60_000
    assert time.monotonic() - begun < 60


def clean_series(spark, city_points):
    rows = []
    for city, points in city_points.items():
        for d, v in points:
            rows.append((city, d, v))
    return W.clean_days(P.recent_trends(trends_of(spark, rows), "2026-01-01"))


def test_forecast_cases(spark):
    clean = clean_series(spark, {
        "gap": [(0, 10), (1, 20), (3, 40), (4, 50)],
        "floor": [(0, 30), (1, 20), (2, 10), (3, 0)],
        "short": [(0, 10), (1, 20), (2, 30)],
    })
    got = {r.city: r for r in FC.forecast_next_day(clean).collect()}
    assert (got["gap"].forecast, got["gap"].margin, got["gap"].aqi_category) == (60.0, 7.9, "Satisfactory")
    assert got["gap"].forecast_date == dt.date(2026, 6, 6)
    assert (got["floor"].forecast, got["floor"].margin, got["floor"].aqi_category) == (0.0, 5.6, "Good")
    assert (got["short"].forecast, got["short"].margin, got["short"].aqi_category) == (None, None, None)
    assert got["short"].forecast_date == dt.date(2026, 6, 4)


def test_correlation_cases(spark):
    joined = spark.createDataFrame(
        [(1.0, 5.0, 3.0), (2.0, 7.0, 3.0), (3.0, 6.0, 3.0), (9.0, None, 3.0)],
        "avg_wind_speed double, avg_pm25 double, avg_humidity double",
    )
    row = W.weather_correlations(joined).first()
    assert row.wind_corr == pytest.approx(0.5)
    assert row.humidity_corr is None
    one = spark.createDataFrame([(1.0, 5.0, 2.0)], "avg_wind_speed double, avg_pm25 double, avg_humidity double")
    assert W.weather_correlations(one).first().wind_corr is None


def test_latest_takes_last_non_null_per_column(spark):
    clean = clean_series(spark, {"A": [(0, 10), (1, None)]})
    row = P.current_status(clean).first()
    assert row.reading_date == dt.date(2026, 6, 2)
    assert row.avg_pm25 == 10.0 and row.aqi_category == "Good"
    assert row.num_readings == 1


def test_last_updated_dash_when_empty(spark):
    clean = clean_series(spark, {"A": [(0, 10)]}).where(F.lit(False))
    assert P.last_updated(clean).first().last_updated == "—"
    assert P.last_updated(clean_series(spark, {"A": [(0, 10)]})).first().last_updated == "01 Jun 2026"


def test_trend_series_city_choice(spark):
    clean = clean_series(spark, {"A": [(0, 10)], "B": [(0, 20)]})
    assert P.trend_series(clean, []).count() == 0
    assert {r.city for r in P.trend_series(clean, ["B"]).collect()} == {"B"}
    assert P.trend_series(clean).count() == 2


def test_checks_find_injected_faults(spark):
    staged = spark.createDataFrame(
        [
            (None, 1, Decimal("1"), DAY, DAY),
            ("A", 1, None, DAY, DAY),
            ("A", 1, Decimal("2"), None, DAY),
            ("A", 1, Decimal("-0.01"), DAY, DAY),
            ("A", 1, Decimal("0"), DAY, DAY),
        ],
        "city string, location_id long, pm25_value decimal(18,6), recorded_at timestamp_ntz, inserted_at timestamp_ntz",
    )
    assert sorted(r.check_column for r in Q.check_not_null(staged).collect()) == ["city", "pm25_value", "recorded_at"]
    assert Q.check_non_negative(staged).count() == 1
    trends = spark.createDataFrame(
        [("A", dt.date(2026, 1, 1), 10.0, 501.0, 1, False)],
        "city string, reading_date date, avg_pm25 double, max_pm25 double, num_readings long, likely_sensor_error boolean",
    )
    assert Q.check_flag_consistency(trends).count() == 1
    report = {r.check_name: (r.failures, r.passed) for r in Q.quality_report(staged, trends).collect()}
    assert report == {
        "not_null_city": (1, False),
        "not_null_pm25_value": (1, False),
        "not_null_recorded_at": (1, False),
        "no_negative_pm25": (1, False),
        "flag_consistency": (1, False),
    }


def test_two_null_columns_give_two_rows(spark):
    staged = spark.createDataFrame(
        [(None, 1, None, DAY, DAY)],
        "city string, location_id long, pm25_value decimal(18,6), recorded_at timestamp_ntz, inserted_at timestamp_ntz",
    )
    assert Q.check_not_null(staged).count() == 2


def test_fill_down_matches_window(spark):
    from pyspark.sql import Window

    from airlens.operators.ordering import fill_down

    df = spark.range(0, 3000).select(
        F.col("id"), F.when(F.col("id") % 97 == 5, F.col("id").cast("string")).alias("m")
    )
    ours = fill_down(df, "id", "m", "f", partitions=9)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("f", F.last("m", ignorenulls=True).over(w))
    assert as_bag(ours.collect()) == as_bag(ref.collect())



def test_huge_readings_still_averaged(spark):
    row = trends_of(spark, [("A", 0, 10), ("A", 0, 2000000.5), ("A", 0, None)]).first()
    assert row.avg_pm25 == pytest.approx(1000005.25)
    assert row.num_readings == 3 and row.likely_sensor_error


def test_weather_rounding_is_exact_and_symmetric(spark):
    weather = weather_raw(spark, [
        ("A", 0, -0.125, 0.005, 0.004), ("B", 0, 0.125, 0.015, None), ("C", 0, 3000000.125, 1, 1),
    ])
    got = {r.city: (r.avg_temp, r.avg_humidity, r.avg_wind_speed) for r in D.daily_weather(weather).collect()}
    assert got["A"] == (-0.13, 0.01, 0.0)
    assert got["B"] == (0.13, 0.02, None)
    assert got["C"] == (3000000.13, 1.0, 1.0)


def test_weather_rounding_on_many_rows(spark):
    # 3,000,001 made-up observations averaging just under a half-cent boundary.
    n = 3_000_001
    rows = spark.range(n).select(
        "id",
        F.lit("A").alias("city"),
        F.when(F.col("id") == 0, F.lit("0.004999")).otherwise(F.lit("0.005")).cast("decimal(18,6)").alias("t"),
    )
    raw = rows.select(
        F.col("id"), "city", F.col("t").alias("temperature"), F.col("t").alias("humidity"),
        F.col("t").alias("wind_speed"), F.lit("x").alias("weather_description"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("recorded_at"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("inserted_at"),
    )
    row = D.daily_weather(raw).first()
    assert row.avg_temp == 0.0  # exact mean is 0.005 - 1e-6/n, just below the half


def test_next_time_in_group_matches_lead(spark):
    from pyspark.sql import Window

    from airlens.operators.ordering import next_time_in_group

    # A long hourly history, sparse keys with gaps of many buckets, NULL key and time.
    base = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    hot = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.timestamp_add("HOUR", F.col("id"), base).alias("t"))
    sparse = spark.range(0, 60).select(
        (F.col("id") % 3).cast("string").alias("k"), F.timestamp_add("DAY", F.col("id") * 47, base).alias("t")
    )
    odd = spark.createDataFrame([(None, 5), ("x", None)], "k string, h int").select(
        "k", F.when(F.col("h").isNotNull(), F.timestamp_add("HOUR", F.col("h"), base)).alias("t")
    )
    df = hot.unionByName(sparse).unionByName(odd)
    ours = next_time_in_group(df, "k", "t", "n")
    lead = F.lead("t").over(Window.partitionBy("k").orderBy("t"))
    ref = df.withColumn("n", F.when(F.col("k").isNotNull() & F.col("t").isNotNull(), lead))
    assert as_bag(ours.collect()) == as_bag(ref.collect())
