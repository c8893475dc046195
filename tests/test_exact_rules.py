"""Rounding and validity rules on values where an inexact version goes wrong."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from airlens.operators.daily import daily_weather
from airlens.operators.forecast import forecast_next_day


def test_weather_means_are_rounded_once(spark):
    rows = [("A", Decimal(v)) for v in ("3000000", "0", "0.014999")]
    raw = spark.createDataFrame(rows, "city string, temperature decimal(18,6)").selectExpr(
        "*", "cast(null as decimal(18,6)) humidity", "temperature wind_speed", "timestamp_ntz'2026-01-01 00:00:00' recorded_at"
    )
    got = daily_weather(raw).first()
    assert (got.avg_temp, got.avg_humidity) == (1000000.0, None)


def test_forecast_rounds_exact_halves_to_even(spark):
    draw = random.Random(5)
    series = {f"c{i}": [draw.randrange(100, 3000) for _ in range(4)] for i in range(2000)}
    start = date(2026, 3, 1)
    rows = [(c, start + timedelta(days=x), y / 10) for c, ys in series.items() for x, y in enumerate(ys)]
    got = forecast_next_day(spark.createDataFrame(rows, "city string, reading_date date, avg_pm25 double"))
    for r in got.collect():
        ys = [Fraction(y, 10) for y in series[r.city]]
        slope = sum((x - Fraction(3, 2)) * y for x, y in enumerate(ys)) / 5
        exact = sum(ys) / 4 + slope * Fraction(5, 2)
        rounded = (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
        assert r.forecast == max(0.0, float(rounded)), r.city
