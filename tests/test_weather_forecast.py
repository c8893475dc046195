"""The weather-based forecast against a plain least-squares fit, and against "tomorrow equals today"."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from airlens.operators import weather_forecast as WF
from airlens.plans import forecasting, marts

PAIR = "city string, forecast_date date, today_pm25 double, avg_temp double, avg_humidity double, avg_wind_speed double, actual_pm25 double"


def test_fit_equals_plain_least_squares(spark):
    draw = np.random.default_rng(4)
    inputs = draw.normal([80, 25, 60, 3], [40, 6, 20, 1], (300, 4))
    actual = inputs @ [0.7, -1, 0.2, -4] + 50 + draw.normal(0, 5, 300)
    rows = [("A", dt.date(2026, 1, 1), *map(float, x), float(y)) for x, y in zip(inputs, actual)]
    holes = [("A", dt.date(2026, 1, 1), 50.0, None, 60.0, 3.0, 1e6)]
    model = WF.fit(spark.createDataFrame(rows + holes, PAIR))
    design = np.c_[np.ones(300), inputs]
    expected = design @ np.linalg.lstsq(design, actual, rcond=None)[0]
    got = [r.forecast for r in WF.forecast(spark.createDataFrame(rows, PAIR), model).collect()]
    assert np.allclose(got, np.maximum(expected, 0), atol=1e-6)
    (filled,) = WF.forecast(spark.createDataFrame(holes, PAIR), model).collect()
    assert filled.forecast == pytest.approx(50 + model.change + sum(w * (x - m) for w, x, m in zip(model.weights, [50, model.means[1], 60, 3], model.means)))


def test_without_or_with_few_pairs(spark):
    day = dt.date(2026, 1, 1)
    rows = [("A", day, -5.0, 1.0, 1.0, 1.0, 3.0), ("B", day, 7.0, None, 1.0, 1.0, 3.0)]
    assert WF.fit(spark.createDataFrame(rows[1:], PAIR)) == WF.SAME_AS_TODAY
    assert [r.forecast for r in WF.forecast(spark.createDataFrame(rows, PAIR), WF.SAME_AS_TODAY).collect()] == [0.0, 7.0]
    one = WF.fit(spark.createDataFrame(rows[:1], PAIR))
    assert one.change == 8 and one.weights == [0.0] * 4


def test_later_days_are_forecast_better_than_by_today(spark, sf001, tmp_path):
    store = forecasting.weather_forecast_next_day(spark, sf001, str(tmp_path / "forecast"))
    (report,) = store.read_latest(forecasting.ERRORS).collect()
    assert report.days > 1000 and report.rmse <= report.naive_rmse
    clean = {(r.city, r.reading_date): r.avg_pm25 for r in marts.city_pollution_trends(spark, sf001).collect() if not r.likely_sensor_error}
    pairs = {
        (r.city, r.reading_date + dt.timedelta(1)): r.avg_pm25
        for r in marts.pollution_weather_correlation(spark, sf001).collect()
        if r.avg_pm25 is not None and clean.get((r.city, r.reading_date + dt.timedelta(1))) is not None
    }
    found = store.read_latest(forecasting.FORECASTS).collect()
    assert {(r.city, r.forecast_date): (r.today_pm25, r.actual_pm25) for r in found} == {
        key: (today, clean[key]) for key, today in pairs.items() if key[1] >= dt.date(2026, 10, 1)
    }
    assert all(r.forecast >= 0 for r in found)
    assert len(forecasting.stored_model(store).weights) == len(WF.INPUTS)
