"""Column expressions shared by the operators: bands, labels, rounding, time."""

from airlens.functions.bands import (
    aqi_category,
    exercise_safety,
    health_advice,
    weather_pattern,
)
from airlens.functions.time import clock_at, clock_micros, clock_seconds, date_label, epoch_to_local, local_clock, utc_clock

__all__ = [
    "aqi_category",
    "clock_at",
    "clock_micros",
    "clock_seconds",
    "date_label",
    "epoch_to_local",
    "exercise_safety",
    "health_advice",
    "local_clock",
    "utc_clock",
    "weather_pattern",
]
