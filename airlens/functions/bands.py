"""Rule tables turned into chained CASE expressions (they stay in codegen)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 air-quality bands in µg/m³: inclusive upper bound and label, in order.
# Anything above the last bound, and NULL, is "Severe".
AQI_BANDS = [
    (30, "Good"),
    (60, "Satisfactory"),
    (90, "Moderate"),
    (120, "Poor"),
    (250, "Very Poor"),
]
SEVERE = "Severe"

# Health advice shown for each band.
ADVICE = {
    "Good": "Safe for all outdoor activities.",
    "Satisfactory": "Sensitive groups should limit exertion.",
    "Moderate": "Children and elderly avoid outdoor exertion.",
    "Poor": "Wear a mask if going outside.",
    "Very Poor": "Avoid going outside.",
    "Severe": "Health emergency. Stay indoors.",
}

# Outdoor exercise: "Yes" up to 60, "With caution" up to 90, otherwise "No".
EXERCISE_RULES = [(60, "Yes"), (90, "With caution")]
EXERCISE_OTHERWISE = "No"

# Weather-pollution patterns; comparisons are strict and the first match wins.
HUMID_PATTERN = "High humidity + High pollution"  # humidity > 70 and PM2.5 > 50
WINDY_PATTERN = "High wind + Low pollution"  # wind > 5 and PM2.5 < 40
NORMAL_PATTERN = "Normal conditions"


def aqi_category(pm25) -> Column:
    """Band label of a PM2.5 value; NULL falls through to Severe."""
    pm25 = F.col(pm25) if isinstance(pm25, str) else pm25
    expr = None
    for bound, label in AQI_BANDS:
        cond = pm25 <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SEVERE)


def health_advice(category) -> Column:
    """One advice sentence per band label."""
    category = F.col(category) if isinstance(category, str) else category
    expr = None
    for label, text in ADVICE.items():
        cond = category == F.lit(label)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(ADVICE[SEVERE])


def exercise_safety(pm25) -> Column:
    """Whether outdoor exercise is advisable at this PM2.5 value."""
    pm25 = F.col(pm25) if isinstance(pm25, str) else pm25
    expr = None
    for bound, label in EXERCISE_RULES:
        cond = pm25 <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(EXERCISE_OTHERWISE)


def weather_pattern(pm25, humidity, wind) -> Column:
    """Three-way weather-pollution label; NULL inputs give the normal label."""
    pm25, humidity, wind = (F.col(c) if isinstance(c, str) else c for c in (pm25, humidity, wind))
    return (
        F.when((humidity > 70) & (pm25 > 50), HUMID_PATTERN)
        .when((wind > 5) & (pm25 < 40), WINDY_PATTERN)
        .otherwise(NORMAL_PATTERN)
    )
