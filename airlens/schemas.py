"""Declared schemas of the stored tables and of the landed API documents.

Reading with a declared schema avoids inference passes over large inputs and
keeps types stable when a file or a payload is missing a field.
"""

from pyspark.sql import types as T

READING = T.DecimalType(18, 6)

CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("weather_query", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RAW_AIR_QUALITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("value", READING),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

RAW_WEATHER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("temperature", READING),
    T.StructField("humidity", READING),
    T.StructField("wind_speed", READING),
    T.StructField("weather_description", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

AIR_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("station_body", T.StringType()),
    T.StructField("latest_body", T.StringType()),
])

WEATHER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("weather_query", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATION_LISTINGS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "cities": CITIES,
    "raw_air_quality": RAW_AIR_QUALITY,
    "raw_weather": RAW_WEATHER,
    "air_polls": AIR_POLLS,
    "weather_polls": WEATHER_POLLS,
    "station_listings": STATION_LISTINGS,
    "snapshot_lines": SNAPSHOT_LINES,
}

# Landed documents: only the keys the jobs read are declared.
STATION_DOC = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("sensors", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("parameter", T.StructType([
                T.StructField("id", T.LongType()),
                T.StructField("name", T.StringType()),
                T.StructField("units", T.StringType()),
            ])),
        ]))),
    ]))),
])

LATEST_DOC = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("datetime", T.StructType([
            T.StructField("utc", T.StringType()),
            T.StructField("local", T.StringType()),
        ])),
        T.StructField("value", READING),
        T.StructField("sensorsId", T.LongType()),
        T.StructField("locationsId", T.LongType()),
    ]))),
])

WEATHER_DOC = T.StructType([
    T.StructField("main", T.StructType([
        T.StructField("temp", READING),
        T.StructField("humidity", READING),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", READING)])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("dt", T.LongType()),
    T.StructField("message", T.StringType()),
])

CATALOG_PAGE = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("sensors", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("parameter", T.StructType([
                T.StructField("id", T.LongType()),
                T.StructField("name", T.StringType()),
            ])),
        ]))),
        T.StructField("coordinates", T.StructType([
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ])),
        T.StructField("datetimeLast", T.StructType([
            T.StructField("utc", T.StringType()),
            T.StructField("local", T.StringType()),
        ])),
    ]))),
])
