"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["cities", "raw_air_quality", "raw_weather", "air_polls", "weather_polls", "station_listings", "snapshot_lines"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def as_bag(rows) -> list:
    """Rows as a sorted list of tuples, floats rounded to 9 places."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
