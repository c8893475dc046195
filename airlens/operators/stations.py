"""Station catalogue from landed listing pages, and nearby-station search.

The radius search never pairs every station with every city. Stations are
keyed by a grid cell about one search radius wide; each city centre expands
to the few cells its bounding box touches (wider in longitude away from the
equator, wrapping at ±180°), the two sides meet in an equi-join on the cell,
and the exact great-circle distance filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import utc_clock
from airlens.operators.ingest import is_json_object
from airlens.schemas import CATALOG_PAGE

EARTH_RADIUS_M = 6_371_008.8  # mean Earth radius
PM25_PARAMETER_ID = 2
DEFAULT_RADIUS_M = 25_000
DEFAULT_LIMIT = 20
DEFAULT_MAX_SILENT_DAYS = 7

CATALOG_COLUMNS = ["location_id", "name", "locality", "lat", "lon", "last_seen", "measures_pm25", "pages"]


def parse_station_catalog(pages: DataFrame) -> DataFrame:
    """One row per station entry of each valid page (entries without id dropped)."""
    doc = F.from_json("body", CATALOG_PAGE)
    entries = pages.where(is_json_object(F.col("body"))).select(
        "page_id", "fetched_at", F.posexplode(doc["results"]).alias("pos", "s")
    )
    s = F.col("s")
    return entries.where(s["id"].isNotNull()).select(
        "page_id",
        "fetched_at",
        "pos",
        s["id"].alias("location_id"),
        s["name"].alias("name"),
        s["locality"].alias("locality"),
        s["coordinates"]["latitude"].alias("lat"),
        s["coordinates"]["longitude"].alias("lon"),
        utc_clock(s["datetimeLast"]["utc"]).alias("last_seen"),
        F.transform(s["sensors"], lambda x: x["parameter"]["id"]).alias("parameter_ids"),
    )


def station_catalog(pages: DataFrame) -> DataFrame:
    """One current record per station: from the latest page, then the larger page id.

    A page that lists the same station twice is settled by the later
    ``last_seen``, then the later position on the page.

    Keeps ``parameter_ids`` (every parameter the station measures) beside the
    published columns so that searches can ask for any parameter.
    """
    entries = parse_station_catalog(pages)
    latest = F.max_by(
        F.struct("name", "locality", "lat", "lon", "last_seen", "parameter_ids"),
        F.struct("fetched_at", "page_id", "last_seen", "pos"),
    )
    cat = entries.groupBy("location_id").agg(
        latest.alias("r"), F.count_distinct("page_id").alias("pages")
    )
    return cat.select(
        "location_id",
        "r.name",
        "r.locality",
        "r.lat",
        "r.lon",
        "r.last_seen",
        F.coalesce(F.array_contains("r.parameter_ids", PM25_PARAMETER_ID), F.lit(False)).alias("measures_pm25"),
        "pages",
        "r.parameter_ids",
    )


def active_stations(catalog: DataFrame, active_since: str | None) -> DataFrame:
    """Stations last seen on or after ``active_since``; all when it is None."""
    if active_since is None:
        return catalog
    return catalog.where(F.col("last_seen") >= F.lit(active_since).cast("timestamp_ntz"))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell_deg(radius_m: float) -> float:
    return max(radius_m / (EARTH_RADIUS_M * math.pi / 180.0), 1e-6)


def _lat_cell(lat: Column, cell: float) -> Column:
    return F.floor(lat / F.lit(cell))


def _lon_cell(lon: Column, width: float, n_lon: int) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(width)), F.lit(n_lon))


def stations_near(stations: DataFrame, cities: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (city, station) pair within ``radius_m`` metres, inclusive.

    ``stations`` needs location_id, lat, lon; ``cities`` needs city, lat, lon.
    Rows without coordinates never match.
    """
    cell = _cell_deg(radius_m)
    # Longitude cells divide 360° exactly, so cell indices wrap at ±180°.
    n_lon = math.ceil(360.0 / cell)
    width = 360.0 / n_lon
    st = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "*",
        _lat_cell(F.col("lat"), cell).alias("_cy"),
        _lon_cell(F.col("lon"), width, n_lon).alias("_cx"),
    )
    c = cities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon")
    )
    rdeg = F.lit(cell)
    lat_lo, lat_hi = F.col("_clat") - rdeg, F.col("_clat") + rdeg
    # Widest longitude span of the box, at the latitude nearest a pole.
    max_abs_lat = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    polar = max_abs_lat >= F.lit(89.9)
    dlon = rdeg / F.cos(F.radians(F.least(max_abs_lat, F.lit(89.9))))
    x_lo = F.floor((F.col("_clon") - dlon + F.lit(180.0)) / F.lit(width))
    x_hi = F.floor((F.col("_clon") + dlon + F.lit(180.0)) / F.lit(width))
    x_lo = F.when(polar, F.lit(0)).otherwise(x_lo)
    x_hi = F.when(polar, F.lit(n_lon - 1)).otherwise(F.least(x_hi, x_lo + F.lit(n_lon - 1)))
    centre_cells = (
        c.withColumn("_cy", F.explode(F.sequence(_lat_cell(lat_lo, cell), _lat_cell(lat_hi, cell))))
        .withColumn("_cx", F.explode(F.sequence(x_lo.cast("long"), x_hi.cast("long"))))
        .withColumn("_cx", F.pmod(F.col("_cx"), F.lit(n_lon)))
        .dropDuplicates(["city", "_cy", "_cx"])
    )
    pairs = centre_cells.join(st, ["_cy", "_cx"])
    dist = haversine_m(F.col("_clat"), F.col("_clon"), F.col("lat"), F.col("lon"))
    return (
        pairs.withColumn("distance_m", dist)
        .where(F.col("distance_m") <= F.lit(float(radius_m)))
        .drop("_cy", "_cx", "_clat", "_clon")
    )


def limit_stations(near: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` nearest stations per city, ties to the lower id, with their rank.

    Spark pushes the ``row_number() <= limit`` filter below the shuffle as a
    per-task group limit, so a city with very many stations sends few rows.
    """
    w = Window.partitionBy("city").orderBy("distance_m", "location_id")
    return near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def discover_stations(
    catalog: DataFrame,
    cities: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    parameter_id: int = PM25_PARAMETER_ID,
    limit: int = DEFAULT_LIMIT,
    active_since: str | None = None,
) -> DataFrame:
    """Active stations measuring ``parameter_id`` within ``radius_m`` of each city centre."""
    eligible = active_stations(
        catalog.where(F.coalesce(F.array_contains("parameter_ids", parameter_id), F.lit(False))),
        active_since,
    ).select("location_id", "name", "last_seen", "lat", "lon")
    near = stations_near(eligible, cities, radius_m)
    return limit_stations(near, limit).select(
        "city", "location_id", "name", "last_seen", "distance_m", F.col("rank").cast("int").alias("rank")
    )


def silent_stations(catalog: DataFrame, as_of: Column, max_silent_days: int = DEFAULT_MAX_SILENT_DAYS) -> DataFrame:
    """PM2.5 stations not seen since ``as_of`` minus ``max_silent_days`` days (or never)."""
    cutoff = F.timestamp_add("DAY", F.lit(-max_silent_days), as_of)
    return catalog.where(
        F.col("measures_pm25") & (F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
    ).select(
        "location_id",
        "locality",
        "last_seen",
        F.floor(
            F.timestamp_diff("SECOND", F.col("last_seen"), as_of).cast("double") / F.lit(86400.0)
        ).cast("long").alias("days_silent"),
    )


def station_failover(catalog: DataFrame, cities: DataFrame, live_since: str) -> DataFrame:
    """What to poll for each city: its station while that is live, else the nearest live one.

    A station is live if it measures PM2.5 and was seen at or after
    ``live_since``. Cities without a live station nearby get action ``none`` and
    no station. Every row of ``cities`` gives one row.
    """
    live = active_stations(catalog.where("measures_pm25"), live_since).select("location_id", F.lit(True).alias("live"))
    nearest = discover_stations(catalog, cities, limit=1, active_since=live_since).select(
        "city", F.col("location_id").alias("nearest_id"), "distance_m"
    )
    action = F.when(F.col("live"), "keep").when(F.col("nearest_id").isNotNull(), "switch").otherwise("none")
    return cities.join(live, "location_id", "left").join(nearest, "city", "left").select(
        "city",
        F.col("location_id").alias("current_location_id"),
        action.alias("action"),
        F.when(F.col("live"), F.col("location_id")).otherwise(F.col("nearest_id")).alias("new_location_id"),
        F.when(F.col("live").isNull(), F.col("distance_m")).alias("distance_m"),
    )
