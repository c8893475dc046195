"""Station catalogue jobs over landed listing pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import stations as S
from airlens.sources.store import RunStore, new_run_id
from airlens.sources.tables import new_run_dir, read_table


def build_station_catalog(spark: SparkSession, tables_dir: str, target: str) -> RunStore:
    """Parse every landed listing page and store the catalogue as a table."""
    store = RunStore(spark, target)
    run_id = new_run_id()
    store.write(S.station_catalog(read_table(spark, tables_dir, "station_listings")), "station_catalog", run_id)
    n = spark.read.parquet(store.run_path("station_catalog", run_id)).count()
    store.commit(run_id, {"station_catalog": n})
    return store


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalogue into a fresh store and return it."""
    store = build_station_catalog(spark, tables_dir, new_run_dir(spark, "station_catalog"))
    return store.read_latest("station_catalog").select(*S.CATALOG_COLUMNS)


def discover_stations(
    spark: SparkSession,
    tables_dir: str,
    radius_m: float = S.DEFAULT_RADIUS_M,
    parameter_id: int = S.PM25_PARAMETER_ID,
    limit: int = S.DEFAULT_LIMIT,
    active_since: str | None = None,
) -> DataFrame:
    """Store the catalogue, then find stations near every city centre."""
    store = build_station_catalog(spark, tables_dir, new_run_dir(spark, "discover_stations"))
    return S.discover_stations(
        store.read_latest("station_catalog"),
        read_table(spark, tables_dir, "cities"),
        radius_m,
        parameter_id,
        limit,
        active_since,
    )


def silent_stations(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, max_silent_days: int = S.DEFAULT_MAX_SILENT_DAYS
) -> DataFrame:
    """Catalogued PM2.5 stations silent for more than ``max_silent_days`` days.

    ``as_of`` is a UTC time; when omitted, the time of the latest fetched
    listing page stands for "now", so the report describes the catalogue as
    last fetched.
    """
    pages = read_table(spark, tables_dir, "station_listings")
    catalog = S.station_catalog(pages)
    when = F.lit(as_of).cast("timestamp_ntz") if as_of else pages.agg(F.max("fetched_at")).scalar()
    return S.silent_stations(catalog, when, max_silent_days)


def station_failover(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, max_silent_days: int = S.DEFAULT_MAX_SILENT_DAYS
) -> DataFrame:
    """Choose a live station for every city whose own has gone silent, and store the cities that poll it.

    ``as_of`` is a UTC time, by default that of the latest fetched listing page.
    The choices and the updated table ``cities`` are committed together; a city
    for which no live station is found keeps the one it has.
    """
    pages, cities = read_table(spark, tables_dir, "station_listings"), read_table(spark, tables_dir, "cities")
    store = build_station_catalog(spark, tables_dir, new_run_dir(spark, "station_failover"))
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else F.max("fetched_at")
    since = pages.agg(now.alias("now")).first().now
    live_since = str(since - timedelta(days=max_silent_days)) if since else "9999-12-31"
    run_id = new_run_id()
    store.write(S.station_failover(store.read_latest("station_catalog"), cities, live_since), "station_failover", run_id)
    chosen = store.read_runs("station_failover", [run_id])
    new_ids = chosen.where("action = 'switch'").select("city", "new_location_id").distinct()
    updated = cities.join(new_ids, "city", "left").withColumn("location_id", F.coalesce("new_location_id", "location_id"))
    store.write(updated.select(*cities.columns), "cities", run_id)
    store.commit(run_id, {table: store.read_runs(table, [run_id]).count() for table in ("station_failover", "cities")})
    return store.read_latest("station_failover")
