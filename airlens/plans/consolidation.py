"""The job that merges the live table, the landed polls and a table export into one record of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators.consolidate import consolidate
from airlens.plans.ingestion import ingest_air_polls
from airlens.plans.storage import import_snapshot
from airlens.sources.store import RunStore, new_run_id
from airlens.sources.tables import new_run_dir, read_table

READINGS = "readings"


def merge_sources(store: RunStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Merge whole sources into the stored record and return the new one; merging one again adds nothing."""
    before = store.read_latest(READINGS) if store.runs(READINGS) else None
    run_id = new_run_id()
    store.write(consolidate(sources, before), READINGS, run_id)
    store.commit(run_id, {READINGS: store.read_runs(READINGS, [run_id]).count()})
    return store.read_latest(READINGS)


def consolidate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PM2.5 reading once, with how many rows of each source hold it, stored in the shared folder."""
    export, _ = import_snapshot(spark, read_table(spark, tables_dir, "snapshot_lines"), new_run_dir(spark, "export"))
    sources = {
        "live_rows": read_table(spark, tables_dir, "raw_air_quality"),
        "poll_rows": ingest_air_polls(spark, tables_dir),
        "export_rows": export.read_latest("raw_air_quality"),
    }
    return merge_sources(RunStore(spark, new_run_dir(spark, "readings")), sources)
