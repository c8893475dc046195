"""Raw tables stored by the date of recording, so that a report reads only the days it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.daily import city_pollution_trends, reading_date
from airlens.operators.dashboard import DEFAULT_SINCE, recent_trends
from airlens.plans.storage import RAW_TABLES
from airlens.sources.store import RunStore, new_run_id
from airlens.sources.tables import new_run_dir, read_table

DATE = "reading_date"
DATED_TABLES = {name: T.StructType([*schema.fields, T.StructField(DATE, T.DateType())]) for name, schema in RAW_TABLES.items()}


def append_by_date(store: RunStore, tables: dict[str, DataFrame]) -> None:
    """Append rows of raw tables, unchanged, each to the date it was recorded on; all tables are committed together.

    Rows without a recording time are kept under a NULL date. Late rows join
    their date, whenever they come.
    """
    run_id, counts, tops = new_run_id(), {}, {}
    for name, rows in tables.items():
        store.write(rows.withColumn(DATE, reading_date()), name, run_id, [DATE])
        counts[name], tops[name] = store.written_stats(name, run_id)
    store.commit(run_id, counts, tops)


def compact_by_date(store: RunStore) -> dict[str, int]:
    """Merge small loads, date by date."""
    return store.compact(DATED_TABLES, partition_by=[DATE])


def read_since(store: RunStore, table: str, since: str | None = None) -> DataFrame:
    """A raw table's rows, from ``since`` on only the folders of those dates are read."""
    rows = store.read_all(table, DATED_TABLES[table])
    if since:
        rows = rows.where(F.col(DATE) >= F.lit(since).cast("date"))
    return rows.select(*RAW_TABLES[table].fieldNames())


def stored_recent_trends(store: RunStore, since: str = DEFAULT_SINCE) -> DataFrame:
    """Daily city rows since a date, from the files of those days alone."""
    return recent_trends(city_pollution_trends(read_since(store, "raw_air_quality", since)), since)


def dates_held(store: RunStore) -> DataFrame:
    """Rows of each raw table by date, with the first and last time one was inserted."""
    held = [
        store.read_all(name, schema).select(F.lit(name).alias("table_name"), DATE, "inserted_at")
        for name, schema in DATED_TABLES.items()
    ]
    return held[0].unionAll(held[1]).groupBy("table_name", DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.min("inserted_at").alias("first_inserted"), F.max("inserted_at").alias("last_inserted")
    )


def raw_tables_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both raw tables by date in a fresh store in the shared folder, and list the dates it holds."""
    store = RunStore(spark, new_run_dir(spark, "raw_tables_by_date"))
    append_by_date(store, {name: read_table(spark, tables_dir, name) for name in RAW_TABLES})
    return dates_held(store)
