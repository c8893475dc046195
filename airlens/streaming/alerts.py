"""Alerts when a city's PM2.5 rises above a threshold, kept correct as readings arrive.

A city's readings count in the order in which they were inserted. A reading is
news if it was recorded later than every reading before it; repeated polls and
late readings are not. An alert is news above the threshold that follows news
at or below it, or nothing.

Files can land in any order, so a reading may turn up that belongs before ones
already handled. It can only take the place of later news, never bring back a
reading that was none. The state of a city is therefore its news so far, in
order. Each batch merges its readings into the news of the cities it touches,
and gives the alerts that this adds, changes or withdraws as a new version of
them. They are appended to a run store, so an unfinished or replayed batch
changes nothing, and readers take the newest version of each alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airlens.functions import clock_at, clock_micros
from airlens.operators.daily import SENSOR_ERROR_THRESHOLD
from airlens.schemas import RAW_AIR_QUALITY, READING
from airlens.sources.store import RunStore
from airlens.sources.tables import new_run_dir, stream_parquet, table_path
from airlens.streaming.ingest import batch_run_id

ALERTS = "pollution_alerts"
THRESHOLD = 120
ALERT_COLUMNS = ["id", "city", "recorded_at", "inserted_at", "value", "previous_value"]
VERSIONS = T.StructType([
    *(T.StructField(c, RAW_AIR_QUALITY[c].dataType) for c in ALERT_COLUMNS[:-1]),
    T.StructField("previous_value", READING),
    T.StructField("active", T.BooleanType()),
    T.StructField("version", T.LongType()),
])
#: A reading as whole numbers: microseconds since 1970 and millionths.
NUMBERS = ["inserted", "id", "recorded", "micros"]
_COUNTED = "city string, inserted long, id long, recorded long, micros long"
_CHANGES = f"{_COUNTED}, previous long, active boolean"


def news_of(readings: np.ndarray) -> np.ndarray:
    """The news among rows of ``NUMBERS``, in the order of insertion and id."""
    ordered = readings[np.lexsort((readings[:, 1], readings[:, 0]))]
    latest = np.maximum.accumulate(ordered[:, 2])
    return ordered[np.r_[True, latest[1:] > latest[:-1]]] if len(ordered) else ordered


def alerts_of(news: np.ndarray, threshold: int) -> dict[tuple, int | None]:
    """Alerts among a city's news, each with the value before it."""
    values = news[:, 3]
    rises = np.flatnonzero((values > threshold) & np.r_[True, values[:-1] <= threshold][: len(values)])
    return {tuple(news[i].tolist()): int(values[i - 1]) if i else None for i in rises}


def _first_polls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of the readings of a city recorded at one time only the first inserted can be news."""
    for frame in frames:
        yield frame.sort_values(["inserted", "id"]).drop_duplicates(["city", "recorded"])


def _merge(threshold: int):
    def run(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        news = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else np.zeros((0, 4), np.int64)
        before = alerts_of(news, threshold)
        for frame in frames:
            news = news_of(np.concatenate([news, frame[NUMBERS].to_numpy(np.int64)]))
        state.update((news.tobytes(),))
        after = alerts_of(news, threshold)
        changed = [(*key, *alert, previous, True) for alert, previous in after.items() if before.get(alert, -1) != previous]
        changed += [(*key, *alert, None, False) for alert in before.keys() - after.keys()]
        if changed:
            yield pd.DataFrame(changed, columns=["city", *NUMBERS, "previous", "active"]).astype({"previous": "Int64"})

    return run


def stream_pollution_alerts(
    spark: SparkSession,
    raw_location: str,
    target: str,
    checkpoint: str,
    threshold: float = THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> RunStore:
    """Bring the alerts stored under ``target`` up to date with all raw air files that landed since the last run.

    Readings without a city, a time or a value, and values above 500, which
    are sensor errors, don't count.
    """
    store = RunStore(spark, target)
    raw = stream_parquet(spark, raw_location, RAW_AIR_QUALITY, max_files_per_trigger)
    usable = F.col("city").isNotNull() & F.col("recorded_at").isNotNull() & (F.col("value") <= SENSOR_ERROR_THRESHOLD)
    counted = raw.where(usable).select(
        "city", clock_micros("inserted_at").alias("inserted"), "id", clock_micros("recorded_at").alias("recorded"),
        (F.col("value") * 1_000_000).cast("long").alias("micros"),
    )
    # Before the shuffle, so that a city's repeated polls don't pile up in its task.
    changes = counted.mapInPandas(_first_polls, _COUNTED).groupBy("city").applyInPandasWithState(
        _merge(round(threshold * 1_000_000)), _CHANGES, "news binary", "update", GroupStateTimeout.NoTimeout
    )

    def value(micros: str) -> Column:
        return (F.col(micros).cast("decimal(18,0)") / 1_000_000).cast(READING)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch, "alerts", batch_id)
        if store.is_committed(run_id):
            return
        versions = batch.select(
            "id", "city", clock_at("recorded").alias("recorded_at"), clock_at("inserted").alias("inserted_at"),
            value("micros").alias("value"), value("previous").alias("previous_value"), "active",
            F.lit(batch_id).cast("bigint").alias("version"),
        )
        store.write(versions, ALERTS, run_id)
        store.commit(run_id, {ALERTS: store.read_runs(ALERTS, [run_id], VERSIONS).count()})

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def read_alerts(store: RunStore) -> DataFrame:
    """The alerts that hold: the newest committed version of each, without those withdrawn."""
    newest = store.read_all(ALERTS, VERSIONS).groupBy("id", "city").agg(
        F.max_by(F.struct(*ALERT_COLUMNS[2:], "active"), "version").alias("_newest")
    )
    return newest.where("_newest.active").select("id", "city", "_newest.*").select(*ALERT_COLUMNS)


def stream_pollution_alerts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored raw air table into a fresh store of alerts and return them."""
    root = new_run_dir(spark, "stream_pollution_alerts")
    return read_alerts(stream_pollution_alerts(
        spark, table_path(tables_dir, "raw_air_quality"), f"{root}/store", f"{root}/checkpoint"
    ))
