"""Incremental jobs equal their one-shot counterparts across restarts and replays."""

from __future__ import annotations

import glob
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators import daily as D
from airlens.sources.store import RunStore
from airlens.sources.tables import read_table
from airlens.plans.sql import reference_sql
from airlens.streaming import alerts as SA
from airlens.streaming import daily as SD
from tests.helpers import as_bag, duck


def land(df: DataFrame, landing: str, name: str, scratch: str) -> None:
    """Drop the rows of ``df`` into ``landing`` as one parquet file."""
    out = os.path.join(scratch, name)
    df.coalesce(1).write.mode("overwrite").parquet(out)
    (part,) = glob.glob(os.path.join(out, "part-*.parquet"))
    os.makedirs(landing, exist_ok=True)
    shutil.copy(part, os.path.join(landing, f"{name}.parquet"))


def test_daily_stream_counts_late_rows_and_equals_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    raw = read_table(spark, tables, "raw_air_quality")
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    target, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    cut = raw.agg(F.percentile_approx("id", 0.5)).first()[0]
    land(raw.where(F.col("id") <= cut), landing, "early", scratch)
    SD.stream_refresh_daily(spark, landing, target, ckpt)
    late = raw.where(F.col("id") > cut)
    # A made-up reading recorded years before it arrives.
    old = spark.createDataFrame(
        [(10**9, "Oldtown", 1, None, None, None)], raw.schema
    ).select(
        "id", "city", "location_id",
        F.lit("42.5").cast("decimal(18,6)").alias("value"),
        F.lit("2019-03-04 05:06:07").cast("timestamp_ntz").alias("recorded_at"),
        F.lit("2026-12-31 00:00:00").cast("timestamp_ntz").alias("inserted_at"),
    )
    land(late.unionByName(old), landing, "late", scratch)
    SD.stream_refresh_daily(spark, landing, target, ckpt)
    got = SD.read_daily(spark, target)
    expected = D.city_pollution_trends(raw.unionByName(old))
    assert as_bag(got.collect()) == as_bag(expected.collect())
    assert got.where(F.col("city") == "Oldtown").first().reading_date.year == 2019


def test_daily_table_survives_a_failure_before_its_commit(spark, data_root, tmp_path, monkeypatch):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_air_quality")
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    target, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    land(raw.where(F.col("id") % 2 == 0), landing, "first", scratch)
    SD.stream_refresh_daily(spark, landing, target, ckpt)
    before = as_bag(SD.read_daily(spark, target).collect())
    land(raw.where(F.col("id") % 2 == 1), landing, "second", scratch)

    def fail(*args):
        raise OSError("made-up failure between writing and committing")

    with monkeypatch.context() as broken:
        broken.setattr(RunStore, "commit", fail)
        with pytest.raises(Exception, match="made-up failure"):
            SD.stream_refresh_daily(spark, landing, target, ckpt)
    assert as_bag(SD.read_daily(spark, target).collect()) == before
    SD.stream_refresh_daily(spark, landing, target, ckpt)
    assert as_bag(SD.read_daily(spark, target).collect()) == as_bag(D.city_pollution_trends(raw).collect())


def test_alerts_are_corrected_when_readings_arrive_in_any_order(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    raw = read_table(spark, tables, "raw_air_quality")
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    target, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    expected = as_bag(duck(tables).execute(reference_sql("stream_pollution_alerts")).fetchall())
    assert expected
    # The latest insertions land first, and one file again at the end.
    for n in (2, 0, 1):
        land(raw.where(F.pmod(F.col("id"), F.lit(3)) == n), landing, f"part{n}", scratch)
        store = SA.stream_pollution_alerts(spark, landing, target, ckpt, max_files_per_trigger=1)
    assert as_bag(SA.read_alerts(store).collect()) == expected
    land(raw.where(F.pmod(F.col("id"), F.lit(3)) == 0), landing, "again", scratch)
    SA.stream_pollution_alerts(spark, landing, target, ckpt)
    assert as_bag(SA.read_alerts(store).collect()) == expected


def test_late_news_withdraws_and_changes_alerts():
    def rows(*values: int) -> list[tuple]:
        return [(hour, hour, hour, value) for hour, value in enumerate(values)]

    news = SA.news_of(np.array(rows(100, 130, 140, 120, 121)))
    assert SA.alerts_of(news, 120) == {(1, 1, 1, 130): 100, (4, 4, 4, 121): 120}
    # Inserted before hour 1 but recorded after hour 3: hours 1 to 3 are no news any more.
    news = SA.news_of(np.concatenate([news, [(0, 9, 3, 200)]]))
    assert SA.alerts_of(news, 120) == {(0, 9, 3, 200): 100}
    assert SA.alerts_of(SA.news_of(np.zeros((0, 4), int)), 120) == {}


def test_results_do_not_depend_on_a_zone_that_changes_its_clocks(spark, data_root):
    from airlens.plans import marts

    # Clocks there went back on 2026-11-01 and forward on 2026-03-08.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name, job in {"stream_pollution_alerts": SA.stream_pollution_alerts_table, "readings_with_weather": marts.readings_with_weather}.items():
            got = as_bag(job(spark, f"{data_root}/sf0.001").collect())
            assert got == as_bag(duck(f"{data_root}/sf0.001").execute(reference_sql(name)).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
