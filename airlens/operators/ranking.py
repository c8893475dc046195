"""City summaries and the all-history city ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import decimal_mean, round_half_away
from airlens.operators.daily import SENSOR_ERROR_THRESHOLD
from airlens.sources.tables import ensure_checkpoint_dir


def exclude_flagged_cities(daily: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """Drop every day of any city that ever had a day above ``threshold``.

    Follows SQL ``NOT IN``: a flagged NULL city empties the result, and a NULL
    city group is dropped whenever any city is flagged. The non-NULL part is a
    plain anti join on the distinct flagged cities, which Spark may broadcast
    or sort-merge by size; the two NULL rules are scalar subqueries, so no
    side has to be small.
    """
    flagged = daily.where(F.col("max_pm25") > F.lit(threshold)).select(F.col("city").alias("_flagged"))
    any_flagged = flagged.agg(F.count(F.lit(1)) > 0).scalar()
    null_flagged = flagged.agg(F.count_if(F.col("_flagged").isNull()) > 0).scalar()
    flagged_set = flagged.where(F.col("_flagged").isNotNull()).distinct()
    return (
        daily.join(flagged_set, daily["city"] == flagged_set["_flagged"], "left_anti")
        .where(~null_flagged & (F.col("city").isNotNull() | ~any_flagged))
    )


def city_summary(daily: DataFrame) -> DataFrame:
    """Per city: exact unweighted mean of daily means, largest maximum, days.

    ``_mean`` keeps the unrounded mean for ranking and ``_max`` the raw maximum.
    """
    return daily.groupBy("city").agg(
        decimal_mean("avg_pm25").alias("_mean"),
        F.max("max_pm25").alias("_max"),
        F.count(F.lit(1)).alias("days_tracked"),
    )


def global_rank(df: DataFrame, key: Column, name: str, partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table by one sort key, without one task.

    A window with no partition key sorts every row in a single task. Instead
    rows are range-partitioned by the key (equal keys share a partition), each
    partition ranks its own rows, and each rank is shifted by the number of
    rows in the partitions before it. Those offsets form a table with one row
    per partition, which is the only broadcast. The partitioned rows are
    checkpointed with their partition id, so the ranks and the offsets are
    computed from one and the same layout.
    """
    ensure_checkpoint_dir(df.sparkSession)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_part").orderBy(key)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def city_ranking(daily: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """Cities never flagged, ranked dirtiest first by mean daily PM2.5.

    A city is flagged when its largest daily maximum is above ``threshold``, so
    the exclusion of ``exclude_flagged_cities`` is decided on the per-city
    summary, one row per city, with the same ``NOT IN`` rules for NULL. The
    summary (one row per city) is checkpointed, because the NULL rules and the
    rank read it again.

    Means and maxima are shown to 2 places (halves away from zero); the rank
    uses the unrounded mean, NULL means first, ties share a rank and the next
    rank skips.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    summary = city_summary(daily).withColumn(
        "_flagged", F.coalesce(F.col("_max") > F.lit(threshold), F.lit(False))
    ).checkpoint()
    any_flagged = summary.agg(F.count_if("_flagged") > 0).scalar()
    null_flagged = summary.agg(F.count_if(F.col("_flagged") & F.col("city").isNull()) > 0).scalar()
    kept = summary.where(
        ~F.col("_flagged") & ~null_flagged & (F.col("city").isNotNull() | ~any_flagged)
    )
    ranked = global_rank(kept, F.col("_mean").desc_nulls_first(), "pollution_rank")
    return ranked.select(
        "city",
        round_half_away("_mean", 2).alias("overall_avg_pm25"),
        round_half_away(F.col("_max").cast("decimal(28,10)"), 2).alias("overall_max_pm25"),
        "days_tracked",
        F.col("pollution_rank").cast("long").alias("pollution_rank"),
    )
