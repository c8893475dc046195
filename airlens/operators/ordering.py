"""Order-dependent operators over a whole table without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.sources.tables import ensure_checkpoint_dir


def fill_down(df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value_col`` at or before each row by ``order_col``.

    Rows are range-partitioned by ``order_col``; each partition fills down on
    its own, and rows before the first value of a partition take the last value
    of the partitions before it. That carry table has one row per partition,
    which is the only broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once, so every branch below sees the same partition ids.
    ranged = df.repartitionByRange(n, F.col(order_col)).withColumn("_part", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(upto))
    last_per_part = ranged.where(F.col(value_col).isNotNull()).groupBy("_part").agg(
        F.max_by(value_col, order_col).alias("_last")
    )
    parts = ranged.select("_part").distinct()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        parts.join(last_per_part, "_part", "left")
        .select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    )
    return (
        local.join(F.broadcast(carry), "_part", "left")
        .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_part", "_local", "_carry")
    )


def next_time_in_group(
    df: DataFrame, key: str, ts_col: str, out_col: str, bucket_days: int = 30
) -> DataFrame:
    """Add ``out_col``: the next ``ts_col`` time within the same ``key``, like ``lead``.

    Rows are grouped by key and a fixed time bucket, so one key's long history
    is spread over many small groups without sampling or a checkpoint. Each
    group takes ``lead`` locally; the last row of a group takes the first time
    of the key's next non-empty bucket, found on a table with one row per key
    and bucket. Rows with a NULL key or time get no next value.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col(ts_col).cast("timestamp_ntz"))
    bucketed = df.withColumn("_bucket", F.floor(seconds / F.lit(bucket_days * 86400)))
    local = bucketed.withColumn(
        "_local", F.lead(ts_col).over(Window.partitionBy(key, "_bucket").orderBy(ts_col))
    )
    heads = bucketed.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull()).groupBy(key, "_bucket").agg(
        F.min(ts_col).alias("_head")
    )
    following = heads.select(
        key,
        "_bucket",
        F.lead("_head").over(Window.partitionBy(key).orderBy("_bucket")).alias("_next_head"),
    )
    joined = local.join(following, [key, "_bucket"], "left")
    value = F.coalesce(F.col("_local"), F.col("_next_head"))
    return joined.withColumn(
        out_col, F.when(F.col(key).isNotNull() & F.col(ts_col).isNotNull(), value)
    ).drop("_bucket", "_local", "_next_head")
