"""Data tests: each returns its violating rows and passes when there are none.

Checks report; they never filter the tables they test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.daily import SENSOR_ERROR_THRESHOLD

NOT_NULL_COLUMNS = ["city", "pm25_value", "recorded_at"]
STAGED_COLUMNS = ["city", "location_id", "pm25_value", "recorded_at", "inserted_at"]


def check_not_null(staged: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per staged row and tested column that is NULL in it.

    A single pass: each row carries the array of its NULL column names, which
    is exploded, so a row with two NULL columns gives two rows.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    failing = F.filter(names, lambda n: n.isNotNull())
    return (
        staged.where(F.size(failing) > 0)
        .select(F.explode(failing).alias("check_column"), *STAGED_COLUMNS)
    )


def check_non_negative(staged: DataFrame) -> DataFrame:
    """Staged rows with a negative reading; zero and NULL pass."""
    return staged.where(F.col("pm25_value") < 0).select(*STAGED_COLUMNS)


def check_flag_consistency(trends: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """Days whose maximum exceeds the threshold but that are not flagged."""
    return trends.where((F.col("max_pm25") > F.lit(threshold)) & ~F.col("likely_sensor_error"))


def quality_report(staged: DataFrame, trends: DataFrame, threshold: float = SENSOR_ERROR_THRESHOLD) -> DataFrame:
    """All five data tests as one table: check name, failing rows, passed.

    The staged checks share one scan (one aggregate of counts); the flag check
    is one aggregate over the daily table. Every check runs even when another
    fails.
    """
    staged_counts = staged.agg(
        F.count_if(F.col("city").isNull()).alias("not_null_city"),
        F.count_if(F.col("pm25_value").isNull()).alias("not_null_pm25_value"),
        F.count_if(F.col("recorded_at").isNull()).alias("not_null_recorded_at"),
        F.count_if(F.col("pm25_value") < 0).alias("no_negative_pm25"),
    )
    staged_long = staged_counts.unpivot(
        [], ["not_null_city", "not_null_pm25_value", "not_null_recorded_at", "no_negative_pm25"],
        "check_name", "failures",
    )
    flag_long = trends.agg(
        F.lit("flag_consistency").alias("check_name"),
        F.count_if((F.col("max_pm25") > F.lit(threshold)) & ~F.col("likely_sensor_error")).alias("failures"),
    )
    return staged_long.unionByName(flag_long).select(
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
