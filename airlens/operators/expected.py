"""PM2.5 that a city-day's weather would lead one to expect, by one linear fit per city."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ["avg_temp", "avg_humidity", "avg_wind_speed"]


def _weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each city's weight for every input, from its covariances; inputs that others determine share their weight."""
    for batch in batches:
        found = []
        for values in batch["covariances"].to_pylist():
            table = np.array(values).reshape(len(INPUTS) + 1, len(INPUTS))
            scale = np.sqrt(np.diag(table[:-1]))
            scale[scale == 0] = 1
            found.append((np.linalg.lstsq(table[:-1] / np.outer(scale, scale), table[-1] / scale, rcond=1e-11)[0] / scale).tolist())
        weights = pa.array(found, pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch["city"], batch["means"], weights], ["city", "means", "weights"])


def weather_adjusted(joined: DataFrame) -> DataFrame:
    """Every day of ``joined`` with the PM2.5 that a least-squares fit over its city's days gives for its weather.

    ``joined`` has city, reading_date, avg_pm25 and the three weather means.
    Days that lack one of these figures take no part in the fit and have no
    expected value. One aggregate per city gathers the means and covariances, so
    no city's days come together in one task.
    """
    columns = [F.col(c).cast("double") for c in [*INPUTS, "avg_pm25"]]
    sums = joined.dropna(subset=[*INPUTS, "avg_pm25"]).groupBy("city").agg(
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a in columns for b in columns[:-1])).alias("covariances"),
    )
    fits = sums.mapInArrow(_weights, "city string, means array<double>, weights array<double>")
    effects = [(x - F.get("means", i)) * F.get("weights", i) for i, x in enumerate(columns[:-1])]
    expected = sum(effects, F.get("means", len(INPUTS)))
    complete = F.when(F.col("avg_pm25").isNotNull(), expected)
    return joined.join(fits, "city", "left").select("city", "reading_date", "avg_pm25", complete.alias("expected_pm25"))
