"""One record of all PM2.5 readings, whatever sources hold them and however often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = ["city", "location_id", "value", "recorded_at"]


def consolidate(sources: dict[str, DataFrame], before: DataFrame | None = None) -> DataFrame:
    """One row per distinct reading, with the number of rows that each source has of it.

    ``sources`` maps the name of a count column to the source's rows; every
    column of a reading must be equal for two rows to be the same reading, and
    NULL equals NULL. ``before`` is an earlier result: its counts for the given
    sources are replaced, all others stay, so that merging a source again
    changes nothing. A reading that no source holds any more is dropped.
    """
    names = [*(c for c in (before.columns if before else []) if c not in READING and c not in sources), *sources]
    parts = [
        rows.select(*READING, *(F.lit(int(name == own)).cast("bigint").alias(name) for name in names))
        for own, rows in sources.items()
    ]
    if before is not None:
        parts.append(before.select(*READING, *(F.lit(0).cast("bigint").alias(n) if n in sources else F.col(n) for n in names)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    merged = rows.groupBy(*READING).agg(*(F.sum(name).alias(name) for name in names))
    return merged.where(F.greatest(*names, F.lit(0)) > 0)
