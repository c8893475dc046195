"""A folder of tables written in runs, made visible by a commit marker.

Each run writes its tables under ``<root>/<table>/run=<run_id>/`` and then one
small marker, ``<root>/_commits/<run_id>.json``. Readers only see runs with a
marker, so the tables of one run appear together or not at all. Appended
tables read every committed run; replaced tables read the latest one.
A run that is written again under the same id overwrites its own folders,
which makes replays idempotent.

Many small runs of an appended table can be merged into few files. A manifest,
``<root>/_manifests/<number>.json``, then lists the runs that are live and the
markers it accounts for. Readers take the newest manifest and the markers that
came after it, so they see the small runs or the merged one, never both, and
they read each marker's file only until a manifest covers it. A manifest
appears whole, by a rename; until then nothing has changed. Replaced folders
stay for readers that still use them.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS, MANIFESTS = "_commits", "_manifests"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_id", T.LongType()),
])
#: Runs below this size are merged, into files of about this size.
TARGET_BYTES = 256 << 20


def new_run_id() -> str:
    """Sortable run id: UTC time, then a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class RunStore:
    """Tables under ``root``, written run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Looked up once: each look-up of a Java class takes several calls.
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def run_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def _names(self, folder: str) -> list[str]:
        """Names of the finished files in one of the store's own folders, sorted."""
        files, path = self._files, self._path(f"{self.root}/{folder}")
        found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(n.removesuffix(".json") for n in found if n.endswith(".json"))

    def _load(self, folder: str, name: str) -> dict:
        stream = self._files.open(self._path(f"{self.root}/{folder}/{name}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, folder: str, name: str, content: dict) -> None:
        """Write a small file that appears whole, under its name, or not at all."""
        files, target = self._files, self._path(f"{self.root}/{folder}/{name}.json")
        unfinished = self._path(f"{self.root}/{folder}/_{name}-{uuid.uuid4().hex}")
        stream = files.create(unfinished, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        # The rename keeps a file that is there: a marker published before says the same.
        if files.exists(target) or not files.rename(unfinished, target):
            files.delete(unfinished, False)

    def write(self, df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write one table of a run (overwriting that run's folder only), if asked in a folder for each key.

        Rows of a key are brought together first, so that it has few files;
        keys with many rows are spread over several tasks.
        """
        path = self.run_path(table, run_id)
        if partition_by:
            df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, run_id: str, row_counts: dict[str, int], max_ids: dict[str, int] | None = None) -> None:
        """Make the run visible by writing its marker last.

        ``max_ids`` records the largest id a run wrote to a table, so the next
        run can number its rows without scanning the table.
        """
        max_ids = max_ids or {}
        self._publish(COMMITS, run_id, {name: [int(n), max_ids.get(name)] for name, n in row_counts.items()})

    def is_committed(self, run_id: str) -> bool:
        """Whether the run's marker exists."""
        return self._files.exists(self._path(f"{self.root}/{COMMITS}/{run_id}.json"))

    def _state(self) -> tuple[dict[str, dict[str, list]], list[str]]:
        """Live runs of each table, as {table: {run: [rows, largest id]}}, and all markers: metadata, not data."""
        versions = self._names(MANIFESTS)
        manifest = self._load(MANIFESTS, versions[-1]) if versions else {"live": {}, "markers": []}
        live, markers = manifest["live"], self._names(COMMITS)
        known = set(manifest["markers"])
        for run_id in markers:
            if run_id not in known:
                for table, entry in self._load(COMMITS, run_id).items():
                    live.setdefault(table, {})[run_id] = entry
        return live, markers

    def commits(self) -> DataFrame:
        """Live runs: run_id, table_name, rows, max_id."""
        rows = [(run, table, *entry) for table, runs in self._state()[0].items() for run, entry in runs.items()]
        return self.spark.createDataFrame(rows, _COMMIT_SCHEMA)

    def runs(self, table: str) -> list[str]:
        """Live runs of a table in order of their ids."""
        return sorted(self._state()[0].get(table, {}))

    def read_runs(self, table: str, runs: Iterable[str], schema: T.StructType | None = None) -> DataFrame:
        """Some runs of a table as one DataFrame, which stays the same whatever is committed later."""
        # From the table's folder down, so that runs with a folder for each key can be read together.
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*(self.run_path(table, r) for r in runs)).drop("run")

    def read_all(self, table: str, schema: T.StructType, exclude_run: str | None = None) -> DataFrame:
        """Every committed run of an appended table, optionally but one."""
        runs = [r for r in self.runs(table) if r != exclude_run]
        return self.read_runs(table, runs, schema) if runs else self.spark.createDataFrame([], schema)

    def max_id(self, table: str, exclude_run: str | None = None) -> int:
        """Largest ``id`` committed so far (0 if none), from the commit markers.

        A run that is being rewritten is left out, so a replay assigns the same
        ids again and never reads the folder it overwrites.
        """
        runs = self._state()[0].get(table, {})
        return max((top or 0 for run, (_, top) in runs.items() if run != exclude_run), default=0)

    def written_stats(self, table: str, run_id: str) -> tuple[int, int | None]:
        """Rows and largest ``id`` in one run's folder of a table, in one pass."""
        row = self.spark.read.parquet(self.run_path(table, run_id)).selectExpr("count(*)", "max(id)").first()
        return int(row[0]), row[1]

    def read_latest(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed run of a replaced table."""
        runs = self.runs(table)
        if not runs:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.read_runs(table, runs[-1:], schema)

    def compact(
        self, tables: dict[str, T.StructType], target_bytes: int = TARGET_BYTES, partition_by: list[str] | None = None
    ) -> dict[str, int]:
        """Merge the small runs of appended tables into files of about ``target_bytes``; how many runs each table had merged.

        Runs of that size or more stay as they are, so a run is rewritten a few
        times at most. Only the new manifest makes the merged files count: a
        compaction that stops before it, or that another one overtakes, changes
        no row. Runs that are committed meanwhile are not touched.
        """
        live, markers = self._state()
        versions = self._names(MANIFESTS)
        merged_id, merged = new_run_id(), {}
        for table, schema in tables.items():
            runs = live.get(table, {})
            sizes = {r: self._files.getContentSummary(self._path(self.run_path(table, r))).getLength() for r in runs}
            small = sorted(r for r, size in sizes.items() if size < target_bytes)
            if len(small) < 2:
                continue
            rows = self.read_runs(table, small, schema)
            if not partition_by:
                rows = rows.coalesce(-(-sum(sizes[r] for r in small) // target_bytes))
            self.write(rows, table, merged_id, partition_by)
            rows, top = self.written_stats(table, merged_id)
            if rows != (expected := sum(runs[r][0] for r in small)):
                raise RuntimeError(f"{table}: {rows} rows after merging {expected}")
            live[table] = {r: entry for r, entry in runs.items() if r not in small} | {merged_id: [rows, top]}
            merged[table] = len(small)
        if merged:
            self._publish(MANIFESTS, f"{int(versions[-1]) + 1 if versions else 1:012d}", {"live": live, "markers": markers})
        return merged
