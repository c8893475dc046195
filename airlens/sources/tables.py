"""Scans of the stored tables, always with a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan either raw table, ``raw_air_quality`` or ``raw_weather``."""
    if table not in ("raw_air_quality", "raw_weather"):
        raise ValueError(f"not a raw table: {table}")
    return read_table(spark, location, table)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``. When a session has
    none, a folder under the SQL warehouse is used and set as the checkpoint
    folder, so that ``checkpoint()`` works too.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = f"{warehouse.rstrip('/')}/_airlens_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a folder: the session's, else one under the warehouse."""
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/airlens/{job}-{uuid.uuid4().hex}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder, or over a single stored file.

    File streams watch folders; a single file is streamed as its parent folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
