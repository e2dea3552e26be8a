"""Session settings and shared working folders.

All time logic in the library is defined in UTC (window bounds, days and
hours of timestamps), so jobs pin the session time zone.  Files that a job
writes as part of its own work (stream checkpoints, sink folders, lineage
cuts) go under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
BATCH_BYTES = 8 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone of every job's time logic."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def bound_batches(spark: SparkSession) -> SparkSession:
    """Hand Python workers at most BATCH_BYTES of rows at once, unless the session has a limit of its own.

    By default they get 10,000 rows.  Of long texts that is tens of megabytes,
    which each worker and its executor hold several times over.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; a job that must write and the setting is
    absent fails rather than falling back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write checkpoints or "
            "sink files need a shared folder"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tidepool/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write ``df`` once as a table under the shared folder and read it back.

    Operators that read their input several times (an aggregate and a join
    back, a window per chunk) start from the staged table, so the work that
    produced the input (scan, decode, deduplication) runs once, and a lost
    executor re-reads the table instead of recomputing that lineage.
    Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    path = run_dir(df.sparkSession, f"stage-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables written in full directly under ``path``; none if it does not exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    inside = [entry.getPath() for entry in store.listStatus(folder) if entry.isDirectory()]
    return [p.getName() for p in inside if store.exists(hadoop.Path(p, "_SUCCESS"))]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read table ``name`` (Parquet) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_files(spark: SparkSession, schema, folder: str, named: str | None = None, at_once: int | None = None):
    """Parquet files that appear under ``folder`` as a stream, at most ``at_once`` of them in a batch.

    ``named`` is the name of a table, which may be one file or a folder of files,
    or a pattern for the names of files at any depth.
    """
    reader = spark.readStream.schema(schema)
    if at_once:
        reader = reader.option("maxFilesPerTrigger", at_once)
    if named and not set(named) & set("*?[{\\"):
        # Spark streams a single file only if its path is a pattern.
        return reader.parquet(f"{folder.rstrip('/')}/[{named[0]}]{named[1:]}")
    return (reader.option("pathGlobFilter", named) if named else reader).parquet(folder)
