"""Topic sources: message frames from a broker or from stored topic logs.

A message frame has the columns of Spark's Kafka source: ``topic``,
``partition``, ``offset``, ``timestamp``, ``key`` and ``value``.  Every decoder
and job downstream depends on that shape only, so the same code runs on a live
topic (``format("kafka")``) and on a stored log of messages (Parquet files of
message frames), in batch or as a stream.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import stream_files, table_path

MESSAGE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
)
MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")
MESSAGE_ID = ("topic", "partition", "offset")
# Start offsets are metadata: one entry per topic partition.
MAX_PARTITIONS = 100_000


def read_messages(
    spark: SparkSession, root: str, table: str, topics: list[str] | None = None
) -> DataFrame:
    """A stored topic log as a batch message frame, optionally of some topics.

    Decoding is CPU work done inside the scan's tasks.  When the stored log
    has fewer splits than the cluster has cores (a few large row groups), the
    messages are spread round-robin over the cores first; a log with more
    splits than cores, the normal case for large data, is read as it is.
    """
    df = spark.read.parquet(table_path(root, table))
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return spread_over_cores(df)


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` repartitioned round-robin when it has fewer partitions than cores."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) read the log as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def stream_messages(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored topic log folder as a streaming message frame.

    New files appearing in ``folder`` become new messages; the file source
    records which files each micro-batch read in the query's checkpoint.
    ``file_glob`` names one log, stored as a file or as a folder of files, or is
    a pattern for file names.
    """
    df = stream_files(spark, MESSAGE_SCHEMA, folder, file_glob, max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df


def kafka_messages(
    spark: SparkSession,
    topics: list[str],
    options: Mapping[str, str],
    starting_offsets: str | Mapping = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """A live topic as a message frame (needs the Kafka connector on the classpath).

    ``options`` are passed through as ``kafka.*`` client properties and are
    never logged.  ``starting_offsets`` is ``earliest``, ``latest`` or a
    per-partition mapping as in :func:`offsets_json`.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("subscribe", ",".join(topics))
    for k, v in options.items():
        reader = reader.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
    if not isinstance(starting_offsets, str):
        starting_offsets = offsets_json(starting_offsets)
    reader = reader.option("startingOffsets", starting_offsets)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def one_per_offset(df: DataFrame) -> DataFrame:
    """Keep one row per message: replayed copies share (topic, partition, offset)."""
    return df.dropDuplicates(list(MESSAGE_ID))


def recorded_end_offsets(messages: DataFrame, cut: Column) -> DataFrame:
    """Per (topic, partition): one past the greatest offset appended before ``cut``.

    A partition with no message before ``cut`` records 0.  This is what a job
    stopped at ``cut`` would have committed as its next offsets.
    """
    return messages.groupBy("topic", "partition").agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") < cut, F.col("offset"))) + 1, F.lit(0)
        ).cast("bigint").alias("start_offset")
    )


def offsets_json(offsets: Mapping) -> str:
    """Per-partition start offsets as the Kafka source's JSON option."""
    return json.dumps(
        {t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()}
    )


def collect_offsets(starts: DataFrame) -> dict[str, dict[int, int]]:
    """Bring a (topic, partition, start_offset) table to the driver.

    It holds one row per topic partition, a number fixed by the topic's
    configuration, not by its data volume; the bound is checked.
    """
    rows = starts.limit(MAX_PARTITIONS + 1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError("more topic partitions than start offsets can describe")
    out: dict[str, dict[int, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["start_offset"])
    return out


# Above this many partitions, start offsets are joined instead of written as one condition.
INLINE_PARTITIONS = 64


def from_offsets(messages: DataFrame, starts: Mapping | str) -> DataFrame:
    """Messages at or after their partition's start offset.

    ``starts`` is ``"earliest"`` (every retained message), ``"latest"`` (no
    stored message: only what arrives later) or ``{topic: {partition: offset}}``.
    For a few partitions the condition is on the bare ``topic``, ``partition``
    and ``offset`` columns, so a Parquet scan skips row groups before the
    start; for many, the offsets form a table (one row per partition, at most
    ``MAX_PARTITIONS``) broadcast into the scan's tasks.  A partition absent
    from the mapping is read from its earliest offset.
    """
    if starts == "earliest":
        return messages
    if starts == "latest":
        return messages.where(F.lit(False))
    pairs = [(t, int(p), int(o)) for t, parts in starts.items() for p, o in parts.items()]
    if not pairs:
        return messages
    if len(pairs) > MAX_PARTITIONS:
        raise ValueError("more topic partitions than start offsets can describe")
    if len(pairs) > INLINE_PARTITIONS:
        table = messages.sparkSession.createDataFrame(
            pairs, "_s_topic STRING, _s_partition INT, _s_offset BIGINT"
        )
        on = (F.col("topic") == F.col("_s_topic")) & (F.col("partition") == F.col("_s_partition"))
        joined = messages.join(F.broadcast(table), on, "left")
        return joined.where(F.col("_s_offset").isNull() | (F.col("offset") >= F.col("_s_offset"))).drop(
            "_s_topic", "_s_partition", "_s_offset"
        )
    cond = None
    listed = None
    for topic, partition, offset in pairs:
        pair = (F.col("topic") == topic) & (F.col("partition") == partition)
        c = pair & (F.col("offset") >= offset)
        cond = c if cond is None else cond | c
        listed = pair if listed is None else listed | pair
    return messages.where(cond | ~listed)
