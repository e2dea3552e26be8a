"""Topic sinks: append encoded messages to a topic.

An output message is (``topic``, ``key``, ``value``) plus the id of the source
message it came from (``src_topic``, ``src_partition``, ``src_offset``), which
travels as message headers on a live broker.  Without a broker the messages
are stored as a topic log folder of Parquet files through Spark's file sink,
which publishes every micro-batch exactly once; the stored log reads back as
a message frame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming import runner
from tidepool.streaming.once import run_once_per_message

OUTPUT_SCHEMA = "topic STRING, key STRING, value STRING, src_topic STRING, src_partition INT, src_offset BIGINT"


def output_messages(df: DataFrame, topic: str, value: Column, key: Column | None = None,
                    with_source: bool = True) -> DataFrame:
    """Shape rows as output messages for ``topic``."""
    src = [F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
           F.col("offset").alias("src_offset")] if with_source else [
        F.lit(None).cast("string").alias("src_topic"), F.lit(None).cast("int").alias("src_partition"),
        F.lit(None).cast("bigint").alias("src_offset")]
    return df.select(
        F.lit(topic).alias("topic"),
        (key if key is not None else F.lit(None).cast("string")).alias("key"),
        value.alias("value"),
        *src,
    )


def stream_to_topic(
    messages: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    trigger: str = runner.AVAILABLE_NOW,
    output_mode: str = "append",
):
    """Append a stream of output messages to a stored topic folder or to Kafka.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and client settings,
    never logged) the messages go to the broker, the source id as headers;
    otherwise to ``folder``.
    """
    if kafka_options:
        headers = F.array(
            F.struct(F.lit("src_topic").alias("key"), F.col("src_topic").cast("binary").alias("value")),
            F.struct(F.lit("src_partition").alias("key"), F.col("src_partition").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("src_offset").alias("key"), F.col("src_offset").cast("string").cast("binary").alias("value")),
        )
        out = messages.select("topic", "key", "value", headers.alias("headers"))
        return runner.run(out, checkpoint, sink="kafka", options=dict(kafka_options), trigger=trigger,
                          output_mode=output_mode)
    return runner.run(messages, checkpoint, sink="parquet", path=folder, trigger=trigger, output_mode=output_mode)


def relay_to_topic(
    rows: DataFrame,
    topic: str,
    value: Column,
    checkpoint: str,
    folder: str,
    trigger: str = runner.AVAILABLE_NOW,
):
    """Relay each message of a stream once to a stored topic folder, with its source id."""

    def _append(batch: DataFrame, batch_id: int) -> None:
        output_messages(batch, topic, value).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return run_once_per_message(rows, checkpoint, _append, trigger)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The messages committed to a stored topic folder."""
    columns = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
    return spark.read.schema(OUTPUT_SCHEMA).parquet(folder).select(*columns)
