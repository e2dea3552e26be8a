"""Streaming jobs over the CSV topics: relays, console prints, archives, upserts.

Service-check messages and CSV person events are read from the earliest
offset of a stored topic folder.  Relays, consoles and archives handle each
message once, however late it comes; upserts are safe to repeat and need no
deduplication.  Jobs take a ``trigger``: by default they read what is there and
stop, with an interval they keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.csv_codec import csv_encode, decode_csv_lenient, first_csv_field
from tidepool.functions.json_codec import json_encode
from tidepool.functions.layout import PERSON, WINDOW_COUNT
from tidepool.functions.values import event_time_or_epoch
from tidepool.jobs.person_streams import read_window_topic, stream_event_time, window_count_stream
from tidepool.jobs.topics import archive_rows, csv_quote_one
from tidepool.operators.as_of import as_of_join
from tidepool.session import read_table, run_dir, use_utc
from tidepool.sinks.console import print_rows
from tidepool.sinks.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from tidepool.sinks.keyed import read_wide_table, upsert_wide_cells
from tidepool.sinks.topic import output_messages, read_topic_folder, relay_to_topic, stream_to_topic
from tidepool.sources.topics import MESSAGE_ID, stream_messages
from tidepool.sources.wide_column import history
from tidepool.streaming import runner
from tidepool.streaming.once import run_once_per_message

CHECK_FILE = "check_topic.parquet"
CSV_PERSON_FILE = "person_csv_topic.parquet"
MESSAGE_FAMILIES = {"cf": ("c1",)}


def check_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Service-check messages with ``msg``; NULL and empty values dropped."""
    msgs = stream_messages(spark, folder, CHECK_FILE)
    msgs = msgs.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return msgs.withColumn("msg", first_csv_field(F.col("value")))


def _printed(spark: SparkSession, base: str, rows: DataFrame, prefix: str, schema: str, trigger: str) -> DataFrame:
    """Print every micro-batch of ``rows`` and keep it, then return what was printed."""

    def _print_and_keep(batch: DataFrame, batch_id: int) -> None:
        print_rows(batch, prefix=prefix)
        batch.write.mode("overwrite").parquet(f"{base}/printed/batch={batch_id}")

    run_once_per_message(rows, f"{base}/checkpoint", _print_and_keep, trigger)
    cols = [c.split()[0] for c in schema.split(",")]
    try:
        return spark.read.schema(schema + ", batch BIGINT").parquet(f"{base}/printed").select(*cols)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def raw_message_console(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Print each service-check message as one unparsed string."""
    use_utc(spark)
    base = run_dir(spark, "raw_message_console")
    rows = stream_messages(spark, root, CHECK_FILE).select(*MESSAGE_ID, "value")
    return _printed(spark, base, rows, "raw ", "topic STRING, partition INT, offset BIGINT, value STRING", trigger)


def csv_message_console(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Print the one-field CSV service-check messages from the earliest offset."""
    use_utc(spark)
    base = run_dir(spark, "csv_message_console")
    rows = check_stream(spark, root).select(*MESSAGE_ID, "msg")
    return _printed(spark, base, rows, "msg ", "topic STRING, partition INT, offset BIGINT, msg STRING", trigger)


def csv_message_relay(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Relay one-field CSV service-check messages to another CSV topic."""
    use_utc(spark)
    base = run_dir(spark, "csv_message_relay")
    rows = check_stream(spark, root)
    relay_to_topic(rows, "service.check.relay", csv_quote_one(F.col("msg")), f"{base}/checkpoint", f"{base}/out", trigger)
    out = read_topic_folder(spark, f"{base}/out")
    return out.select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"), first_csv_field(F.col("value")).alias("msg"), "value",
    )


def message_wide_column_upsert(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Upsert every service-check message into a wide-column table keyed by itself.

    Each micro-batch is upserted through ``foreachBatch``; the broker time is
    the cell version, so replays write cells that resolve to the same table.
    """
    use_utc(spark)
    base = run_dir(spark, "message_wide_column_upsert")
    rows = check_stream(spark, root).select(
        F.col("msg").alias("rowkey"), F.struct(F.col("msg").alias("c1")).alias("cf"),
        F.unix_micros("timestamp").alias("_version"),
    )

    def _upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_wide_cells(batch, f"{base}/table", "rowkey", MESSAGE_FAMILIES, "_version")

    runner.run(rows, f"{base}/checkpoint", sink="foreach_batch", foreach_batch=_upsert, trigger=trigger)
    return read_wide_table(spark, f"{base}/table", MESSAGE_FAMILIES)


def service_check_enriched(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Each service-check message with the owner and note that its service had when the message arrived.

    Every micro-batch is joined with the cells as of each message's broker time,
    so cells written later never change a row.
    """
    use_utc(spark)
    base = run_dir(spark, "service_check_enriched")
    rows = check_stream(spark, root).select(*MESSAGE_ID, "timestamp", "msg")
    cells = read_table(spark, root, "wide_cells")

    def _enrich(batch: DataFrame, batch_id: int) -> None:
        changes = history(cells, "meta", ("owner", "note")).withColumnsRenamed({"rowkey": "msg", "at": "timestamp"})
        named = changes.join(batch.select("msg").distinct(), "msg", "left_semi")
        found = as_of_join(batch, named, "msg", "timestamp", "owner", "note")
        found.select(*MESSAGE_ID, "msg", F.col("owner.v").alias("owner"), F.col("note.v").alias("note")).write.mode(
            "overwrite").parquet(f"{base}/out/batch={batch_id}")

    run_once_per_message(rows, f"{base}/checkpoint", _enrich, trigger)
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, msg STRING, owner STRING, note STRING, batch BIGINT").parquet(
        f"{base}/out").drop("batch")


def partitioned_csv_archive(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Archive service-check messages as CSV files under dt=/h= of broker time."""
    use_utc(spark)
    base = run_dir(spark, "partitioned_csv_archive")

    def _archive(batch: DataFrame, batch_id: int) -> None:
        # Each batch has its own folder under its hour, which a repeated batch replaces.
        # The offset stands beside the content: alone in its line, a NULL would be a blank line, which readers skip.
        rows = archive_rows(batch, F.col("offset").alias("id")).withColumn("batch", F.lit(batch_id))
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS).partitionBy("dt", "h", "batch").csv(f"{base}/out")

    run_once_per_message(check_stream(spark, root), f"{base}/checkpoint", _archive, trigger)
    return spark.read.options(**CSV_READ_OPTIONS).schema("id BIGINT, content STRING, dt STRING, h STRING, batch BIGINT").csv(
        f"{base}/out").select("content", "dt", "h")


def csv_person_stream(spark: SparkSession, folder: str, watermark: bool = True) -> DataFrame:
    """CSV person messages, comments skipped, decoded by position; replayed copies are kept."""
    msgs = stream_messages(spark, folder, CSV_PERSON_FILE)
    rows = decode_csv_lenient(msgs, PERSON, skip_comments=True)
    rows = rows.withColumn("row1_time", event_time_or_epoch(F.col("log_time")))
    return rows.withColumn("event_time", stream_event_time()).withWatermark("event_time", "1 second") if watermark else rows


def csv_to_json_transcode(spark: SparkSession, root: str, trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Relay CSV person messages to a JSON topic, re-encoded row by row."""
    use_utc(spark)
    base = run_dir(spark, "csv_to_json_transcode")
    rows = csv_person_stream(spark, root, watermark=False)
    relay_to_topic(rows, "persons.json", json_encode(PERSON), f"{base}/checkpoint", f"{base}/out", trigger)
    out = read_topic_folder(spark, f"{base}/out")
    return out.select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"), "value",
    )


def window_counts_csv_comments(spark: SparkSession, root: str) -> DataFrame:
    """30 s window counts of CSV person events with comment lines, to a CSV topic."""
    use_utc(spark)
    base = run_dir(spark, "window_counts_csv_comments")
    counts = window_count_stream(csv_person_stream(spark, root))
    messages = output_messages(counts, "persons.csv.window_counts", csv_encode(WINDOW_COUNT), with_source=False)
    stream_to_topic(messages, f"{base}/checkpoint", f"{base}/out")
    return read_window_topic(spark, f"{base}/out")
