"""Jobs over the CSV topics and audits of stored topic logs.

``check_topic`` carries one-field service-check messages, ``person_csv_topic``
person events as CSV lines.  Audits read all stored topic logs together and
check them per partition: offsets, gaps, replays and broker-time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.csv_codec import csv_quote, decode_csv_lenient, first_csv_field
from tidepool.functions.json_codec import json_encode
from tidepool.functions.layout import PERSON
from tidepool.functions.values import event_time_or_epoch
from tidepool.operators.sequence import previous_value
from tidepool.operators.windows import window_counts
from tidepool.session import use_utc
from tidepool.sources.topics import MESSAGE_ID, one_per_offset, read_messages

CHECK_TABLE = "check_topic"
CSV_PERSON_TABLE = "person_csv_topic"
TOPIC_TABLES = ("person_topic", "person_csv_topic", "check_topic")
DECODED_COLUMNS = [*MESSAGE_ID, *[f.name for f in PERSON]]


# --- service checks ---------------------------------------------------------------


def check_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every service-check message once, NULL and empty values dropped, with ``msg``."""
    use_utc(spark)
    msgs = read_messages(spark, root, CHECK_TABLE)
    msgs = msgs.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return one_per_offset(msgs.select(*MESSAGE_ID, "timestamp", "value")).withColumn(
        "msg", first_csv_field(F.col("value"))
    )


def raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every service-check message once, its value exactly as stored."""
    use_utc(spark)
    return one_per_offset(read_messages(spark, root, CHECK_TABLE).select(*MESSAGE_ID, "value"))


def relay_values(msgs: DataFrame) -> DataFrame:
    """The relayed message: ``msg`` written back as a one-field CSV line."""
    return msgs.select(*MESSAGE_ID, "msg", csv_quote_one(F.col("msg")).alias("value"))


def csv_quote_one(msg):
    """A one-field CSV line; empty text stays empty (it is the whole line)."""
    return F.when(msg == "", F.lit("")).otherwise(csv_quote(msg))


def csv_message_relay_batch(spark: SparkSession, root: str) -> DataFrame:
    """The relay's output as one batch: (source id, msg, CSV value)."""
    return relay_values(check_messages(spark, root))


def service_check_gaps(spark: SparkSession, root: str, chunk_seconds: int | None = None) -> DataFrame:
    """Per service: checks, first and last arrival, and the longest silence.

    Consecutive arrivals are paired per service in chunks of broker time
    sized from the data (or of ``chunk_seconds``), so a service with a large
    share of the checks is spread over many tasks.
    """
    from tidepool.operators.sequence import time_chunks
    from tidepool.session import stage

    msgs = check_messages(spark, root)
    svc = F.lower(F.regexp_replace("msg", r"^\s+|\s+$", ""))
    rows = stage(msgs.select(svc.alias("service"), "timestamp", *MESSAGE_ID), "service_check_gaps")
    chunk = time_chunks(rows, ["service"], "timestamp") if chunk_seconds is None else (
        F.floor(F.unix_seconds("timestamp") / F.lit(chunk_seconds)).cast("bigint"))
    rows = previous_value(rows, ["service"], ["timestamp", "partition", "offset"], "timestamp", chunk, "prev_ts",
                          stage_input=False)
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    return rows.groupBy("service").agg(
        F.count(F.lit(1)).alias("checks"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.max(gap), F.lit(0.0)).alias("max_gap_s"),
    )


def archive_rows(msgs: DataFrame, *first: Column) -> DataFrame:
    """Archive rows: content and the UTC day and hour folders of the broker time, after the columns in ``first``."""
    return msgs.select(
        *first,
        F.col("msg").alias("content"),
        F.date_format("timestamp", "yyyy-MM-dd").alias("dt"),
        F.date_format("timestamp", "HH").alias("h"),
    )


# --- CSV person events ----------------------------------------------------------


def csv_persons(spark: SparkSession, root: str, skip_comments: bool = False) -> DataFrame:
    """Decoded CSV person messages with message columns (replays kept)."""
    use_utc(spark)
    msgs = read_messages(spark, root, CSV_PERSON_TABLE)
    return decode_csv_lenient(msgs, PERSON, skip_comments=skip_comments)


def csv_decode_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Decode every CSV person message by field position, one row per message."""
    return one_per_offset(csv_persons(spark, root).select(*DECODED_COLUMNS))


def csv_skip_comments(spark: SparkSession, root: str) -> DataFrame:
    """Decode CSV person messages, dropping lines whose first character is ``#``."""
    return one_per_offset(csv_persons(spark, root, skip_comments=True).select(*DECODED_COLUMNS))


def csv_to_json_batch(spark: SparkSession, root: str) -> DataFrame:
    """CSV person messages re-encoded as JSON objects, as one batch."""
    rows = csv_skip_comments(spark, root)
    return rows.select(*MESSAGE_ID, json_encode(PERSON).alias("value"))


def window_counts_csv_batch(spark: SparkSession, root: str) -> DataFrame:
    """Counts per gender in closed 30-second windows of CSV person events."""
    rows = one_per_offset(csv_persons(spark, root, skip_comments=True).select(*MESSAGE_ID, "id", "gender", "log_time"))
    rows = rows.withColumn("row1_time", event_time_or_epoch(F.col("log_time")))
    return window_counts(rows, "row1_time", "30 seconds", ["gender"], "id").select(
        "window_start", "window_end", "cnt", "gender"
    )


# --- audits of stored topic logs ------------------------------------------------------


def all_messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    frames = [read_messages(spark, root, t).select("topic", "partition", "offset", "timestamp", "key", "value")
              for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, frames)


def topic_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages, NULL values and payload bytes per topic and broker minute."""
    msgs = all_messages(spark, root).select(
        *MESSAGE_ID,
        "timestamp",
        F.col("value").isNull().alias("_null"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
    )
    msgs = one_per_offset(msgs)
    return msgs.groupBy("topic", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_null"), 1)).alias("null_values"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )


def partition_offset_audit(spark: SparkSession, root: str, offset_chunk: int = 1 << 16) -> DataFrame:
    """Per topic partition: rows, messages, replays, offset range and gaps,
    conflicting copies, broker-time span and out-of-order messages.

    Copies of an offset are compared by two independent 64- and 32-bit hashes
    of the whole row, so the per-offset step never shuffles message values.
    """
    rows = all_messages(spark, root)
    # Hashes skip NULLs, so whether a column is NULL is hashed too.
    compared = ["timestamp", "key", "value", F.isnull("key"), F.isnull("value")]
    h1, h2 = F.xxhash64(*compared), F.hash(*compared)
    per_offset = rows.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_copies"),
        ((F.min(h1) != F.max(h1)) | (F.min(h2) != F.max(h2))).alias("_conflict"),
        F.min("timestamp").alias("timestamp"),
    )
    chunk = F.floor(F.col("offset") / F.lit(offset_chunk)).cast("bigint")
    ordered = previous_value(per_offset, ["topic", "partition"], ["offset"], "timestamp", chunk, "_prev_ts")
    return ordered.groupBy("topic", "partition").agg(
        F.sum("_copies").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("replayed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count(F.when(F.col("_conflict"), 1)).alias("conflicts"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("timestamp") < F.col("_prev_ts"), 1)).alias("out_of_order"),
    )


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Service-check messages once, NULL and empty values dropped (first CSV field is
# computed by the job; these queries cover the parts that do not need it).
RAW_MESSAGES_SQL = 'SELECT DISTINCT topic, "partition", "offset", value FROM check_topic'

# Messages, NULL values and bytes per topic and minute.
TOPIC_THROUGHPUT_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM (
    SELECT topic, "partition", "offset", "timestamp", value FROM person_topic UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value FROM person_csv_topic UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value FROM check_topic)
)
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS bytes
FROM m GROUP BY 1, 2
"""

# Per-partition audit of the three stored topic logs.
PARTITION_OFFSET_AUDIT_SQL = """
WITH a AS (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM person_topic UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM person_csv_topic UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM check_topic
), o AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         count(DISTINCT ("timestamp", key, value)) AS versions, min("timestamp") AS ts
  FROM a GROUP BY ALL
), l AS (
  SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM o
)
SELECT topic, "partition", sum(copies)::BIGINT AS rows_read, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS replayed, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE versions > 1) AS conflicts, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE ts < prev_ts) AS out_of_order
FROM l GROUP BY ALL
"""

# Service-check messages once, with msg = the first CSV field.
CHECK_MESSAGES_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM check_topic
           WHERE value IS NOT NULL AND value <> ''),
f AS (
  SELECT *, CASE WHEN starts_with(value, '"')
                 THEN replace(regexp_extract(value, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                 ELSE regexp_extract(value, '^([^,]*)', 1) END AS first_field
  FROM m
), checks AS (SELECT *, nullif(first_field, '') AS msg FROM f)
"""

# Printed service-check messages.
CSV_MESSAGE_CONSOLE_SQL = CHECK_MESSAGES_SQL + 'SELECT topic, "partition", "offset", msg FROM checks'

# Relayed service-check messages with their one-field CSV line.
CSV_MESSAGE_RELAY_SQL = CHECK_MESSAGES_SQL + r"""
SELECT topic, "partition", "offset", msg,
       CASE WHEN msg IS NULL THEN ''
            WHEN regexp_matches(msg, '[,"\r\n]|^\s|\s$') THEN '"' || replace(msg, '"', '""') || '"'
            ELSE msg END AS value
FROM checks
"""

# Service-check messages with the owner and note in force when they arrived.
SERVICE_CHECK_ENRICHED_SQL = CHECK_MESSAGES_SQL + r"""
, cells AS (SELECT DISTINCT * FROM wide_cells WHERE family = 'meta' AND qualifier IN ('owner', 'note')),
seen AS (SELECT topic, "partition", "offset", qualifier, kind, version_ms, c.value AS v
         FROM checks JOIN cells c ON rowkey = msg AND version_ms * 1000 <= epoch_us("timestamp")),
gone AS (SELECT topic, "partition", "offset", qualifier, max(version_ms) AS d FROM seen WHERE kind = 'delete' GROUP BY ALL),
live AS (SELECT s.* FROM seen s LEFT JOIN gone USING (topic, "partition", "offset", qualifier)
         WHERE kind = 'put' AND (d IS NULL OR version_ms > d)),
best AS (SELECT topic, "partition", "offset", qualifier, v FROM live
         QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset", qualifier ORDER BY version_ms DESC, v DESC NULLS LAST) = 1)
SELECT topic, "partition", "offset", msg, o.v AS owner, n.v AS note FROM checks
LEFT JOIN (SELECT * FROM best WHERE qualifier = 'owner') o USING (topic, "partition", "offset")
LEFT JOIN (SELECT * FROM best WHERE qualifier = 'note') n USING (topic, "partition", "offset")
"""

# The wide-column table after upserting every message under itself.
MESSAGE_WIDE_COLUMN_SQL = CHECK_MESSAGES_SQL + r"""
SELECT DISTINCT msg AS rowkey, {'c1': msg} AS cf FROM checks WHERE msg IS NOT NULL
"""

# Archived service checks with day and hour folders.
PARTITIONED_CSV_ARCHIVE_SQL = CHECK_MESSAGES_SQL + r"""
SELECT msg AS content, strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt,
       strftime(timezone('UTC', "timestamp"), '%H') AS h
FROM checks
"""

# Per-service check counts and longest silence.
SERVICE_CHECK_GAPS_SQL = CHECK_MESSAGES_SQL + r"""
, s AS (SELECT lower(regexp_replace(msg, '^\s+|\s+$', '', 'g')) AS service, "timestamp", "partition", "offset" FROM checks),
g AS (SELECT *, lag("timestamp") OVER (PARTITION BY service ORDER BY "timestamp", "partition", "offset") AS prev FROM s)
SELECT service, count(*) AS checks, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       coalesce(max(date_diff('microsecond', prev, "timestamp") / 1e6), 0.0) AS max_gap_s
FROM g GROUP BY service
"""

# CSV person messages decoded by position (comment lines kept or dropped).
_CSV_PERSONS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM person_csv_topic
           WHERE value IS NOT NULL AND value <> '' {comments}),
parts AS (
  SELECT *, regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"?|[^,"]*[^,]*)', 1) AS raw FROM m
),
f AS (
  SELECT topic, "partition", "offset",
    list_transform(raw, lambda x: nullif(CASE WHEN starts_with(x, '"')
                                          THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                                          ELSE x END, '')) AS v
  FROM parts
)
SELECT topic, "partition", "offset", v[1] AS id, v[2] AS name, v[3] AS gender,
       CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+') THEN TRY_CAST(v[4] AS INTEGER) END AS age,
       v[5] AS address,
       CASE WHEN regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(v[6] AS TIMESTAMP) END AS log_time
FROM f
"""
CSV_DECODE_LENIENT_SQL = _CSV_PERSONS_SQL.replace("{comments}", "")
CSV_SKIP_COMMENTS_SQL = _CSV_PERSONS_SQL.replace("{comments}", "AND NOT starts_with(value, '#')")

# Closed 30-second window counts of CSV person events, comments skipped.
CSV_WINDOW_COUNTS_SQL = "WITH persons AS (SELECT *, coalesce(log_time, TIMESTAMP '1970-01-01') AS row1_time FROM (" + \
    CSV_SKIP_COMMENTS_SQL + r""")), counted AS (
  SELECT time_bucket(INTERVAL 30 SECOND, row1_time, TIMESTAMP '1970-01-01') AS window_start, count(id) AS cnt, gender
  FROM persons GROUP BY 1, gender
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, cnt, gender FROM counted
WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
"""
