"""Jobs over the person-event topics (JSON on ``persons.raw``/``persons.checked``).

Every job reads a stored topic log under ``root`` and returns a DataFrame.
Messages are decoded first and projected to the columns a job needs, and only
then made unique by (topic, partition, offset): the shuffle that removes
replayed copies carries small decoded rows, not multi-kilobyte raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.csv_codec import csv_encode
from tidepool.functions.json_codec import (
    decode_json_lenient,
    decode_json_strict,
    json_encode,
    json_fields,
    quarantine_reasons,
)
from tidepool.functions.layout import PERSON
from tidepool.functions.values import event_time_or_epoch, millis_between
from tidepool.operators.arrival import arrival_watermark, batch_watermark
from tidepool.operators.windows import closed_windows, window_aggregate, window_counts
from tidepool.session import stage, use_utc
from tidepool.sources.topics import MESSAGE_ID, one_per_offset, read_messages

PERSON_TABLE = "person_topic"
RAW_TOPIC = "persons.raw"
CHECKED_TOPIC = "persons.checked"
PERSON_COLUMNS = [f.name for f in PERSON]
DECODED_COLUMNS = [*MESSAGE_ID, *PERSON_COLUMNS]
WINDOW_COLUMNS = ["window_start", "window_end", "cnt", "gender"]


def person_messages(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, root, PERSON_TABLE, topics)


def lenient_persons(spark: SparkSession, root: str, topics: list[str] | None = (RAW_TOPIC,)) -> DataFrame:
    """Leniently decoded person messages with their message columns (replays kept)."""
    msgs = person_messages(spark, root, list(topics) if topics else None)
    return decode_json_lenient(msgs, PERSON)


def strict_persons(spark: SparkSession, root: str, topics: list[str] = (CHECKED_TOPIC,)) -> DataFrame:
    """Strictly decoded person messages; evaluating it fails on any bad message."""
    msgs = person_messages(spark, root, list(topics))
    return decode_json_strict(msgs, PERSON)


def unique_persons(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Project decoded rows to ``columns`` (plus the message id) and drop replays."""
    cols = list(dict.fromkeys([*MESSAGE_ID, *columns]))
    return one_per_offset(decoded.select(*cols))


# --- decoders and encoders -------------------------------------------------


def json_decode_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Decode every person message leniently: one typed row per decodable message."""
    return unique_persons(lenient_persons(spark, root, None), DECODED_COLUMNS)


def json_decode_strict(spark: SparkSession, root: str, topic: str = CHECKED_TOPIC) -> DataFrame:
    """Decode the validated topic strictly; any bad message fails the job."""
    return unique_persons(strict_persons(spark, root, [topic]), DECODED_COLUMNS)


def csv_encode_persons(spark: SparkSession, root: str) -> DataFrame:
    """Encode decoded ``persons.checked`` rows as one CSV message each."""
    rows = unique_persons(lenient_persons(spark, root, [CHECKED_TOPIC]), DECODED_COLUMNS)
    return rows.select(*MESSAGE_ID, csv_encode(PERSON).alias("value"))


def json_encode_persons(spark: SparkSession, root: str) -> DataFrame:
    """Encode decoded ``persons.checked`` rows as one JSON object message each."""
    rows = unique_persons(lenient_persons(spark, root, [CHECKED_TOPIC]), DECODED_COLUMNS)
    return rows.select(*MESSAGE_ID, json_encode(PERSON).alias("value"))


def quarantine(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Every ``persons.raw`` message with the first strict rule it breaks.

    ``reason`` is NULL for a message that passes strict decoding.  A job that
    needs few ``columns`` (besides the message id) names them, so that raw
    messages aren't shuffled to drop replays.
    """
    msgs = person_messages(spark, root, [RAW_TOPIC])
    if columns is not None:
        return unique_persons(quarantine_reasons(msgs, PERSON), columns)
    return quarantine_reasons(one_per_offset(msgs), PERSON)


def decode_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of rejected raw messages per reason, with the hour's total."""
    tagged = quarantine(spark, root, ["timestamp", "reason"]).select(
        F.date_trunc("hour", "timestamp").alias("hour"), "reason"
    )
    per_reason = tagged.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("cnt"))
    # A window over the few counts; joining them with their totals would decode every message twice.
    total = F.sum("cnt").over(Window.partitionBy("hour"))
    return per_reason.select("hour", "reason", "cnt", total.alias("total")).where("hour IS NOT NULL AND reason IS NOT NULL")


# --- windows ----------------------------------------------------------------


def _window_input(decoded: DataFrame) -> DataFrame:
    rows = unique_persons(decoded, ["id", "gender", "log_time"])
    return rows.withColumn("row1_time", event_time_or_epoch(F.col("log_time")))


def gender_window_counts(decoded: DataFrame, size: str = "30 seconds", slide: str | None = None,
                         delay: str | None = "1 second") -> DataFrame:
    """Count non-NULL ids per (window, gender) over decoded person rows.

    Closed windows only (end at or before the greatest event time minus
    ``delay``); ``delay=None`` keeps all windows.
    """
    counted = window_counts(
        _window_input(decoded), "row1_time", size, ["gender"], "id", delay=delay, slide=slide
    )
    return counted.select(*WINDOW_COLUMNS)


def window_counts_json_batch(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's final result computed as one batch over the stored log."""
    return gender_window_counts(lenient_persons(spark, root))


def window_counts_json_strict_batch(spark: SparkSession, root: str, size: str = "30 seconds") -> DataFrame:
    """Window counts over strictly decoded ``persons.checked``, as one batch."""
    return gender_window_counts(strict_persons(spark, root), size=size)


def hourly_counts_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Counts per gender in one-hour windows over the whole log, open windows included."""
    rows = _window_input(lenient_persons(spark, root))
    agg = window_aggregate(
        rows,
        "row1_time",
        "1 hour",
        ["gender"],
        [F.count("id").alias("cnt"), F.count(F.lit(1)).alias("messages")],
        track_max=False,
    )
    return agg.select("window_start", "window_end", "gender", "cnt", "messages")


def sliding_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per gender in five-minute windows advancing every minute, closed only."""
    return gender_window_counts(lenient_persons(spark, root), size="5 minutes", slide="1 minute")


def distinct_persons_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons and messages per gender in closed 30-second windows."""
    rows = _window_input(lenient_persons(spark, root))
    agg = window_aggregate(
        rows,
        "row1_time",
        "30 seconds",
        ["gender"],
        [F.count_distinct("id").alias("persons"), F.count(F.lit(1)).alias("messages")],
    )
    return closed_windows(agg, "1 second").select(
        "window_start", "window_end", "gender", "persons", "messages"
    )


def _arrival_rows(spark: SparkSession, root: str) -> DataFrame:
    decoded = lenient_persons(spark, root)
    rows = unique_persons(decoded, ["timestamp", "id", "gender", "log_time"])
    rows = rows.withColumn("row1_time", event_time_or_epoch(F.col("log_time")))
    rows = arrival_watermark(rows, "row1_time", "1 second")
    w_end = F.window("row1_time", "30 seconds").end
    return rows.withColumn("_late", F.coalesce(w_end <= F.col("watermark"), F.lit(False)))


def late_drop_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship counts where a message is dropped once its window closed before it arrived."""
    rows = _arrival_rows(spark, root)
    agg = window_aggregate(
        rows,
        "row1_time",
        "30 seconds",
        ["gender"],
        [
            F.count(F.when(~F.col("_late"), F.col("id"))).alias("cnt"),
            F.count(F.when(~F.col("_late"), F.lit(1))).alias("_kept"),
        ],
    )
    # The final watermark comes from every message, late ones included.
    return closed_windows(agg, "1 second").where(F.col("_kept") > 0).select(*WINDOW_COLUMNS)


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Write messages that arrive after the watermark closed their window to a side table and return it."""
    rows = _arrival_rows(spark, root).where("_late")
    late = rows.select(
        *MESSAGE_ID,
        "id",
        "row1_time",
        "watermark",
        millis_between(F.col("watermark"), F.col("row1_time")).alias("lateness_ms"),
    )
    return stage(late, "late-messages")


def topic_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and top-level JSON field: how many messages have it, with which kinds of value, and since when."""
    fields = json_fields(person_messages(spark, root).select(*MESSAGE_ID, "timestamp", "value"))
    once = fields.dropDuplicates([*MESSAGE_ID, "field"])
    kinds = {"null": "nulls", "string": "strings", "number": "numbers", "other": "others"}
    return once.groupBy("topic", "field").agg(
        F.count("*").alias("messages"), *[F.count_if(F.col("kind") == k).alias(name) for k, name in kinds.items()],
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


MICROBATCH_ORIGIN = "2024-03-04 00:00:00"


def microbatch_window_counts(
    spark: SparkSession, root: str, origin: str = MICROBATCH_ORIGIN, batch_seconds: int = 3600
) -> DataFrame:
    """Window counts as a micro-batch stream emits them.

    Batch b holds messages whose broker time falls in the b-th period of
    ``batch_seconds`` after ``origin`` (earlier times in batch 0); a message is
    dropped when its window ended at or before the previous batches' watermark.
    """
    decoded = lenient_persons(spark, root)
    rows = unique_persons(decoded, ["timestamp", "id", "gender", "log_time"])
    rows = rows.withColumn("row1_time", event_time_or_epoch(F.col("log_time")))
    start = F.unix_micros(F.to_timestamp(F.lit(origin + "Z")))
    batch = F.greatest(
        F.lit(0),
        F.floor((F.unix_micros("timestamp") - start) / F.lit(batch_seconds * 1_000_000)),
    ).cast("bigint")
    rows = batch_watermark(rows.withColumn("_batch", batch), "_batch", "row1_time")
    late = F.coalesce(F.window("row1_time", "30 seconds").end <= F.col("watermark"), F.lit(False))
    rows = rows.withColumn("_late", late)
    agg = window_aggregate(
        rows,
        "row1_time",
        "30 seconds",
        ["gender"],
        [
            F.count(F.when(~F.col("_late"), F.col("id"))).alias("cnt"),
            F.count(F.when(~F.col("_late"), F.lit(1))).alias("_kept"),
        ],
    )
    return closed_windows(agg, "1 second").where(F.col("_kept") > 0).select(*WINDOW_COLUMNS)


# --- per-person state and activity ----------------------------------------------


def _ids(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    rows = unique_persons(lenient_persons(spark, root), ["id", *columns])
    return rows.where(F.col("id").isNotNull())


def person_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per id, every column of its last-arriving message (broker time, partition, offset)."""
    rows = _ids(spark, root, ["timestamp", *PERSON_COLUMNS])
    order = F.struct("timestamp", "partition", "offset")
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct("name", "gender", "age", "address", "log_time", "timestamp"), order).alias("s")
    )
    return latest.select(
        "id", "s.name", "s.gender", "s.age", "s.address", "s.log_time", F.col("s.timestamp").alias("arrived")
    )


def person_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per id: messages, first and last event time, last arrival, distinct genders."""
    rows = _ids(spark, root, ["timestamp", "gender", "log_time"])
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
        F.max("timestamp").alias("last_received"),
        F.count_distinct("gender").alias("genders"),
    )


def age_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts by gender and ten-year age band (UTC date of the event time)."""
    rows = unique_persons(lenient_persons(spark, root), ["gender", "age", "log_time"])
    rows = rows.where(F.col("log_time").isNotNull())
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return rows.groupBy(
        F.to_date("log_time").alias("day"), "gender", band.alias("age_band")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def top_persons_per_day(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` persons with most messages per day of arrival, ties by id."""
    rows = _ids(spark, root, ["timestamp"])
    per = rows.groupBy(F.to_date("timestamp").alias("day"), "id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("day").orderBy(F.desc("messages"), F.col("id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "id", "messages")


def event_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delivery lag (broker time minus event time) per topic."""
    rows = unique_persons(lenient_persons(spark, root, None), ["timestamp", "log_time"])
    rows = rows.where(F.col("log_time").isNotNull()).withColumn(
        "lag_ms", millis_between(F.col("timestamp"), F.col("log_time"))
    )
    return rows.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
        F.count(F.when(F.col("lag_ms") > 1000, 1)).alias("late_1s"),
    )


def approx_lag_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate p50/p95/p99 of delivery lag; rank error at most 1/accuracy."""
    rows = unique_persons(lenient_persons(spark, root), ["timestamp", "log_time"])
    rows = rows.where(F.col("log_time").isNotNull()).withColumn(
        "lag_ms", millis_between(F.col("timestamp"), F.col("log_time"))
    )
    agg = rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "day",
        F.col("q")[0].alias("p50_lag_ms"),
        F.col("q")[1].alias("p95_lag_ms"),
        F.col("q")[2].alias("p99_lag_ms"),
        "messages",
    )


def approx_distinct_persons_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct persons per event-time hour estimated by HyperLogLog++."""
    rows = _ids(spark, root, ["log_time"]).where(F.col("log_time").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "log_time").alias("hour_start")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("persons_est"),
        F.count(F.lit(1)).alias("messages"),
    )


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Leniently decoded persons.raw messages, one row per (topic, partition, offset).
LENIENT_PERSONS_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
  FROM person_topic WHERE topic = 'persons.raw'
), payloads AS (
  SELECT *, regexp_extract(value, '(?s)^\s*(.*?)\s*,?\s*$', 1) AS payload FROM msgs
), objects AS (
  SELECT *, payload::JSON AS j FROM payloads
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), leaves AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL
         ELSE json_extract(j, '$.id')::VARCHAR END AS id,
    CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name') WHEN 'NULL' THEN NULL
         ELSE json_extract(j, '$.name')::VARCHAR END AS name,
    CASE json_type(j, '$.gender') WHEN 'VARCHAR' THEN json_extract_string(j, '$.gender') WHEN 'NULL' THEN NULL
         ELSE json_extract(j, '$.gender')::VARCHAR END AS gender,
    CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age')::VARCHAR AS INTEGER)
         WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.age'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
    CASE json_type(j, '$.address') WHEN 'VARCHAR' THEN json_extract_string(j, '$.address') WHEN 'NULL' THEN NULL
         ELSE json_extract(j, '$.address')::VARCHAR END AS address,
    CASE WHEN json_type(j, '$.log_time') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.log_time'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(json_extract_string(j, '$.log_time') AS TIMESTAMP) END AS log_time
  FROM objects
), persons AS (
  SELECT *, coalesce(log_time, TIMESTAMP '1970-01-01 00:00:00') AS row1_time FROM leaves
)
"""

# Per-gender counts of non-NULL ids in closed, epoch-aligned 30-second windows.
GENDER_WINDOW_COUNTS_SQL = LENIENT_PERSONS_SQL + r"""
, counted AS (
  SELECT time_bucket(INTERVAL 30 SECOND, row1_time, TIMESTAMP '1970-01-01') AS window_start,
         count(id) AS cnt, gender
  FROM persons GROUP BY 1, gender
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, cnt, gender FROM counted
WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
"""

# Per-gender counts and messages in one-hour windows, open windows included.
HOURLY_COUNTS_SQL = LENIENT_PERSONS_SQL + r"""
SELECT time_bucket(INTERVAL 1 HOUR, row1_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, row1_time, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       gender, count(id) AS cnt, count(*) AS messages
FROM persons GROUP BY 1, 2, 3
"""

# Per-gender counts in closed five-minute windows sliding by one minute.
SLIDING_WINDOW_COUNTS_SQL = LENIENT_PERSONS_SQL + r"""
, assigned AS (
  SELECT p.*, time_bucket(INTERVAL 1 MINUTE, row1_time, TIMESTAMP '1970-01-01') - INTERVAL (k) MINUTE AS window_start
  FROM persons p, range(0, 5) t(k)
), counted AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(id) AS cnt, gender
  FROM assigned GROUP BY 1, 2, gender
)
SELECT * FROM counted WHERE window_end <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
"""

# Distinct persons and messages per gender in closed 30-second windows.
DISTINCT_PERSONS_SQL = LENIENT_PERSONS_SQL + r"""
, counted AS (
  SELECT time_bucket(INTERVAL 30 SECOND, row1_time, TIMESTAMP '1970-01-01') AS window_start,
         gender, count(DISTINCT id) AS persons, count(*) AS messages
  FROM persons GROUP BY 1, gender
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, gender, persons, messages FROM counted
WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
"""

# Each message with the watermark it meets on arrival and whether it is late.
_ARRIVAL_SQL = LENIENT_PERSONS_SQL + r"""
, arrived AS (
  SELECT *, max(row1_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark,
         time_bucket(INTERVAL 30 SECOND, row1_time, TIMESTAMP '1970-01-01') AS window_start
  FROM persons
), flagged AS (
  SELECT *, coalesce(window_start + INTERVAL 30 SECOND <= watermark, false) AS late FROM arrived
)
"""

# Closed-window counts after dropping messages late on arrival.
LATE_DROP_WINDOW_COUNTS_SQL = _ARRIVAL_SQL + r"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(id) AS cnt, gender
FROM flagged WHERE NOT late
  AND window_start + INTERVAL 30 SECOND <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
GROUP BY window_start, gender
"""

# The messages late on arrival with their watermark and lateness.
LATE_MESSAGE_REPORT_SQL = _ARRIVAL_SQL + r"""
SELECT topic, "partition", "offset", id, row1_time, watermark,
       floor(date_diff('microsecond', row1_time, watermark) / 1000)::BIGINT AS lateness_ms
FROM flagged WHERE late
"""

# Closed-window counts as hourly micro-batches emit them.
MICROBATCH_WINDOW_COUNTS_SQL = LENIENT_PERSONS_SQL + r"""
, batched AS (
  SELECT *, greatest(0, floor(date_diff('microsecond', TIMESTAMPTZ '2024-03-04 00:00:00+00', "timestamp") / 3600000000))::BIGINT AS b,
         time_bucket(INTERVAL 30 SECOND, row1_time, TIMESTAMP '1970-01-01') AS window_start
  FROM persons
), per_batch AS (SELECT b, max(row1_time) AS m FROM batched GROUP BY b),
wm AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark
  FROM per_batch
), kept AS (
  SELECT x.* FROM batched x JOIN wm USING (b)
  WHERE watermark IS NULL OR x.window_start + INTERVAL 30 SECOND > watermark
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(id) AS cnt, gender
FROM kept WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(row1_time) - INTERVAL 1 SECOND FROM persons)
GROUP BY window_start, gender
"""

# Each id's last-arriving message.
PERSON_LATEST_STATE_SQL = LENIENT_PERSONS_SQL + r"""
SELECT id, name, gender, age, address, log_time, "timestamp" AS arrived FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
  FROM persons WHERE id IS NOT NULL) WHERE n = 1
"""

# Per-id activity summary.
PERSON_ACTIVITY_SUMMARY_SQL = LENIENT_PERSONS_SQL + r"""
SELECT id, count(*) AS messages, min(log_time) AS first_seen, max(log_time) AS last_seen,
       max("timestamp") AS last_received, count(DISTINCT gender) AS genders
FROM persons WHERE id IS NOT NULL GROUP BY id
"""

# Daily counts by gender and ten-year age band.
AGE_BAND_COUNTS_SQL = LENIENT_PERSONS_SQL + r"""
SELECT CAST(log_time AS DATE) AS day, gender, (floor(age / 10) * 10)::INTEGER AS age_band, count(*) AS cnt
FROM persons WHERE log_time IS NOT NULL GROUP BY 1, 2, 3
"""

# Top five persons per arrival day.
TOP_PERSONS_PER_DAY_SQL = LENIENT_PERSONS_SQL + r"""
SELECT day, rank::INTEGER AS rank, id, messages FROM (
  SELECT day, id, messages, row_number() OVER (PARTITION BY day ORDER BY messages DESC, id) AS rank FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, id, count(*) AS messages
    FROM persons WHERE id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5
"""

# Hourly delivery lag per topic, both person topics.
EVENT_LAG_STATS_SQL = LENIENT_PERSONS_SQL.replace(
    "WHERE topic = 'persons.raw'", ""
) + r"""
, lags AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour,
         floor(date_diff('microsecond', log_time, timezone('UTC', "timestamp")) / 1000)::BIGINT AS lag_ms
  FROM persons WHERE log_time IS NOT NULL
)
SELECT topic, hour, count(*) AS messages, max(lag_ms) AS max_lag_ms, min(lag_ms) AS min_lag_ms,
       avg(lag_ms) AS avg_lag_ms, count(*) FILTER (WHERE lag_ms > 1000) AS late_1s
FROM lags GROUP BY 1, 2
"""


# --- sessions, exactly-once events, quarantine, start offsets -------------------


def person_sessions(spark: SparkSession, root: str, gap_seconds: int = 300,
                    chunk_seconds: int | None = None) -> DataFrame:
    """Activity sessions per id: a silence of ``gap_seconds`` or more ends one.

    Each event is compared with the id's previous event, and a running count
    of session starts numbers the sessions.  Both steps work on chunks of
    event time per id (see :mod:`tidepool.operators.sequence` and
    :mod:`tidepool.operators.running`), sized from the data unless
    ``chunk_seconds`` is given, so one very active id is spread over many tasks.  Only sessions ending at or before the greatest event
    time minus 1 s are returned.
    """
    from tidepool.operators.running import running_total
    from tidepool.operators.sequence import previous_value, time_chunks
    rows = stage(_ids(spark, root, ["log_time"]).where(F.col("log_time").isNotNull()), "person_sessions")
    order = ["log_time", "partition", "offset"]
    chunk = time_chunks(rows, ["id"], "log_time") if chunk_seconds is None else (
        F.floor(F.unix_seconds("log_time") / F.lit(chunk_seconds)).cast("bigint"))
    rows = previous_value(rows, ["id"], order, "log_time", chunk, "_prev", stage_input=False)
    gap_us = F.unix_micros("log_time") - F.unix_micros("_prev")
    starts = F.when(F.col("_prev").isNull() | (gap_us >= F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    rows = running_total(rows.withColumn("_start", starts), ["id"], order, "_start", chunk, "_session")
    sessions = rows.groupBy("id", "_session").agg(
        F.min("log_time").alias("session_start"),
        (F.max("log_time") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.max("log_time").alias("_max_time"),
    )
    w = sessions.select(F.max("_max_time") - F.expr("INTERVAL 1 second")).scalar()
    return sessions.where(F.col("session_end") <= w).select("id", "session_start", "session_end", "events")


EVENT_KEY = ("id", "log_time")


def first_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One row per event (id, log_time), from its first-arriving message."""
    rows = _ids(spark, root, ["timestamp", *PERSON_COLUMNS]).where(F.col("log_time").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    cols = ["topic", "partition", "offset", "name", "gender", "age", "address"]
    first = rows.groupBy(*EVENT_KEY).agg(F.min_by(F.struct(*cols), order).alias("_m"))
    return first.select(*EVENT_KEY, *[F.col(f"_m.{c}").alias(c) for c in cols])


def append_new_events(events: DataFrame, path: str) -> None:
    """Append events whose (id, log_time) is not yet in the table at ``path``.

    Re-running over input that was already written adds nothing.
    """
    spark = events.sparkSession
    try:
        existing = spark.read.parquet(path).select(*EVENT_KEY)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        existing = None
    new = events if existing is None else events.join(existing, list(EVENT_KEY), "left_anti")
    new.write.mode("append").parquet(path)


def dedup_person_events(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the exactly-once event table (twice, to show a rerun adds nothing)."""
    from tidepool.session import run_dir

    path = out_path or run_dir(spark, "dedup_person_events")
    events = first_arrivals(spark, root)
    append_new_events(events, path)
    append_new_events(events, path)
    return spark.read.parquet(path).select(*EVENT_KEY, "topic", "partition", "offset", "name", "gender", "age", "address")


def bad_message_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Split raw messages into a decoded table and a quarantine table.

    One pass writes both tables as the two ``outcome`` partitions of one
    folder; the result is both read back as (id, reason, raw value).
    """
    from tidepool.session import run_dir

    path = out_path or run_dir(spark, "bad_message_quarantine")
    tagged = quarantine(spark, root)
    outcome = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine"))
    tagged.select(*MESSAGE_ID, "timestamp", "reason", "value", *PERSON_COLUMNS, outcome.alias("outcome")).write.partitionBy(
        "outcome"
    ).parquet(path)
    return spark.read.parquet(path).select(*MESSAGE_ID, "reason", "value")


# 2024-03-07 12:00:00 UTC: the moment up to which a previous run consumed the topic.
START_CUT = "2024-03-07 12:00:00"


def topic_start_offsets(spark: SparkSession, root: str, mode: str = "latest", cut: str = START_CUT) -> DataFrame:
    """Messages of ``persons.raw`` from per-partition start offsets.

    ``latest`` starts each partition one past the last offset appended before
    ``cut`` (what a run stopped at ``cut`` committed); ``earliest`` reads all.
    """
    from tidepool.sources.topics import collect_offsets, from_offsets, recorded_end_offsets

    msgs = person_messages(spark, root, [RAW_TOPIC])
    if mode == "earliest":
        starts = "earliest"
    else:
        cut_ts = F.to_timestamp(F.lit(cut + "Z"))
        starts = collect_offsets(recorded_end_offsets(msgs.select("topic", "partition", "offset", "timestamp"), cut_ts))
    return one_per_offset(from_offsets(msgs, starts))


# Activity sessions per id (gap of 5 minutes or more starts a new one), closed only.
PERSON_SESSIONS_SQL = LENIENT_PERSONS_SQL + r"""
, ev AS (SELECT id, log_time FROM persons WHERE id IS NOT NULL AND log_time IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(log_time) OVER (PARTITION BY id ORDER BY log_time) IS NULL
                   OR log_time - lag(log_time) OVER (PARTITION BY id ORDER BY log_time) >= INTERVAL 5 MINUTE
            THEN 1 ELSE 0 END AS new_session
  FROM ev
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY log_time ROWS UNBOUNDED PRECEDING) AS sn FROM flagged
), s AS (
  SELECT id, min(log_time) AS session_start, max(log_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS events
  FROM numbered GROUP BY id, sn
)
SELECT * FROM s WHERE session_end <= (SELECT max(log_time) - INTERVAL 1 SECOND FROM ev)
"""

# One row per (id, log_time) event from its first-arriving message.
DEDUP_PERSON_EVENTS_SQL = LENIENT_PERSONS_SQL + r"""
SELECT id, log_time, topic, "partition", "offset", name, gender, age, address FROM (
  SELECT *, row_number() OVER (PARTITION BY id, log_time ORDER BY "timestamp", "partition", "offset") AS n
  FROM persons WHERE id IS NOT NULL AND log_time IS NOT NULL) WHERE n = 1
"""

# persons.raw messages at or after each partition's recorded end at the cut.
TOPIC_START_OFFSETS_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM person_topic WHERE topic = 'persons.raw'),
ends AS (
  SELECT topic, "partition",
         coalesce(max("offset") FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-03-07 12:00:00+00') + 1, 0) AS start_offset
  FROM m GROUP BY ALL
)
SELECT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM m JOIN ends USING (topic, "partition") WHERE m."offset" >= ends.start_offset
"""

# Every persons.raw message with the first strict rule it breaks (NULL: passes).
BAD_MESSAGE_QUARANTINE_SQL = r"""
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM person_topic WHERE topic = 'persons.raw'),
p AS (SELECT *, regexp_extract(value, '(?s)^\s*(.*?)\s*,?\s*$', 1) AS payload FROM msgs),
flag AS (
  SELECT *, coalesce(value IS NOT NULL AND json_valid(payload), false) AS valid FROM p
),
obj AS (SELECT * FROM flag WHERE valid AND json_type(payload::JSON) = 'OBJECT'),
checked AS (
  SELECT topic, "partition", "offset", value,
    CASE
      WHEN NOT list_has_all(json_keys(payload::JSON), ['id', 'name', 'gender', 'age', 'address', 'log_time'])
        THEN 'missing_field'
      WHEN json_type(payload::JSON, '$.age') <> 'NULL' AND NOT (
             (json_type(payload::JSON, '$.age') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(payload::JSON, '$.age')::VARCHAR AS INTEGER) IS NOT NULL)
          OR (json_type(payload::JSON, '$.age') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload::JSON, '$.age'), '[+-]?[0-9]+')
              AND TRY_CAST(json_extract_string(payload::JSON, '$.age') AS INTEGER) IS NOT NULL))
        THEN 'bad_age'
      WHEN json_type(payload::JSON, '$.log_time') <> 'NULL' AND NOT coalesce(
             json_type(payload::JSON, '$.log_time') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(payload::JSON, '$.log_time'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND TRY_CAST(json_extract_string(payload::JSON, '$.log_time') AS TIMESTAMP) IS NOT NULL, false)
        THEN 'bad_log_time'
    END AS reason
  FROM obj
)
SELECT topic, "partition", "offset", reason, value FROM checked
UNION ALL
SELECT topic, "partition", "offset", CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_object' END, value
FROM flag WHERE NOT valid OR (valid AND json_type(payload::JSON) <> 'OBJECT')
"""

# Hourly rejected-message counts per reason with the hour's total.
DECODE_ERROR_SUMMARY_SQL = r"""
WITH q AS (""" + BAD_MESSAGE_QUARANTINE_SQL + r"""),
t AS (SELECT q.*, m."timestamp" FROM q JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM person_topic) m
      USING (topic, "partition", "offset")),
per AS (SELECT date_trunc('hour', "timestamp") AS hour, reason, count(*) AS cnt FROM t GROUP BY 1, 2),
tot AS (SELECT hour, sum(cnt)::BIGINT AS total FROM per GROUP BY hour)
SELECT hour, reason, cnt, total FROM per JOIN tot USING (hour) WHERE reason IS NOT NULL
"""

# Closed-window counts over the validated topic (30 s and 10 s windows).
CHECKED_WINDOW_COUNTS_SQL = GENDER_WINDOW_COUNTS_SQL.replace("'persons.raw'", "'persons.checked'")
CHECKED_WINDOW_COUNTS_10S_SQL = CHECKED_WINDOW_COUNTS_SQL.replace("INTERVAL 30 SECOND", "INTERVAL 10 SECOND")

# Flagship counts with the day and hour folders of the window start.
PARTITIONED_WINDOW_COUNTS_SQL = (
    "SELECT *, strftime(window_start, '%Y-%m-%d') AS dt, strftime(window_start, '%H') AS h FROM ("
    + GENDER_WINDOW_COUNTS_SQL
    + ")"
)

# The hash after all validated messages: each id's last message by arrival.
PERSON_HASH_SQL = LENIENT_PERSONS_SQL.replace("'persons.raw'", "'persons.checked'") + r"""
SELECT 'redis1' AS hash_key, id, name, gender, age, address, log_time, row1_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
  FROM persons WHERE id IS NOT NULL) WHERE n = 1
"""


def person_state_changes(spark: SparkSession, root: str, chunk_seconds: int | None = None) -> DataFrame:
    """Messages whose gender or address differ from the person's previous message.

    Arrival order is (broker time, partition, offset); NULL compares equal to
    NULL; a person's first message is not a change.  The previous message is
    found per id in chunks of broker time sized from the data (or of
    ``chunk_seconds``), so one very active person is spread over many tasks.
    """
    from tidepool.operators.sequence import previous_value, time_chunks
    rows = _ids(spark, root, ["timestamp", "gender", "address"]).withColumn("_state", F.struct("gender", "address"))
    rows = stage(rows, "person_state_changes")
    chunk = time_chunks(rows, ["id"], "timestamp") if chunk_seconds is None else (
        F.floor(F.unix_seconds("timestamp") / F.lit(chunk_seconds)).cast("bigint"))
    rows = previous_value(rows, ["id"], ["timestamp", "partition", "offset"], "_state", chunk, "_prev",
                          stage_input=False)
    changed = F.col("_prev").isNotNull() & ~(
        F.col("_prev.gender").eqNullSafe(F.col("gender")) & F.col("_prev.address").eqNullSafe(F.col("address"))
    )
    return rows.where(changed).select(
        "id", *MESSAGE_ID, F.col("timestamp").alias("arrived"),
        F.col("_prev.gender").alias("prev_gender"), "gender",
        F.col("_prev.address").alias("prev_address"), "address",
    )


# Messages whose (gender, address) differ from the id's previous message.
PERSON_STATE_CHANGES_SQL = LENIENT_PERSONS_SQL + r"""
, o AS (
  SELECT *, lag(gender) OVER w AS prev_gender, lag(address) OVER w AS prev_address,
         row_number() OVER w AS n
  FROM persons WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")
)
SELECT id, topic, "partition", "offset", "timestamp" AS arrived, prev_gender, gender, prev_address, address
FROM o WHERE n > 1 AND (prev_gender IS DISTINCT FROM gender OR prev_address IS DISTINCT FROM address)
"""

# Every person message of both topics, decoded leniently.
JSON_DECODE_LENIENT_SQL = LENIENT_PERSONS_SQL.replace("WHERE topic = 'persons.raw'", "") + r"""
SELECT topic, "partition", "offset", id, name, gender, age, address, log_time FROM persons
"""

# The validated topic decoded (valid input decodes as leniently).
JSON_DECODE_STRICT_SQL = LENIENT_PERSONS_SQL.replace("'persons.raw'", "'persons.checked'") + r"""
SELECT topic, "partition", "offset", id, name, gender, age, address, log_time FROM persons
"""

# Validated person rows as CSV lines, text quoted only when needed.
CSV_ENCODE_SQL = LENIENT_PERSONS_SQL.replace("'persons.raw'", "'persons.checked'") + r"""
SELECT topic, "partition", "offset", concat_ws(',',
    CASE WHEN id IS NULL THEN '' WHEN id = '' OR regexp_matches(id, '[,"\r\n]|^\s|\s$')
         THEN '"' || replace(id, '"', '""') || '"' ELSE id END,
    CASE WHEN name IS NULL THEN '' WHEN name = '' OR regexp_matches(name, '[,"\r\n]|^\s|\s$')
         THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
    CASE WHEN gender IS NULL THEN '' WHEN gender = '' OR regexp_matches(gender, '[,"\r\n]|^\s|\s$')
         THEN '"' || replace(gender, '"', '""') || '"' ELSE gender END,
    coalesce(CAST(age AS VARCHAR), ''),
    CASE WHEN address IS NULL THEN '' WHEN address = '' OR regexp_matches(address, '[,"\r\n]|^\s|\s$')
         THEN '"' || replace(address, '"', '""') || '"' ELSE address END,
    coalesce(strftime(log_time, '%Y-%m-%d %H:%M:%S.%f'), '')) AS value
FROM persons
"""
