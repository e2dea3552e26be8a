"""Skew-safe operators against brute-force single-window versions."""

import datetime as dt
import random

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.arrival import arrival_watermark, batch_watermark
from tidepool.operators.running import occurrence_counts, running_total
from tidepool.operators.sequence import previous_value


def skewed_rows(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.randrange(0, 5000), i, rnd.choice([1, 2, -3, None])))
    return spark.createDataFrame(rows, "k STRING, o BIGINT, tie BIGINT, v INT")


def test_running_total_matches_window(spark):
    df = skewed_rows(spark)
    got = running_total(df, ["k"], ["o", "tie"], "v", F.floor(F.col("o") / 250), "run")
    w = Window.partitionBy("k").orderBy("o", "tie").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_previous_value_matches_lag(spark):
    df = skewed_rows(spark)
    got = previous_value(df, ["k"], ["o", "tie"], "o", F.floor(F.col("o") / 250), "prev")
    want = df.withColumn("prev", F.lag("o").over(Window.partitionBy("k").orderBy("o", "tie")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_occurrence_counts_expand_totals(spark):
    totals = spark.createDataFrame([("w", 7), ("x", 1), ("hot", 25)], "word STRING, cnt BIGINT")
    got = sorted(tuple(r) for r in occurrence_counts(totals, "word", "cnt", "n", chunk_rows=4).collect())
    want = sorted([(w, k) for w, n in [("w", 7), ("x", 1), ("hot", 25)] for k in range(1, n + 1)])
    assert got == want


def test_arrival_watermark_matches_global_running_max(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(2000):
        arrival = base + dt.timedelta(milliseconds=250 * i)
        event = arrival - dt.timedelta(seconds=rnd.choice([1, 1, 1, 60, 3600, -20]))
        rows.append((arrival, i % 3, i, event))
    df = spark.createDataFrame(rows, "timestamp TIMESTAMP, partition INT, offset BIGINT, t TIMESTAMP")
    got = arrival_watermark(df, "t", "1 second", bucket_seconds=7)
    w = Window.orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("watermark", F.max("t").over(w) - F.expr("INTERVAL 1 second"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_batch_watermark_uses_earlier_batches_only(spark):
    # Made-up arrivals from the streaming notes: one row per batch at 5, 40, 10 and 11 s.

    def t(s):
        return dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)

    df = spark.createDataFrame([(0, t(5)), (1, t(40)), (2, t(10)), (3, t(11))], "b INT, t TIMESTAMP")
    got = {r["b"]: r["watermark"] for r in batch_watermark(df, "b", "t", "0 seconds").collect()}
    assert got[0] is None and got[1].second == 5 and got[2].second == 40 and got[3].second == 40


CELLS = "rowkey STRING, family STRING, qualifier STRING, value STRING, version_ms BIGINT, kind STRING"


def test_data_sized_chunks_match_lag(spark):
    from tidepool.operators.sequence import time_chunks

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("hot" if rnd.random() < 0.5 else rnd.choice(["a", "b"]), base + dt.timedelta(seconds=rnd.randrange(7200)), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, tie BIGINT")
    chunk = time_chunks(df, ["k"], "t", target_rows=40)
    chunks = df.select(chunk.alias("c")).agg(F.countDistinct("c")).first()[0]
    assert chunks >= 20  # hourly chunks would give 2
    got = previous_value(df, ["k"], ["t", "tie"], "t", chunk, "prev")
    want = df.withColumn("prev", F.lag("t").over(Window.partitionBy("k").orderBy("t", "tie")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
