"""Streams give the same result however their input is split into micro-batches."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidepool.functions.json_codec import decode_json_lenient
from tidepool.functions.layout import Field
from tidepool.jobs import words
from tidepool.session import run_dir
from tidepool.streaming import runner


def test_only_one_whole_object_decodes(spark):
    # Made-up messages, some deliberately malformed.
    good = ['{"k":"a","n":1}', ' {"k":"a","n":1} , ', '{"k":"a","n":"1"}']
    bad = ['{"k":"a","n":1}] junk', "{'k':'a','n':1}", '{"k":"a"},{"k":"b"}', '[{"k":"a"}]', '{"k":"a"', "null", "", "7"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    fields = [Field("k", "string"), Field("n", "int")]
    assert [tuple(r) for r in decode_json_lenient(rows, fields).collect()] == [("a", 1)] * len(good)
    newline = spark.createDataFrame([('{"k":"a","n":"17\\n"}',)], "value string")
    assert decode_json_lenient(newline, fields).collect()[0].n is None


def test_running_counts_of_a_hot_word_are_spread_and_go_on_after_a_restart(spark):
    base = run_dir(spark, "hot_word")
    for part in range(2):
        spark.range(50).selectExpr("'f' file", "id line_no", "repeat('hot ', 100) || id value").write.parquet(f"{base}/in/{part}")
        lines = spark.readStream.schema("file STRING, line_no BIGINT, value STRING").parquet(f"{base}/in/*")
        runner.run(words.running_counts_stream(lines, emit_rows=500), f"{base}/checkpoint", path=f"{base}/out")
    hot = spark.read.parquet(f"{base}/out").where("word = 'hot'").withColumn("written", F.input_file_name())
    assert sorted(r.cnt for r in hot.collect()) == list(range(1, 10_001))
    assert hot.select("written").distinct().count() > 2
