"""Job specs, SQL over declared sources, and the shape of physical plans."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidepool.jobs import ledger, persons, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoders_run_without_python(spark):
    root = data_dir("sf0.001")
    for df in (persons.json_decode_lenient(spark, root), persons.late_drop_window_counts(spark, root),
               ledger.ledger_cleanse(spark, root), words.word_count_totals(spark, root)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark):
    root = data_dir("sf0.001")
    text = plan_text(ledger.ledger_cleanse(spark, root))
    assert "PushedFilters: [In(digestid" in text
    msgs = plan_text(persons.age_band_counts(spark, root))
    assert "PushedFilters: [IsNotNull(topic), In(topic" in msgs or "EqualTo(topic" in msgs
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in msgs


def test_error_summary_decodes_each_message_once(spark, tmp_path):
    """Made-up messages: good and broken ones, a replayed copy, and one without a broker time, which belongs to no hour."""
    good = '{"id":"a","name":"b","gender":"c","age":1,"address":"d","log_time":null}'
    sent = [("10:00:00", good), ("10:10:00", "oops"), ("10:20:00", None), ("10:30:00", "oops"), ("11:00:00", good), ("12:00:00", "{}"), (None, "oops")]
    rows = [("persons.raw", 0, i, at and f"2024-03-04 {at}", None, value) for i, (at, value) in enumerate([*sent, ("10:10:00", "oops")])]
    rows[-1] = rows[1]
    log = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp STRING, key STRING, value STRING")
    log.withColumn("timestamp", F.to_timestamp("timestamp")).write.parquet(f"{tmp_path}/person_topic.parquet")
    found = persons.decode_error_summary(spark, str(tmp_path))
    assert {(str(r.hour)[11:13], r.reason, r.cnt, r.total) for r in found.collect()} == {
        ("10", "not_object", 2, 4), ("10", "null_value", 1, 4), ("12", "missing_field", 1, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == plan.count("Relation [") == 1
