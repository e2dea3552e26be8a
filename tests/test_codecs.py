"""Decoders and encoders on small made-up messages, including broken ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions.csv_codec import csv_encode, decode_csv_lenient, first_csv_field
from tidepool.functions.json_codec import (
    decode_json_lenient,
    decode_json_strict,
    json_encode,
    quarantine_reasons,
)
from tidepool.functions.layout import PERSON, layout

KN = layout("k string, n int")
UTC = dt.timezone.utc


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset BIGINT, value STRING")


def rows_by_offset(df):
    return {r["offset"]: tuple(r)[1:] for r in df.collect()}


def test_json_lenient_rules(spark):
    msgs = [
        '{"k":"a","n":1}',
        '{"k":"a","n":1},',
        ' {"k":"a","n":"7"} ',
        '{"k":"a","n":null}',
        '{"k":"a"}',
        '{"k":"a","n":"x"}',
        "oops",
        "",
        "[1,2,3]",
        None,
        '{"k":"a","n":1} junk',
        '{"k":"a","n":1},,',
        '{"k":17,"n":12.5}',
        '{"k":"a","n":99999999999}',
        '{"k":" A ","n":"-3"}',
        "null",
        "{}",
    ]
    got = rows_by_offset(decode_json_lenient(frame(spark, msgs), KN))
    assert got == {
        0: ("a", 1), 1: ("a", 1), 2: ("a", 7), 3: ("a", None), 4: ("a", None), 5: ("a", None),
        12: ("17", None), 13: ("a", None), 14: (" A ", -3), 16: (None, None),
    }


def test_json_strict_accepts_clean_and_nulls(spark):
    msgs = ['{"k":"a","n":1}', '{"k":"a","n":"7"},', '{"k":null,"n":null}']
    got = rows_by_offset(decode_json_strict(frame(spark, msgs), KN))
    assert got == {0: ("a", 1), 1: ("a", 7), 2: (None, None)}


@pytest.mark.parametrize("bad", ['{"k":"a"}', '{"k":"a","n":"x"}', "oops", "", "[1]", '{"k":"a","n":2.5}'])
def test_json_strict_fails(spark, bad):
    df = decode_json_strict(frame(spark, ['{"k":"a","n":1}', bad]), KN)
    with pytest.raises(Exception, match="strict JSON decoding failed"):
        df.collect()


def test_strict_check_is_not_pruned_when_fields_are_unused(spark):
    df = decode_json_strict(frame(spark, ['{"k":"a","n":"x"}']), KN).select("offset")
    with pytest.raises(Exception, match="strict JSON decoding failed"):
        df.count()


def test_quarantine_reasons_in_order(spark):
    person = '"id":"1","name":"n","gender":"g","address":"a"'
    msgs = [
        None,
        "[1]",
        '{"id":"1"}',
        "{" + person + ',"age":"x","log_time":"bad"}',
        "{" + person + ',"age":3,"log_time":"2024-03-04T01:02:03"}',
        "{" + person + ',"age":3,"log_time":"2024-03-04 01:02:03.5"}',
    ]
    got = {r["offset"]: r["reason"] for r in quarantine_reasons(frame(spark, msgs), PERSON).collect()}
    assert got == {0: "null_value", 1: "not_object", 2: "missing_field", 3: "bad_age", 4: "bad_log_time", 5: None}


def test_person_log_time_forms(spark):
    times = ["2024-03-04 01:02:03", "2024-03-04 01:02:03.123456", "2024-03-04T01:02:03", "2024-03-04",
             "", "2024-02-30 01:02:03", "2024-03-04 01:02:03.1234567"]
    msgs = ['{"log_time":"%s"}' % t for t in times] + ['{"log_time":1709534824685}']
    got = rows_by_offset(decode_json_lenient(frame(spark, msgs), layout("log_time timestamp")))
    assert got[0] == (dt.datetime(2024, 3, 4, 1, 2, 3),)
    assert got[1] == (dt.datetime(2024, 3, 4, 1, 2, 3, 123456),)
    assert all(got[i] == (None,) for i in range(2, 8))


def test_csv_lenient_rules(spark):
    msgs = ["a,1", "a", "a,1,extra", "k,n", '"a,""b",2', "#note", " #x,3", "", None, '"",5', "a,+4"]
    df = decode_csv_lenient(frame(spark, msgs), KN, skip_comments=True)
    assert rows_by_offset(df) == {
        0: ("a", 1), 1: ("a", None), 2: ("a", 1), 3: ("k", None), 4: ('a,"b', 2), 6: (" #x", 3),
        9: (None, 5), 10: ("a", 4),
    }


def test_csv_comments_are_data_without_skipping(spark):
    df = decode_csv_lenient(frame(spark, ["#note,1"]), KN)
    assert rows_by_offset(df) == {0: ("#note", 1)}


def test_first_csv_field(spark):
    msgs = ["svc-1", '"svc, east",x', " padded ", "#c", '"q""uote"']
    got = [r[0] for r in frame(spark, msgs).select(first_csv_field(F.col("value"))).collect()]
    assert got == ["svc-1", "svc, east", " padded ", "#c", 'q"uote']


def person_rows(spark):
    # Made-up person rows with awkward text for the round trips below.
    return spark.createDataFrame(
        [
            (0, "1", "Ann, \"Jr\"", "female", 17, " 42 Main St ", dt.datetime(2024, 3, 4, 1, 2, 3, 4, tzinfo=UTC)),
            (1, "2", "林明明", None, None, "line\nbreak", None),
            (2, None, "", "MALE", -5, "x", dt.datetime(2024, 3, 4, 0, 0, tzinfo=UTC)),
        ],
        "offset BIGINT, id STRING, name STRING, gender STRING, age INT, address STRING, log_time TIMESTAMP",
    )


def test_csv_encode_round_trip(spark):
    rows = person_rows(spark)
    encoded = rows.select("offset", csv_encode(PERSON).alias("value"))
    back = decode_csv_lenient(encoded, PERSON)
    want = {r["offset"]: tuple(None if v == "" else v for v in tuple(r)[1:]) for r in rows.collect()}
    assert rows_by_offset(back) == want
    assert encoded.where("offset = 0").first()["value"] == (
        '1,"Ann, ""Jr""",female,17," 42 Main St ",2024-03-04 01:02:03.000004'
    )


def test_json_encode_round_trip(spark):
    rows = person_rows(spark)
    encoded = rows.select("offset", json_encode(PERSON).alias("value"))
    back = decode_json_lenient(encoded, PERSON)
    assert rows_by_offset(back) == {r["offset"]: tuple(r)[1:] for r in rows.collect()}
    assert '"gender":null' in encoded.where("offset = 1").first()["value"]
