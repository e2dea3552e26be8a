"""Jobs over ledger deliveries, compared with reference SQL and over split and repeated input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows, normalized
from tidepool.functions.json_codec import json_fields
from tidepool.jobs import ledger_feed as jobs
from tidepool.session import run_dir, use_utc


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.ledger_latest_correction, jobs.LATEST_CORRECTION_SQL),
    (jobs.ledger_restatement, jobs.RESTATEMENT_SQL),
    (jobs.account_daily_balance, jobs.DAILY_BALANCE_SQL),
    (jobs.ledger_daily_load, jobs.DAILY_LOAD_SQL),
    (jobs.ledger_current_table, jobs.CURRENT_TABLE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql, folder)


def test_current_table_over_restarts(spark):
    """Deliveries that come late, again and in several runs give the same table as all at once."""
    use_utc(spark)
    deliveries = jobs.feed(spark, data_dir("odd"))
    folder, base = run_dir(spark, "feed"), run_dir(spark, "current")
    for part in (2, 0, 1, 2):
        deliveries.where(F.pmod("feed_offset", F.lit(3)) == part).write.mode("append").parquet(f"{folder}/ledger_feed.parquet")
        jobs.follow_feed(spark, f"{folder}/ledger_feed.parquet", base, jobs.CURRENT_TABLE_JOB | {"source": "*.parquet"}, deliveries.schema)
    table = jobs.publish_current(spark, folder, base)
    assert normalized(table.collect()) == normalized(jobs.ledger_current_table(spark, data_dir("odd")).collect())


def test_daily_load_empties_a_date_without_rows(spark):
    archive = run_dir(spark, "archive")
    use_utc(spark)
    # Made-up deliveries: the movement of 4 March is corrected to 5 March.
    row = (1, dt.datetime(2024, 3, 4, 9), 7, 1, "n", 12, "C", "b", None, 20240304, 20240304, 1, "160021", 20240304)
    later = (2, dt.datetime(2024, 3, 5, 9), *row[2:13], 20240305)
    deliveries = spark.createDataFrame([row, later], jobs.feed(spark, data_dir("odd")).schema)
    jobs.load_business_date(deliveries.where("feed_offset = 1"), archive, -1)
    for day in (20240304, 20240305, 20240305):
        jobs.load_business_date(deliveries, archive, day)
    assert [r.etl_dt for r in jobs.read_cleansed_archive(spark, archive).collect()] == ["20240305"]


def test_fields_of_messages(spark):
    # Made-up messages: every kind of value, texts that are not one object, and names repeated at the top and inside.
    texts = ['{"a":1,"b":"1","c":null,"d":[1]}', ' {"a":1.5e3,"d":true},', '[{"a":1}]', '{"a":1} x', "", None, "{}",
             '{"a":1,"b":2,"a":"x"}', '{"c":{"e":1,"e":2},"d":1}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, value string")
    assert sorted(map(tuple, json_fields(rows).collect())) == [
        (0, "a", "number"), (0, "b", "string"), (0, "c", "null"), (0, "d", "other"), (1, "a", "number"), (1, "d", "other"),
        (7, "a", "string"), (7, "b", "number"), (8, "c", "other"), (8, "d", "number")]
