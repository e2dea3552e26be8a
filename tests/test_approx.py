"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidepool.jobs import ledger, persons, words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words_bounds(spark, folder):
    root = data_dir(folder)
    exact = {r["word"]: r["cnt"] for r in words.word_count_totals(spark, root).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt_est"] for r in words.approx_top_words(spark, root).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= 0.005 * n, w
        assert abs(est - exact[w]) <= 0.001 * n, w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    root = data_dir(folder)
    est = words.approx_distinct_words(spark, root)
    exact = (
        words.tokens(spark.read.parquet(f"{root}/text_lines.parquet"), keep=("file",))
        .groupBy("file").agg(F.count_distinct("word").alias("exact"))
    )
    for r in est.join(exact, "file", "left").collect():
        assert abs(r["words_est"] - (r["exact"] or 0)) <= 0.05 * (r["exact"] or 0)
    per_hour = persons.approx_distinct_persons_per_hour(spark, root)
    rows = persons.unique_persons(persons.lenient_persons(spark, root), ["id", "log_time"]).where(
        "id IS NOT NULL AND log_time IS NOT NULL"
    )
    exact_h = rows.groupBy(F.date_trunc("hour", "log_time").alias("hour_start")).agg(
        F.count_distinct("id").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in per_hour.join(exact_h, "hour_start").collect():
        assert abs(r["persons_est"] - r["exact"]) <= 0.05 * r["exact"] and r["messages"] == r["n"]
    accounts = ledger.approx_distinct_accounts_per_branch(spark, root)
    u = ledger.unique_rows(ledger.ledger(spark, root)).where("fundid IS NOT NULL AND orgid IS NOT NULL AND bizdate IS NOT NULL")
    exact_a = u.groupBy("bizdate", F.trim("orgid").alias("branch")).agg(
        F.count_distinct("fundid").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in accounts.join(exact_a, ["bizdate", "branch"]).collect():
        assert abs(r["accounts_est"] - r["exact"]) <= 0.05 * r["exact"] and r["movements"] == r["n"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_percentiles_rank_error(spark, folder):
    root = data_dir(folder)
    rows = persons.unique_persons(persons.lenient_persons(spark, root), ["timestamp", "log_time"]).where(
        "log_time IS NOT NULL")
    lags = rows.select(
        F.to_date("timestamp").alias("day"),
        F.floor((F.unix_micros("timestamp") - F.unix_micros("log_time")) / 1000).alias("lag"),
    )
    by_day = {}
    for r in lags.collect():
        by_day.setdefault(r["day"], []).append(r["lag"])
    for r in persons.approx_lag_percentiles(spark, root).collect():
        values = sorted(by_day[r["day"]])
        n = len(values)
        assert r["messages"] == n
        for q, v in ((0.5, r["p50_lag_ms"]), (0.95, r["p95_lag_ms"]), (0.99, r["p99_lag_ms"])):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(lo <= k <= hi for k in ranks), (r["day"], q)
