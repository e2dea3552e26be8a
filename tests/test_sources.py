"""Start offsets, range predicates and relational round trips."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.sources import topics


def messages(spark, partitions=100, per=20):
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("t", p, o, t0 + dt.timedelta(seconds=o), None, f"m{p}-{o}") for p in range(partitions) for o in range(per)]
    return spark.createDataFrame(rows, topics.MESSAGE_SCHEMA)


def test_start_offsets_inline_and_joined_agree(spark):
    df = messages(spark)
    starts = {"t": {p: p % 25 for p in range(0, 100, 2)}}
    joined = topics.from_offsets(df, starts)
    few = {"t": {p: o for p, o in list(starts["t"].items())[:10]}}
    inline = topics.from_offsets(df, few)
    expect_joined = {(r["partition"], r["offset"]) for r in df.collect()
                     if r["partition"] not in starts["t"] or r["offset"] >= starts["t"][r["partition"]]}
    expect_inline = {(r["partition"], r["offset"]) for r in df.collect()
                     if r["partition"] not in few["t"] or r["offset"] >= few["t"][r["partition"]]}
    assert {(r["partition"], r["offset"]) for r in joined.collect()} == expect_joined
    assert {(r["partition"], r["offset"]) for r in inline.collect()} == expect_inline


def test_recorded_end_offsets(spark):
    df = messages(spark, partitions=3, per=10)
    cut = F.lit(dt.datetime(2024, 3, 4, 0, 0, 5, tzinfo=dt.timezone.utc))
    ends = topics.collect_offsets(topics.recorded_end_offsets(df, cut))
    assert ends == {"t": {0: 5, 1: 5, 2: 5}}
    assert topics.from_offsets(df, ends).count() == 15


def test_text_files_number_lines_per_file(spark, tmp_path):
    from tidepool.sources.text import inline_rows, text_files

    # Made-up text files with an empty line and punctuation.
    (tmp_path / "a.txt").write_text("Go, go--GO!\n\n'twas Ann's\n")
    (tmp_path / "b.txt").write_text("a_b 42\nnaïve\n")
    rows = sorted((r["file"].rsplit("/", 1)[-1], r["line_no"], r["value"]) for r in text_files(spark, str(tmp_path)).collect())
    assert rows == [("a.txt", 1, "Go, go--GO!"), ("a.txt", 2, ""), ("a.txt", 3, "'twas Ann's"),
                    ("b.txt", 1, "a_b 42"), ("b.txt", 2, "naïve")]
    from tidepool.jobs.words import word_totals
    totals = {r["word"]: r["cnt"] for r in word_totals(text_files(spark, str(tmp_path))).collect()}
    assert totals == {"go": 3, "twas": 1, "ann": 1, "s": 1, "a_b": 1, "42": 1, "na": 1, "ve": 1}
    assert inline_rows(spark, ["x", "y"]).count() == 2
