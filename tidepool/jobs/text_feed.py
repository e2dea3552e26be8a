"""Running word counts over live text, in the order of its lines.

Each occurrence of a word gets the number of times that the word has occurred up
to there.  New lines normally follow all earlier ones, so a batch adds its own
counts to the totals so far.  If a line arrives after lines that follow it, the
later occurrences of its words move up: the batch counts these again as well and
writes their new numbers beside the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import words
from tidepool.operators.running import running_total
from tidepool.session import folder_names, run_dir, stage, stream_files, use_utc
from tidepool.streaming import runner
from tidepool.streaming.once import run_once_per_message
from tidepool.streaming.state import StateTable, newest_by

FEED_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, source STRING, value STRING"
FEED_FILE = "text_feed.parquet"
COUNTS = "seq BIGINT, pos INT, word STRING, cnt BIGINT"
LINES_AT_ONCE = 10_000


def _totals(out: str) -> StateTable:
    return StateTable(f"{out}/totals", "word STRING, total BIGINT, latest BIGINT", newest_by("word"))


def _occurrences(lines: DataFrame) -> DataFrame:
    """Columns seq, pos and word: every word with its place in its line, from 1."""
    return lines.select("seq", F.posexplode(words(F.col("value"))).alias("at", "word")).select("seq", (F.col("at") + 1).alias("pos"), "word")


def add_lines(lines: DataFrame, batch_id: int, out: str) -> None:
    """Count the words of new lines (seq, value) and store the counts under ``out``; a repeated batch replaces its own."""
    spark = lines.sparkSession
    found = _occurrences(lines)
    added = found.groupBy("word").agg(F.count("*").alias("added"), F.min("seq").alias("since"), F.max("seq").alias("until"))
    totals = _totals(out)
    known = stage(added.join(totals.before(spark, batch_id), "word", "left"), "known_words")
    late, moved = known.where("latest > since"), spark.createDataFrame([], "seq BIGINT, pos INT, word STRING")
    first = late.agg(F.min("since")).first()[0]
    if first is not None:
        # Files without later lines are skipped by their statistics.
        earlier = spark.read.schema(COUNTS).parquet(*[f"{out}/counted/batch-{n}" for n in range(batch_id)]).where(F.col("seq") > first)
        moved = earlier.join(late, "word").where("seq > since").select("seq", "pos", "word")
    both = found.withColumn("new", F.lit(True)).unionByName(moved.withColumn("new", F.lit(False))).withColumn("one", F.lit(1).cast("bigint"))
    counted = running_total(both, ["word"], ["seq", "pos"], "one", F.floor(F.col("seq") / LINES_AT_ONCE), "within")
    again = moved.groupBy("word").agg(F.count("*").alias("again"))
    known = known.join(again, "word", "left").select(
        "word", F.coalesce("total", F.lit(0)).alias("total"), "added", F.coalesce("again", F.lit(0)).alias("again"), F.greatest("latest", "until").alias("latest"))
    numbered = counted.join(known, "word").select(
        "seq", "pos", "word", (F.col("total") - F.col("again") + F.col("within")).alias("cnt"), "new")
    numbered = numbered.persist()
    try:
        numbered.where("new").drop("new").write.mode("overwrite").parquet(f"{out}/counted/batch-{batch_id}")
        numbered.where("not new").select("seq", "pos", "cnt", F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{out}/moved/batch-{batch_id}")
    finally:
        numbered.unpersist()
    totals.write(known.select("word", (F.col("total") + F.col("added")).alias("total"), "latest"), batch_id)


def run_counts_in_order(spark: SparkSession, folder: str, out: str, checkpoint: str, file_glob: str | None = None,
                        trigger: str = runner.AVAILABLE_NOW, files_at_once: int | None = None):
    """Follow the text files under ``folder`` and keep the counts under ``out``; lines with one seq count once."""
    lines = stream_files(spark, FEED_SCHEMA, folder, file_glob, files_at_once).select(
        F.lit("").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"), "value")
    return run_once_per_message(
        lines, checkpoint, lambda new, batch_id: add_lines(new.select(F.col("offset").alias("seq"), "value"), batch_id, out), trigger)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Every occurrence with its word's running total, as far as lines have arrived."""
    counted = spark.read.schema(COUNTS).parquet(f"{out}/counted/*") if folder_names(spark, f"{out}/counted") else spark.createDataFrame([], COUNTS)
    if not folder_names(spark, f"{out}/moved"):
        return counted
    moved = spark.read.schema("seq BIGINT, pos INT, cnt BIGINT, batch INT").parquet(f"{out}/moved/*")
    latest = moved.groupBy("seq", "pos").agg(F.max_by("cnt", "batch").alias("latest"))
    return counted.join(latest, ["seq", "pos"], "left").select("seq", "pos", "word", F.coalesce("latest", "cnt").alias("cnt"))


def word_counts_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals in the order of the lines of the stored text feed, read as a stream."""
    use_utc(spark)
    base = run_dir(spark, "word_counts_in_order")
    run_counts_in_order(spark, root, f"{base}/out", f"{base}/checkpoint", FEED_FILE)
    return read_counts(spark, f"{base}/out")


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Every word occurrence in order, with its running total.
COUNTS_IN_ORDER_SQL = """
WITH lines AS (SELECT DISTINCT seq, value FROM text_feed),
found AS (SELECT seq, regexp_extract_all(
    translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+') AS w FROM lines),
toks AS (SELECT seq, unnest(range(1, len(w) + 1))::INTEGER AS pos, unnest(w) AS word FROM found)
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos) AS cnt FROM toks
"""
