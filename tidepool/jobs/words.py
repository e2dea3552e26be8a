"""Word-count jobs over text lines.

Words are counted with a plain ``groupBy``, so counts are combined inside each
task before the shuffle: a word that makes up a tenth of all words costs one
partial row per task.  The per-occurrence running count is rebuilt from the
totals in bounded chunks, never by expanding a hot word in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import UNICODE_WORD, words
from tidepool.operators.running import occurrence_counts
from tidepool.session import run_dir, stream_files, use_utc
from tidepool.sinks.files import write_text
from tidepool.sources.text import text_lines


def tokens(lines: DataFrame, pattern: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(words(F.col("value"), pattern)).alias("word"))


def word_totals(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """(word, cnt): the final total of every word."""
    return tokens(lines, pattern).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word histogram over all text lines."""
    use_utc(spark)
    return word_totals(text_lines(spark, root))


def word_count_unicode(spark: SparkSession, root: str) -> DataFrame:
    """Word histogram with Unicode words (letters, marks, digits, underscore)."""
    use_utc(spark)
    return word_totals(text_lines(spark, root), UNICODE_WORD)


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per text file."""
    use_utc(spark)
    toks = tokens(text_lines(spark, root), keep=("file",))
    return toks.groupBy("file", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence with its word's running count: (w, 1) .. (w, n)."""
    use_utc(spark)
    return occurrence_counts(word_count_totals(spark, root), "word", "cnt", "cnt")


def running_count_lines(counts: DataFrame) -> DataFrame:
    """Running counts as text lines ``(word,n)``."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("line")
    )


def word_count_file_output(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the running counts as text lines ``(word,n)`` and read them back."""
    path = out_path or run_dir(spark, "word_count_file_output")
    write_text(running_count_lines(word_count_running(spark, root)), path, "line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def top_words(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word in binary order.

    ``orderBy(...).limit(n)`` keeps ``n`` rows per task before merging, so
    ranking touches only ``n`` rows per task.
    """
    top = word_count_totals(spark, root).orderBy(F.desc("cnt"), F.col("word")).limit(n)
    w = Window.orderBy(F.desc("cnt"), F.col("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def approx_top_words(
    spark: SparkSession, root: str, support: float = 0.01, max_tracked: int = 10_000
) -> DataFrame:
    """Heavy-hitter words in one pass with a bounded frequent-items sketch.

    Each task keeps a sketch of at most ``max_tracked`` words whose counts err
    by a small fraction of all words; sketches merge across tasks.  Words whose
    estimate reaches three quarters of ``support`` of all words are reported,
    so every word at or above ``support`` is found and none below half of it.
    """
    use_utc(spark)
    toks = tokens(text_lines(spark, root))
    k = int(2 / support)
    agg = toks.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {k}, {max_tracked})").alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(0.75 * support)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("cnt_est")
    )


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Vocabulary size per file by HyperLogLog++, with the exact token count."""
    use_utc(spark)
    lines = text_lines(spark, root)
    toks = lines.select("file", F.explode_outer(words(F.col("value"))).alias("word"))
    return toks.groupBy("file").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_est"),
        F.count("word").alias("tokens"),
    )


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Word occurrences: ASCII letters lower-cased, runs of [a-z0-9_].
WORD_TOKENS_SQL = """
WITH toks AS (
  SELECT file, unnest(regexp_extract_all(
      translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+')) AS word
  FROM text_lines
)
"""

# The total of every word.
WORD_COUNT_TOTALS_SQL = WORD_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM toks GROUP BY word"

# Word totals per file.
WORD_COUNT_PER_FILE_SQL = WORD_TOKENS_SQL + "SELECT file, word, count(*) AS cnt FROM toks GROUP BY file, word"

# Each word's running counts 1..n.
WORD_COUNT_RUNNING_SQL = WORD_TOKENS_SQL + """
SELECT word, unnest(range(1, cnt + 1)) AS cnt FROM (SELECT word, count(*) AS cnt FROM toks GROUP BY word)
"""

# Running counts as (word,n) lines.
WORD_COUNT_LINES_SQL = WORD_TOKENS_SQL + """
SELECT '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS line FROM (
  SELECT word, unnest(range(1, cnt + 1)) AS n FROM (SELECT word, count(*) AS cnt FROM toks GROUP BY word))
"""

# The twenty most frequent words, ties by word.
TOP_WORDS_SQL = WORD_TOKENS_SQL + """
SELECT rank::INTEGER AS rank, word, cnt FROM (
  SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank
  FROM (SELECT word, count(*) AS cnt FROM toks GROUP BY word)) WHERE rank <= 20
"""

# Unicode word totals.
WORD_COUNT_UNICODE_SQL = r"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(regexp_extract_all(lower(value), '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM text_lines)
GROUP BY word
"""


# --- streaming totals -------------------------------------------------------------

TEXT_LINES_FILE = "text_lines.parquet"
LINE_SCHEMA = "file STRING, line_no BIGINT, value STRING"
TOTALS_SCHEMA = "word STRING, cnt BIGINT, batch BIGINT"


def run_word_totals_stream(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                           file_glob: str = TEXT_LINES_FILE, trigger: str = "available_now"):
    """Keep running word totals over a stream of text lines (update mode).

    The state store holds one total per word; each micro-batch emits the
    words whose totals changed, and ``foreachBatch`` appends them tagged with
    the batch id, so the newest row per word is its current total.  A replayed
    batch rewrites its own folder.
    """
    from tidepool.streaming import runner

    lines = stream_files(spark, LINE_SCHEMA, folder, file_glob)
    totals = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def _append(batch, batch_id):
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_path}/batch={batch_id}"
        )

    return runner.run(totals, checkpoint, sink="foreach_batch", output_mode="update",
                      foreach_batch=_append, trigger=trigger)


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest total of every word written by :func:`run_word_totals_stream`."""
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(out_path)
    latest = rows.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))
    return latest


def word_count_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming word totals over the stored lines; the final table of totals."""
    use_utc(spark)
    base = run_dir(spark, "word_count_stream_totals")
    run_word_totals_stream(spark, root, f"{base}/out", f"{base}/checkpoint")
    return current_totals(spark, f"{base}/out")


RUNNING_OUTPUT = "word STRING, cnt BIGINT"
RUNNING_STATE = "total BIGINT"
COMBINED_WORDS = 100_000


def _combined(toks: DataFrame) -> DataFrame:
    """(word, n) with a few rows per word and task, for streams, where ``groupBy`` would keep state."""

    def _combine(frames):
        from collections import Counter

        import pandas as pd

        seen = Counter()
        for frame in frames:
            seen.update(frame["word"])
            if len(seen) >= COMBINED_WORDS:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return toks.mapInPandas(_combine, "word STRING, n BIGINT")


def running_counts_stream(lines: DataFrame, emit_rows: int = 100_000) -> DataFrame:
    """Per-occurrence running counts of a stream of lines (append mode).

    Spark's streaming aggregation emits one new total per word and batch, not
    one per occurrence, so a grouped stateful function keeps each word's total
    and emits the range p+1..p+k for the k occurrences of a batch.  Occurrences
    are combined inside each task before the shuffle, and ranges are cut into
    pieces of ``emit_rows`` that are spread over tasks before they become rows,
    so no task handles every occurrence of a hot word.  The output does not
    depend on the order of lines.
    """

    def _range(key, batches, state):
        import pandas as pd

        total = int(state.get[0]) if state.exists else 0
        end = total + sum(int(b["n"].sum()) for b in batches)
        state.update((end,))
        yield pd.DataFrame({"word": [key[0]], "first": [total + 1], "last": [end]})

    ranges = _combined(tokens(lines)).groupBy("word").applyInPandasWithState(
        _range, "word STRING, first BIGINT, last BIGINT", RUNNING_STATE, "append", "NoTimeout"
    )
    pieces = ranges.select("word", "last", F.explode(F.sequence("first", "last", F.lit(emit_rows))).alias("first"))
    stop = F.least("last", F.col("first") + F.lit(emit_rows - 1))
    return pieces.repartition("word", "first").select("word", F.explode(F.sequence("first", stop)).alias("cnt"))


def run_running_counts_to_text(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                               file_glob: str = TEXT_LINES_FILE, trigger: str = "available_now"):
    """Stream new lines into text files of ``(word,n)`` running-count lines."""
    from tidepool.streaming import runner

    lines = stream_files(spark, LINE_SCHEMA, folder, file_glob)
    out = running_count_lines(running_counts_stream(lines)).withColumnRenamed("line", "value")
    return runner.run(out, checkpoint, sink="text", path=out_path, trigger=trigger)


def word_count_file_output_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming running word count written as text lines, read back."""
    use_utc(spark)
    base = run_dir(spark, "word_count_file_output_stream")
    run_running_counts_to_text(spark, root, f"{base}/out", f"{base}/checkpoint")
    return spark.read.text(f"{base}/out").select(F.col("value").alias("line"))


def word_count_running_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming per-occurrence running counts, through a Parquet sink."""
    from tidepool.streaming import runner

    use_utc(spark)
    base = run_dir(spark, "word_count_running_stream")
    lines = stream_files(spark, LINE_SCHEMA, root, TEXT_LINES_FILE)
    runner.run(running_counts_stream(lines), f"{base}/checkpoint", sink="parquet", path=f"{base}/out")
    return spark.read.schema(RUNNING_OUTPUT).parquet(f"{base}/out")
