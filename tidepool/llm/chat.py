"""Chat transcripts for training: collapse logged snapshots, then render the rest.

A chat service often logs a conversation again after each turn, so most logged
conversations are the beginning of a longer one.  Each turn gets a rolling hash
of all turns up to it.  A conversation whose last hash stands inside another is
contained in it and goes; of equal conversations the one with the smallest id
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.running import running_total
from tidepool.session import read_table, stage

PART_TURNS = 256
_CHUNK_TURNS = 4096


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``prefix``: a hash of all turns of the conversation up to this one, with their places.

    The hash is a running sum, so a very long conversation is summed in chunks.
    """
    own = F.xxhash64("turn", "role", F.col("role").isNull(), "text", F.col("text").isNull())
    chunk = F.floor(F.coalesce("turn", F.lit(-1)) / _CHUNK_TURNS)
    return running_total(turns.withColumn("_own", own.cast("decimal(20,0)")), ["conv_id"], ["turn", "role", "text"],
                         "_own", chunk, "prefix").drop("_own")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Columns conv_id and copies: conversations that no longer one begins with, and how often each was logged."""
    hashed = stage(with_prefix_hashes(turns).select("conv_id", "turn", "prefix", F.struct("turn", "role", "text").alias("place")),
                   "turn-prefixes")
    last = hashed.groupBy("conv_id").agg(F.max_by("prefix", "place").alias("prefix"))
    last = stage(last, "whole-conversations")
    inner = hashed.select("conv_id", "prefix").join(
        last.select(F.col("conv_id").alias("_id"), F.col("prefix").alias("_last")),
        F.col("conv_id").eqNullSafe(F.col("_id"))).where("prefix != _last").select("prefix").distinct()
    return last.join(inner, "prefix", "left_anti").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")).select("conv_id", "copies")


def _escaped(text: Column) -> Column:
    """``text`` with a backslash more inside each ``<|`` and ``|>``, so that it can't pass for a marker."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def render(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, copies, n_turns and text: each maximal conversation as training text.

    A turn is ``<|role|>``, its text and ``<|end|>`` on lines of their own.
    Markers inside a role or text get a backslash (``<\\|end|\\>``), and one more if
    they have some, so taking one away gives the original.
    Turns are sorted in parts, which are then put together in order.
    Rows that repeat a turn exactly count once.  Turns are ordered by turn, role
    and text; a NULL role is ``unknown``, a NULL text is empty.
    """
    turns = stage(conversations.select("conv_id", "turn", "role", "text").distinct(), "turns")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_id")
    rendered = F.concat(
        F.lit("<|"), _escaped(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"), _escaped(F.coalesce("text", F.lit(""))), F.lit("\n<|end|>\n"))
    part = F.floor(F.col("turn") / PART_TURNS).alias("part")
    parts = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("_id"))).groupBy("conv_id", part, "copies").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered.alias("line")))).alias("lines")
    ).select("conv_id", "copies", "n_turns", F.struct("part", F.array_join("lines.line", "").alias("text")).alias("part"))
    return parts.groupBy("conv_id", "copies").agg(F.sum("n_turns").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conv_id", "copies", "n_turns", F.array_join("parts.text", "").alias("text"))


def training_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All maximal conversations stored under ``root``, rendered."""
    return render(read_table(spark, root, "conversations"))
