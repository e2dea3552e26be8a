"""The previous row's value in an order, per key, without one task per key.

``lag(v) OVER (PARTITION BY key ORDER BY o)`` moves a whole key to one task.
Here the order is cut into chunks (ranges of ``o``): inside a chunk the lag is
a window partitioned by (key, chunk); the first row of a chunk takes the last
value of the key's previous non-empty chunk, found with a window over a small
table of one row per (key, chunk).  Work per task is bounded by chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stage


def time_chunks(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    target_rows: int = 2_000_000,
    probe_seconds: int = 3600,
) -> Column:
    """A chunk column over ``ts_col`` sized so no chunk of a key exceeds ``target_rows``.

    One aggregate measures the busiest (key, hour) of ``df`` (pass a staged
    frame, so this reads the staged table); the chunk width is the hour
    scaled down by how far that count exceeds ``target_rows``, in whole
    seconds, at least one second.
    """
    probe = F.floor(F.unix_seconds(ts_col) / F.lit(probe_seconds))
    busiest = df.groupBy(*keys, probe.alias("_probe")).count().agg(F.max("count")).first()[0] or 0
    width = probe_seconds if busiest <= target_rows else max(1, int(probe_seconds * target_rows // busiest))
    return F.floor(F.unix_seconds(ts_col) / F.lit(width)).cast("bigint")


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    out_col: str = "prev",
    stage_input: bool = True,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row of the same key in ``order``.

    ``chunk`` must be monotone in ``order`` within a key.  NULL for the key's
    first row.  Keys may be NULL; a NULL key is a group of its own.
    """
    keyed = df.withColumn("_chunk", chunk)
    keyed = stage(keyed, "previous_value") if stage_input else keyed
    order_struct = F.struct(*order)
    last = keyed.groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), order_struct).alias("_last"))
    before = last.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col("_chunk").alias("_k_chunk"),
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_prev_chunk_last"),
    )
    cond = F.col("_chunk") == F.col("_k_chunk")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{i}"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    joined = keyed.join(before, cond, "inner").drop(*[f"_k_{i}" for i in range(len(keys))], "_k_chunk")
    first_in_chunk = F.row_number().over(inside) == 1
    return joined.withColumn(
        out_col,
        F.when(first_in_chunk, F.col("_prev_chunk_last")).otherwise(F.lag(value).over(inside)),
    ).drop("_chunk", "_prev_chunk_last")
