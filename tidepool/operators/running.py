"""Keyed running totals that stay balanced when one key holds much of the data.

``sum(v) OVER (PARTITION BY key ORDER BY o)`` sends every row of a key to one
task.  When a key can hold a third of all rows, the prefix sum is taken in two
levels instead: rows are cut into ordered chunks of each key (a chunk is a
range of the order column), chunk totals form a small table whose prefix sum
per key is a cheap window, and the running sum inside each chunk is a window
partitioned by (key, chunk).  Per-task work is bounded by the chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stage


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    chunk: Column,
    out_col: str = "running",
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to this one.

    ``chunk`` must be monotone in ``order`` within a key (for example the order
    column divided into fixed ranges), so chunks are contiguous ranges of the
    order.  NULL values count as 0 in the sum.
    """
    keyed = stage(df.withColumn("_chunk", chunk), "running_total")
    totals = keyed.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    before = totals.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col("_chunk").alias("_k_chunk"),
        F.coalesce(
            F.sum("_chunk_sum").over(
                Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    # Keys may be NULL (a NULL key is a group of its own), so match null-safely.
    cond = F.col("_chunk") == F.col("_k_chunk")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{i}"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = keyed.join(before, cond, "inner").drop(*[f"_k_{i}" for i in range(len(keys))], "_k_chunk")
    return joined.withColumn(
        out_col, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    ).drop("_chunk", "_before")


def occurrence_counts(totals: DataFrame, key: str, total_col: str, out_col: str = "cnt",
                      chunk_rows: int = 100_000) -> DataFrame:
    """One row (key, k) for k = 1..n, from a table of (key, n) totals.

    This is the multiset a per-occurrence running count emits.  A key with a
    huge total is first cut into chunks of ``chunk_rows`` counts and the
    chunks are spread over tasks, so no task expands more than one chunk.
    """
    chunks = totals.select(
        key,
        total_col,
        F.explode(
            F.sequence(F.lit(0), F.floor((F.col(total_col) - 1) / F.lit(chunk_rows)).cast("bigint"))
        ).alias("_c"),
    )
    lo = F.col("_c") * F.lit(chunk_rows) + 1
    hi = F.least(F.col(total_col), (F.col("_c") + 1) * F.lit(chunk_rows))
    return chunks.repartition(key, "_c").select(
        key, F.explode(F.sequence(lo, hi)).alias(out_col)
    )
