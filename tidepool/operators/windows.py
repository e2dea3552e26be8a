"""Event-time windows: tumbling and sliding assignment, closed-window output.

Windows are epoch-aligned ``[start, end)`` intervals, as Spark's ``window``
assigns them.  The aggregation is a plain ``groupBy``, so Spark combines
partial counts on the map side before the shuffle and a hot group key costs
one partial row per task, not one row per event.

A stream in append mode emits a window once, when the watermark (the greatest
event time seen minus a delay) reaches its end.  :func:`closed_windows` gives
the same final result for a stored log read in one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def window_aggregate(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    slide: str | None = None,
    track_max: bool = True,
) -> DataFrame:
    """Aggregate per (window, keys); adds ``window_start`` and ``window_end``.

    With ``track_max`` the greatest event time of each group is kept in
    ``_max_time`` so the closing watermark can be taken from the small
    aggregated table instead of a second pass over the input.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    extra = [F.max(time_col).alias("_max_time")] if track_max else []
    out = df.groupBy(w.alias("_w"), *keys).agg(*aggs, *extra)
    return out.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in out.columns if c != "_w"],
    )


def watermark_value(max_time: Column, delay: str) -> Column:
    """The watermark for a greatest event time and a delay such as ``1 second``."""
    return max_time - F.expr(f"INTERVAL {delay}")


def closed_windows(agg: DataFrame, delay: str, max_col: str = "_max_time") -> DataFrame:
    """Keep windows whose end is at or before the final watermark.

    The watermark is the greatest event time over all groups minus ``delay``,
    taken as a scalar subquery over the aggregated table.  That table (one row
    per window and key) is first written as a table under the shared folder and
    read back, so the input is read, decoded and aggregated once, not once for
    the rows and again for the subquery.
    """
    from tidepool.session import run_dir

    path = run_dir(agg.sparkSession, "closed_windows")
    agg.write.parquet(path)
    agg = agg.sparkSession.read.parquet(path)
    w = agg.select(watermark_value(F.max(max_col), delay)).scalar()
    return agg.where(F.col("window_end") <= w).drop(max_col)


def window_counts(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str],
    count_col: str,
    delay: str | None = "1 second",
    slide: str | None = None,
    out_col: str = "cnt",
) -> DataFrame:
    """Count non-NULL ``count_col`` per (window, keys), closed windows only.

    ``delay=None`` keeps every window, including the last, open ones.
    """
    agg = window_aggregate(
        df, time_col, size, keys, [F.count(count_col).alias(out_col)], slide=slide
    )
    if delay is None:
        return agg.drop("_max_time")
    return closed_windows(agg, delay)
