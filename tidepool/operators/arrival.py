"""Watermarks in arrival order over a stored log, and the late rows they drop.

A live stream judges a message against the watermark built from the messages
that arrived before it.  Over a stored log this is a running maximum in
arrival order.  A single unpartitioned window would move the whole log into
one task, so the maximum is taken in two levels:

1. messages are grouped into short arrival buckets (contiguous ranges of the
   arrival order); each bucket's greatest event time forms a small table, one
   row per bucket, whose prefix maximum is a window over that small table;
2. inside each bucket a window partitioned by the bucket gives the running
   maximum of earlier messages in the same bucket.

The two are combined per message.  Work per task is one bucket, and the
bucket width bounds it however the keys are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.windows import watermark_value
from tidepool.session import stage

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def _bucket(ts_col: str, width_seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def arrival_watermark(
    df: DataFrame,
    event_col: str,
    delay: str = "1 second",
    order: Sequence[str] = ARRIVAL_ORDER,
    bucket_seconds: int = 1,
    out_col: str = "watermark",
) -> DataFrame:
    """Add the watermark each message meets on arrival.

    It is the greatest ``event_col`` among messages strictly earlier in
    ``order`` (whose first column is the arrival time), minus ``delay``; NULL
    for the first message.  Ties in ``order`` must not occur.
    """
    arrival = order[0]
    b = stage(df.withColumn("_bucket", _bucket(arrival, bucket_seconds)), "arrival_watermark")
    per_bucket = b.groupBy("_bucket").agg(F.max(event_col).alias("_bucket_max"))
    earlier_buckets = per_bucket.select(
        "_bucket",
        F.max("_bucket_max")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        b.join(earlier_buckets, "_bucket")
        .withColumn("_before_row", F.max(event_col).over(within))
        .withColumn(
            out_col,
            watermark_value(F.greatest("_before_bucket", "_before_row"), delay),
        )
        .drop("_bucket", "_before_bucket", "_before_row")
    )


def batch_watermark(
    df: DataFrame,
    batch_col: str,
    event_col: str,
    delay: str = "1 second",
    out_col: str = "watermark",
) -> DataFrame:
    """Add the watermark in force while micro-batch ``batch_col`` runs.

    That is the greatest ``event_col`` over all earlier batches minus
    ``delay``, NULL for the first batch.  One row per batch is aggregated and
    joined back, so no step holds more than one batch's rows.
    """
    df = stage(df, "batch_watermark")
    per_batch = df.groupBy(batch_col).agg(F.max(event_col).alias("_batch_max"))
    before = per_batch.select(
        batch_col,
        watermark_value(
            F.max("_batch_max").over(
                Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            delay,
        ).alias(out_col),
    )
    return df.join(before, batch_col)
