"""As-of join: each row gets the values that were in force at its time.

Rows and changes are put into one order by time, and each row takes the last
change before it.  A window over a whole key would move a hot key into one task,
so time is cut into chunks: a window runs inside each (key, chunk), and the last
change of earlier chunks comes from a small table of one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.sequence import time_chunks
from tidepool.session import stage


def as_of_join(rows: DataFrame, changes: DataFrame, key: str, at: str, *values: str, target_rows: int = 2_000_000) -> DataFrame:
    """Add ``values`` as ``changes`` had them at each row's time, its own moment included.

    Both sides have ``key`` and a timestamp ``at``; each of ``values`` is a struct in
    ``changes``, and NULL there means that the change does not concern it.  At one
    moment a key has one change for each value.  Every row is kept; without an
    earlier change, a NULL key or a NULL time the values are NULL.
    """
    own = rows.select(key, at, F.struct(*rows.columns).alias("_row"), *[F.lit(None).cast(changes.schema[v].dataType).alias(v) for v in values])
    both = stage(own.unionByName(changes.where(F.col(key).isNotNull()).select(key, at, F.lit(None).cast(own.schema["_row"].dataType).alias("_row"), *values)), "as_of")
    both = both.withColumn("_chunk", time_chunks(both, [key], at, target_rows))
    last = both.groupBy(key, "_chunk").agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col(at))).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(F.col(key).alias("_key"), F.col("_chunk").alias("_at"), *[F.last(v, True).over(earlier).alias(f"_before_{v}") for v in values])
    inside = Window.partitionBy(key, "_chunk").orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    joined = both.join(before, F.col(key).eqNullSafe(F.col("_key")) & F.col("_chunk").eqNullSafe(F.col("_at")))
    found = joined.select("_row", *[F.coalesce(F.last(v, True).over(inside), f"_before_{v}").alias(v) for v in values])
    return found.where("_row is not null").select("_row.*", *values)
