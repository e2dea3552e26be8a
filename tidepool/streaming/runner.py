"""Running Structured Streaming queries from jobs.

A job builds a streaming DataFrame and hands it to :func:`run` with a sink.
The trigger is either ``"available_now"`` (consume everything present, then
stop: a catch-up run over stored logs) or an interval such as ``"60 seconds"``
(a long-running job whose progress is checkpointed every interval).  The
checkpoint location holds source offsets and operator state, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"
CHECKPOINT_INTERVAL = "60 seconds"


def _with_trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(
    df: DataFrame,
    checkpoint: str,
    *,
    sink: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    partition_by: Sequence[str] = (),
    options: dict | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: str = AVAILABLE_NOW,
    name: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Start ``df`` as a streaming query into ``sink`` and, by default, wait.

    ``sink`` is a file format (``parquet``, ``csv``, ``json``, ``text``),
    ``kafka``, ``console`` or ``foreach_batch``.  File sinks commit each
    micro-batch exactly once through their metadata log.  With
    ``trigger=available_now`` the call returns when the input is consumed; a
    failure inside the query is raised here.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if sink == "foreach_batch":
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if path is not None:
            writer = writer.option("path", path)
    query = _with_trigger(writer, trigger).start()
    if wait and trigger == AVAILABLE_NOW:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
    return query


def finish_together(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all queries end; if one fails, stop the others and raise its error."""
    try:
        while running := [q for q in queries if q.isActive]:
            running[0].awaitTermination(1)
            if any(q.exception() for q in queries):
                break
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception():
            raise q.exception()
