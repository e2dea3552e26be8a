"""Streaming jobs over the ledger feed: cleanse to files, and minute flows.

The feed arrives as files in a folder.  The file source records in its
checkpoint which files each micro-batch read, and the file sink commits each
micro-batch once, so a job stopped and restarted from its checkpoint delivers
every kept row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.ledger import CASH_CODES, CLEANSE_MAPPING, LEDGER_COLUMNS, cleanse
from tidepool.jobs.ledger import CLEANSED_SCHEMA, MONEY, minute_flow_input
from tidepool.session import run_dir, stream_files, use_utc
from tidepool.streaming import runner

LEDGER_SCHEMA = (
    "sno BIGINT, custid BIGINT, custname STRING, fundid BIGINT, moneytype STRING, orgid STRING, "
    "fundeffect DECIMAL(19,2), operdate INT, orderdate INT, ordertime INT, digestid STRING, bizdate INT"
)
LEDGER_FILE = "ledger_log.parquet"


def ledger_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """New ledger files in ``folder`` as a stream of movements."""
    return stream_files(spark, LEDGER_SCHEMA, folder, file_glob)


def run_cleanse_stream(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    trigger: str = runner.AVAILABLE_NOW,
):
    """Cleanse new ledger files into a Parquet folder, checkpointed at ``checkpoint``."""
    use_utc(spark)
    rows = cleanse(ledger_stream(spark, folder, file_glob), CLEANSE_MAPPING, CASH_CODES)
    return runner.run(rows, checkpoint, sink="parquet", path=out_path, trigger=trigger)


def read_cleansed(spark: SparkSession, path: str) -> DataFrame:
    """The rows a cleanse stream committed."""
    return spark.read.schema(CLEANSED_SCHEMA).parquet(path)


def ledger_minute_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per-branch cash flows in one-minute windows of order time, as a stream.

    The watermark trails the greatest order time by 1 s; exact repeats are
    dropped per (row, window), so the repeat state expires with the window.
    Closed windows go to a Parquet sink, which is read back.
    """
    use_utc(spark)
    base = run_dir(spark, "ledger_minute_flows")
    rows = minute_flow_input(ledger_stream(spark, root, LEDGER_FILE))
    rows = rows.withWatermark("event_time", "1 second").withColumn("w", F.window("event_time", "1 minute"))
    rows = rows.dropDuplicates([*LEDGER_COLUMNS, "w"])
    agg = rows.groupBy("w", "branch").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("fundeffect").cast(MONEY).alias("net")
    )
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "branch", "movements", "net")
    runner.run(out, f"{base}/checkpoint", sink="parquet", path=f"{base}/out")
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, branch STRING, movements BIGINT, net DECIMAL(38,2)"
    ).parquet(f"{base}/out")
