"""Jobs over ``ledger_feed``, the ledger as delivered: with corrections and load times.

The feed sends a serial number again when its movement is corrected.  Of two
deliveries the one with the greater feed offset is newer, whatever their load
times say; a delivery that comes twice has the same offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.ledger import CLEANSE_MAPPING, LEDGER_COLUMNS, cleanse, resolve_job_date, yyyymmdd_date
from tidepool.jobs.ledger import LEDGER_CLEANSE_SQL, MONEY, read_cleansed_archive, write_cleansed_archive
from tidepool.session import read_table, run_dir, stream_files, table_path, use_utc
from tidepool.streaming import runner

FEED_TABLE = "ledger_feed"
DELIVERY = ("feed_offset", "loaded_at")
CONTENT = tuple(c for c in LEDGER_COLUMNS if c != "sno")


def feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, FEED_TABLE)


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The newest delivery of each serial number, reduced in each task before the shuffle."""
    others = [c for c in deliveries.columns if c != "sno"]
    newest = deliveries.groupBy("sno").agg(F.max_by(F.struct(*others), "feed_offset").alias("_d"))
    return newest.select(*[F.col("sno") if c == "sno" else F.col(f"_d.{c}").alias(c) for c in deliveries.columns])


def ledger_latest_correction(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivery of each serial number that was delivered with differing contents."""
    content = F.struct(*CONTENT)
    per_sno = feed(spark, root).groupBy("sno").agg(
        F.max_by(F.struct(*DELIVERY, *CONTENT), "feed_offset").alias("_d"),
        F.min(content).alias("_least"), F.max(content).alias("_most"),
    )
    return per_sno.where(~F.col("_least").eqNullSafe(F.col("_most"))).select(
        *[f"_d.{c}" for c in DELIVERY], "sno", *[f"_d.{c}" for c in CONTENT])


def ledger_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Net flow of each business day, branch and currency as known when the day closed, and now.

    A delivery was valid at its day's close if it had been loaded by then and no
    newer one had.
    """
    rows = feed(spark, root).select(
        "sno", *DELIVERY, "bizdate", F.trim("orgid").alias("branch"), F.trim("moneytype").alias("currency"), "fundeffect",
    ).dropDuplicates(["feed_offset"])
    newer = Window.partitionBy("sno").orderBy(F.desc("feed_offset")).rowsBetween(Window.unboundedPreceding, -1)
    close = F.date_add(yyyymmdd_date(F.col("bizdate")), 1).cast("timestamp")
    known = rows.withColumn("_replaced_at", F.min("loaded_at").over(newer)).withColumn("_close", close).where("_close is not null")
    flagged = known.withColumn("_current", F.col("_replaced_at").isNull()).withColumn(
        "_closed", (F.col("loaded_at") < F.col("_close")) & (F.col("_current") | (F.col("_replaced_at") >= F.col("_close"))))
    net = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("fundeffect"))), F.lit(0)).cast(MONEY)
    return flagged.where("_closed or _current").groupBy("bizdate", "branch", "currency").agg(
        net("_closed").alias("closed_net"), net("_current").alias("current_net"),
    ).withColumn("restated", (F.col("current_net") - F.col("closed_net")).cast(MONEY))


def account_daily_balance(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 3, 4),
                          last: dt.date = dt.date(2024, 3, 10)) -> DataFrame:
    """End-of-day balance of each account and currency for each day from ``first`` to ``last``.

    Movements are summed per day first, those before the period into its first
    day, so an account has at most one row a day when balances are carried on.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    numbers = F.array(*[F.lit(int(f"{d:%Y%m%d}")) for d in days])
    moves = newest_deliveries(feed(spark, root).select("sno", "feed_offset", "fundid", "moneytype", "fundeffect", "bizdate")).where(
        F.col("fundid").isNotNull() & F.col("fundeffect").isNotNull() & (F.col("bizdate") <= int(f"{last:%Y%m%d}")))
    slot = F.size(F.filter(numbers, lambda d: d < F.col("bizdate")))
    per_day = moves.withColumn("slot", slot).groupBy("fundid", F.trim("moneytype").alias("currency"), "slot").agg(
        F.count(F.when(F.col("bizdate") == F.get(numbers, F.col("slot")), 1)).alias("own"), F.sum("fundeffect").alias("net"))
    account = Window.partitionBy("fundid", "currency").orderBy("slot")
    carried = per_day.select("fundid", "currency", "slot", "own", F.sum("net").over(account).cast(MONEY).alias("balance"),
                             F.lead("slot", 1, len(days)).over(account).alias("_next"))
    return carried.select("*", F.explode(F.sequence("slot", F.col("_next") - 1)).alias("_at")).select(
        "fundid", "currency", F.date_add(F.lit(first), F.col("_at")).alias("day"),
        F.when(F.col("_at") == F.col("slot"), F.col("own")).otherwise(0).cast("bigint").alias("movements"), "balance")


def load_business_date(deliveries: DataFrame, archive: str, job_date: int, started: dt.datetime | None = None) -> None:
    """Replace one business date of the cleansed archive, or all of it for job date -1.

    Only deliveries loaded before ``started`` are seen.  A date without rows
    leaves an empty partition; other partitions stay as they are.
    """
    if started is not None:
        deliveries = deliveries.where(F.col("loaded_at") < F.lit(started))
    rows = cleanse(newest_deliveries(deliveries))
    if job_date == -1:
        write_cleansed_archive(rows, archive, mode="overwrite")
    else:
        rows.where(F.col("etl_dt") == str(job_date)).drop("etl_dt").write.mode("overwrite").parquet(f"{archive}/etl_dt={job_date}")


FIRST_LOAD = {"job_date": -1, "started": dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)}
DAILY_LOAD = {"job_date": 20240306}


def ledger_daily_load(spark: SparkSession, root: str, runs: tuple[dict, ...] = (FIRST_LOAD, DAILY_LOAD)) -> DataFrame:
    """Run configured loads one after another into a new archive and read it back.

    A run's configuration may name ``job_date`` (else the environment's date or
    yesterday) and ``started``.
    """
    archive = run_dir(spark, "ledger_daily_load")
    for config in runs:
        load_business_date(feed(spark, root), archive, resolve_job_date(config.get("job_date")), config.get("started"))
    return read_cleansed_archive(spark, archive)


CURRENT_TABLE_JOB = {"source": f"{FEED_TABLE}.parquet", "mapping": CLEANSE_MAPPING, "trigger": runner.AVAILABLE_NOW}


def follow_feed(spark: SparkSession, folder: str, base: str, job: dict, schema: StructType):
    """Stream new deliveries in ``folder`` into a change table, resuming from the checkpoint in ``base``.

    Each micro-batch leaves the newest delivery of each of its serial numbers,
    also those that no longer belong into the ledger, so late and repeated
    deliveries can be told from new ones.
    """
    rows = stream_files(spark, schema, folder, job["source"])

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        newest_deliveries(batch).write.mode("overwrite").parquet(f"{base}/changes/batch={batch_id}")

    return runner.run(rows, f"{base}/checkpoint", sink="foreach_batch", foreach_batch=keep_newest, trigger=job["trigger"])


def publish_current(spark: SparkSession, root: str, base: str, job: dict = CURRENT_TABLE_JOB) -> DataFrame:
    """Write the current cleansed ledger from all changes as a new table partitioned by ``etl_dt``."""
    schema = spark.read.parquet(table_path(root, FEED_TABLE)).schema
    changes = spark.read.schema(schema).parquet(f"{base}/changes").select(*schema.names)
    table = run_dir(spark, "ledger-current")
    write_cleansed_archive(cleanse(newest_deliveries(changes), job["mapping"]), table)
    return read_cleansed_archive(spark, table)


def ledger_current_table(spark: SparkSession, root: str, job: dict = CURRENT_TABLE_JOB) -> DataFrame:
    """Follow the feed up to its end and return the current cleansed ledger."""
    use_utc(spark)
    base = job.get("checkpoint_location") or run_dir(spark, "ledger_current_table")
    follow_feed(spark, root, base, job, feed(spark, root).schema)
    return publish_current(spark, root, base, job)


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Each serial number's newest delivery, where contents differed between deliveries.
LATEST_CORRECTION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ledger_feed),
c AS (SELECT sno FROM (SELECT DISTINCT sno, {', '.join(CONTENT)} FROM d) GROUP BY sno HAVING count(*) > 1)
SELECT {', '.join(DELIVERY)}, sno, {', '.join(CONTENT)} FROM d WHERE sno IN (SELECT sno FROM c)
QUALIFY row_number() OVER (PARTITION BY sno ORDER BY feed_offset DESC) = 1
"""

# Net flows at each day's own close, found by looking at the feed as of that moment, and now.
RESTATEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_feed),
days AS (SELECT DISTINCT bizdate, try_strptime(CAST(bizdate AS VARCHAR), '%Y%m%d') AS day FROM d
         WHERE regexp_full_match(CAST(bizdate AS VARCHAR), '[0-9]{8}')),
closed AS (SELECT days.bizdate AS closing, d.* FROM days JOIN d ON d.loaded_at < CAST(day + INTERVAL 1 DAY AS TIMESTAMPTZ)
           WHERE day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY days.bizdate, sno ORDER BY feed_offset DESC) = 1),
latest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY sno ORDER BY feed_offset DESC) = 1),
both_nets AS (
  SELECT bizdate, trim(orgid) AS branch, trim(moneytype) AS currency, fundeffect AS a, 0 AS b FROM closed WHERE bizdate = closing
  UNION ALL
  SELECT bizdate, trim(orgid), trim(moneytype), 0, fundeffect FROM latest WHERE bizdate IN (SELECT bizdate FROM days WHERE day IS NOT NULL))
SELECT bizdate, branch, currency, coalesce(sum(a), 0)::DECIMAL(38,2), coalesce(sum(b), 0)::DECIMAL(38,2),
       (coalesce(sum(b), 0) - coalesce(sum(a), 0))::DECIMAL(38,2)
FROM both_nets GROUP BY ALL
"""

# Every account's movements summed up to each day of the period.
DAILY_BALANCE_SQL = """
WITH m AS (SELECT fundid, trim(moneytype) AS currency, fundeffect, bizdate FROM (
  SELECT * FROM ledger_feed QUALIFY row_number() OVER (PARTITION BY sno ORDER BY feed_offset DESC) = 1)
  WHERE fundid IS NOT NULL AND fundeffect IS NOT NULL AND bizdate IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-04', DATE '2024-03-10', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT fundid, currency, day, count(*) FILTER (bizdate = CAST(strftime(day, '%Y%m%d') AS INTEGER)), sum(fundeffect)::DECIMAL(38,2)
FROM m JOIN days ON bizdate <= CAST(strftime(day, '%Y%m%d') AS INTEGER) GROUP BY fundid, currency, day
"""

_NEWEST_SQL = "(SELECT * FROM ledger_feed WHERE {} QUALIFY row_number() OVER (PARTITION BY sno ORDER BY feed_offset DESC) = 1)"

# The cleansed ledger from each serial number's newest delivery.
CURRENT_TABLE_SQL = LEDGER_CLEANSE_SQL.replace("ledger_log", _NEWEST_SQL.format("true"))

# The archive after a load of all dates on 8 March and a later one of 6 March alone.
DAILY_LOAD_SQL = (
    "SELECT * FROM (" + LEDGER_CLEANSE_SQL.replace("ledger_log", _NEWEST_SQL.format("loaded_at < TIMESTAMPTZ '2024-03-08 00:00:00+00'"))
    + ") WHERE etl_dt <> '20240306' UNION ALL SELECT * FROM (" + CURRENT_TABLE_SQL + ") WHERE etl_dt = '20240306'"
)
