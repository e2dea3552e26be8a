"""Jobs over the cash-ledger feed ``ledger_log``.

The feed repeats some rows exactly (a replay) and re-sends some serial numbers
with another amount (a correction).  Jobs that count money remove exact repeats
with ``distinct`` over all twelve columns, a hash shuffle on the whole row that
no hot customer or account can skew, and keep corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.ledger import (
    CASH_CODES,
    CLEANSE_MAPPING,
    LEDGER_COLUMNS,
    business_date_rows,
    cleanse,
    yyyymmdd_date,
)
from tidepool.operators.running import running_total
from tidepool.session import read_table, run_dir, use_utc
from tidepool.sinks.files import write_table

LEDGER_TABLE = "ledger_log"
MONEY = "decimal(38,2)"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, LEDGER_TABLE)


def unique_rows(df: DataFrame) -> DataFrame:
    """The ledger without exact repeats (all twelve columns equal, NULLs equal)."""
    return df.select(*LEDGER_COLUMNS).distinct()


def ledger_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Cash movements of the four cash codes as thirteen trimmed text columns."""
    return cleanse(ledger(spark, root), CLEANSE_MAPPING, CASH_CODES)


def business_date_slice(spark: SparkSession, root: str, job_date: int = 20240306) -> DataFrame:
    """The ledger rows of one business date (``-1``: all history), unchanged."""
    return business_date_rows(ledger(spark, root), job_date).select(*LEDGER_COLUMNS)


def ledger_dedup(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the ledger without exact repeats to a table and return that table."""
    path = out_path or run_dir(spark, "ledger_dedup")
    write_table(unique_rows(ledger(spark, root)), path)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def ledger_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Serial numbers delivered with differing contents, for reconciliation."""
    per_row = ledger(spark, root).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_sno = per_row.groupBy("sno").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("fundeffect").alias("min_amount"),
        F.max("fundeffect").alias("max_amount"),
    )
    return per_sno.where(F.col("versions") >= 2)


def ledger_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per branch, currency and code for the four cash codes."""
    rows = unique_rows(ledger(spark, root).where(F.col("digestid").isin(*CASH_CODES)))
    amt = F.col("fundeffect")
    zero = F.lit(0).cast(MONEY)
    return rows.groupBy(
        "bizdate",
        F.trim("orgid").alias("branch"),
        F.trim("moneytype").alias("currency"),
        "digestid",
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(amt).cast(MONEY), zero).alias("net"),
        F.coalesce(F.sum(F.when(amt > 0, amt)).cast(MONEY), zero).alias("inflow"),
        F.coalesce(F.sum(F.when(amt < 0, amt)).cast(MONEY), zero).alias("outflow"),
    )


def customer_cash_position(spark: SparkSession, root: str) -> DataFrame:
    """Net cash per customer and currency over all of the customer's accounts."""
    rows = unique_rows(ledger(spark, root)).where(
        F.col("custid").isNotNull() & F.col("fundeffect").isNotNull()
    )
    return rows.groupBy("custid", F.trim("moneytype").alias("currency")).agg(
        F.sum("fundeffect").cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("movements"),
        F.count_distinct("fundid").alias("accounts"),
        F.max("sno").alias("last_sno"),
    )


def cash_balance_running(spark: SparkSession, root: str, sno_chunk: int = 1 << 20) -> DataFrame:
    """Running balance of every account and currency in serial-number order.

    Serial numbers are cut into ranges of ``sno_chunk`` so that an account with
    a very large share of the movements is spread over many tasks.
    """
    rows = unique_rows(ledger(spark, root)).where(
        F.col("fundid").isNotNull() & F.col("fundeffect").isNotNull()
    )
    rows = rows.select(
        "fundid", F.trim("moneytype").alias("currency"), "sno", F.col("fundeffect").alias("amount")
    )
    chunk = F.floor(F.col("sno") / F.lit(sno_chunk)).cast("bigint")
    out = running_total(rows, ["fundid", "currency"], ["sno", "amount"], "amount", chunk, "balance")
    return out.select("fundid", "currency", "sno", "amount", F.col("balance").cast(MONEY))


def ledger_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows posted for an earlier business date than their operation date."""
    rows = unique_rows(ledger(spark, root)).where(
        F.col("bizdate").isNotNull() & F.col("operdate").isNotNull() & (F.col("bizdate") < F.col("operdate"))
    )
    agg = rows.groupBy("operdate", "bizdate").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("fundeffect").cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"),
    )
    days = F.datediff(yyyymmdd_date(F.col("operdate")), yyyymmdd_date(F.col("bizdate")))
    return agg.select("operdate", "bizdate", days.cast("int").alias("days_late"), "late_rows", "amount")


def top_customers_per_branch(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` customers with the largest absolute cash movement per branch.

    The filter on ``row_number`` lets Spark keep only the top rows of each
    branch inside every task before the shuffle, so a hot branch sends ``n``
    rows per task, not all of its customers.
    """
    rows = unique_rows(ledger(spark, root)).where(
        F.col("custid").isNotNull() & F.col("orgid").isNotNull() & F.col("fundeffect").isNotNull()
    )
    per = rows.groupBy(F.trim("orgid").alias("branch"), "custid").agg(
        F.sum(F.abs("fundeffect")).cast(MONEY).alias("turnover")
    )
    w = Window.partitionBy("branch").orderBy(F.desc("turnover"), F.col("custid"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("branch", F.col("rank").cast("int"), "custid", "turnover")


def approx_distinct_accounts_per_branch(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct active accounts per branch and business date, by HyperLogLog++."""
    rows = unique_rows(ledger(spark, root)).where(
        F.col("fundid").isNotNull() & F.col("orgid").isNotNull() & F.col("bizdate").isNotNull()
    )
    return rows.groupBy("bizdate", F.trim("orgid").alias("branch")).agg(
        F.approx_count_distinct("fundid", rsd).cast("double").alias("accounts_est"),
        F.count(F.lit(1)).alias("movements"),
    )


def order_time(orderdate: str = "orderdate", ordertime: str = "ordertime"):
    """Event time of a movement: ``yyyyMMdd`` date and ``HHmmss`` time, UTC.

    The time number lost its leading zeros, so it is left-padded to six digits;
    an invalid date or time gives NULL.
    """
    t = F.col(ordertime).cast("string")
    d = F.col(orderdate).cast("string")
    text = F.concat_ws(
        "",
        F.concat_ws("-", d.substr(1, 4), d.substr(5, 2), d.substr(7, 2)),
        F.lit(" "),
        F.concat_ws(":", F.lpad(t, 6, "0").substr(1, 2), F.lpad(t, 6, "0").substr(3, 2), F.lpad(t, 6, "0").substr(5, 2)),
        F.lit("Z"),
    )
    valid = d.rlike(r"^[0-9]{8}$") & t.rlike(r"^[0-9]{1,6}$")
    return F.when(valid, text.try_cast("timestamp"))


def minute_flow_input(df: DataFrame) -> DataFrame:
    """Movements with an order-time event time and a trimmed branch."""
    rows = df.where(
        F.col("orderdate").isNotNull() & F.col("ordertime").isNotNull() & F.col("fundeffect").isNotNull()
    )
    rows = rows.withColumn("event_time", order_time()).where(F.col("event_time").isNotNull())
    return rows.withColumn("branch", F.trim("orgid"))


def ledger_minute_flows_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-branch flows in closed one-minute windows, computed as one batch."""
    from tidepool.operators.windows import closed_windows, window_aggregate

    rows = minute_flow_input(unique_rows(ledger(spark, root)))
    agg = window_aggregate(
        rows,
        "event_time",
        "1 minute",
        ["branch"],
        [F.count(F.lit(1)).alias("movements"), F.sum("fundeffect").cast(MONEY).alias("net")],
    )
    return closed_windows(agg, "1 second").select(
        "window_start", "window_end", "branch", "movements", "net"
    )


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# The cleansed cash movements of the four cash codes.
LEDGER_CLEANSE_SQL = """
SELECT trim(coalesce(CAST(sno AS VARCHAR), '')) AS sno,
       trim(coalesce(CAST(custid AS VARCHAR), '')) AS cust_id,
       trim(coalesce(custname, '')) AS cust_name,
       trim(coalesce(CAST(fundid AS VARCHAR), '')) AS cptl_acid,
       reverse(trim(coalesce(CAST(fundid AS VARCHAR), ''))) AS reverse_cptl_acid,
       trim(coalesce(moneytype, '')) AS crrc_cd,
       trim(coalesce(orgid, '')) AS brch_id,
       trim(coalesce(CAST(fundeffect AS VARCHAR), '')) AS cptl_occr_amt,
       trim(coalesce(CAST(operdate AS VARCHAR), '')) AS operdate,
       trim(coalesce(CAST(orderdate AS VARCHAR), '')) AS orde_dt,
       trim(coalesce(CAST(ordertime AS VARCHAR), '')) AS orde_time,
       trim(coalesce(digestid, '')) AS busi_digt_cd,
       trim(coalesce(CAST(bizdate AS VARCHAR), '')) AS etl_dt
FROM ledger_log WHERE digestid IN ('160021', '160022', '140055', '140057')
"""

# Ledger rows of business date 20240306.
BUSINESS_DATE_SLICE_SQL = "SELECT * FROM ledger_log WHERE bizdate = 20240306"

# The ledger without exact repeats.
LEDGER_DEDUP_SQL = "SELECT DISTINCT * FROM ledger_log"

# Serial numbers with at least two differing rows.
LEDGER_CONFLICTS_SQL = """
SELECT sno, sum(n)::BIGINT AS copies, count(*) AS versions, min(fundeffect) AS min_amount,
       max(fundeffect) AS max_amount
FROM (SELECT *, count(*) AS n FROM ledger_log GROUP BY ALL) GROUP BY sno HAVING count(*) >= 2
"""

# Daily totals per branch, currency and code of the four cash codes, repeats once.
LEDGER_DAILY_TOTALS_SQL = """
SELECT bizdate, trim(orgid) AS branch, trim(moneytype) AS currency, digestid,
       count(*) AS movements,
       coalesce(sum(fundeffect), 0)::DECIMAL(38,2) AS net,
       coalesce(sum(CASE WHEN fundeffect > 0 THEN fundeffect END), 0)::DECIMAL(38,2) AS inflow,
       coalesce(sum(CASE WHEN fundeffect < 0 THEN fundeffect END), 0)::DECIMAL(38,2) AS outflow
FROM (SELECT DISTINCT * FROM ledger_log WHERE digestid IN ('160021', '160022', '140055', '140057'))
GROUP BY ALL
"""

# Net cash per customer and currency, repeats once.
CUSTOMER_CASH_POSITION_SQL = """
SELECT custid, trim(moneytype) AS currency, sum(fundeffect)::DECIMAL(38,2) AS balance,
       count(*) AS movements, count(DISTINCT fundid) AS accounts, max(sno) AS last_sno
FROM (SELECT DISTINCT * FROM ledger_log) WHERE custid IS NOT NULL AND fundeffect IS NOT NULL
GROUP BY ALL
"""

# Running balance per account and currency in (sno, amount) order, repeats once.
CASH_BALANCE_RUNNING_SQL = """
SELECT fundid, trim(moneytype) AS currency, sno, fundeffect AS amount,
       sum(fundeffect) OVER (PARTITION BY fundid, trim(moneytype) ORDER BY sno, fundeffect
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS balance
FROM (SELECT DISTINCT * FROM ledger_log) WHERE fundid IS NOT NULL AND fundeffect IS NOT NULL
"""

# Rows of an earlier business date than their operation date, repeats once.
LEDGER_LATE_ROWS_SQL = """
SELECT operdate, bizdate,
       date_diff('day', strptime(CAST(bizdate AS VARCHAR), '%Y%m%d'), strptime(CAST(operdate AS VARCHAR), '%Y%m%d'))::INTEGER AS days_late,
       count(*) AS late_rows, coalesce(sum(fundeffect), 0)::DECIMAL(38,2) AS amount
FROM (SELECT DISTINCT * FROM ledger_log)
WHERE bizdate IS NOT NULL AND operdate IS NOT NULL AND bizdate < operdate GROUP BY operdate, bizdate
"""

# Top three customers by absolute movement per branch, ties by custid.
TOP_CUSTOMERS_PER_BRANCH_SQL = """
WITH per AS (
  SELECT trim(orgid) AS branch, custid, sum(abs(fundeffect))::DECIMAL(38,2) AS turnover
  FROM (SELECT DISTINCT * FROM ledger_log)
  WHERE custid IS NOT NULL AND orgid IS NOT NULL AND fundeffect IS NOT NULL GROUP BY ALL
)
SELECT branch, rank::INTEGER AS rank, custid, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY branch ORDER BY turnover DESC, custid) AS rank FROM per
) WHERE rank <= 3
"""

# Per-branch flows in closed one-minute windows of order time, repeats once.
LEDGER_MINUTE_FLOWS_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(
      CASE WHEN regexp_full_match(CAST(orderdate AS VARCHAR), '[0-9]{8}')
            AND regexp_full_match(CAST(ordertime AS VARCHAR), '[0-9]{1,6}')
      THEN substr(CAST(orderdate AS VARCHAR), 1, 4) || '-' || substr(CAST(orderdate AS VARCHAR), 5, 2) || '-' ||
           substr(CAST(orderdate AS VARCHAR), 7, 2) || ' ' || substr(lpad(CAST(ordertime AS VARCHAR), 6, '0'), 1, 2) || ':' ||
           substr(lpad(CAST(ordertime AS VARCHAR), 6, '0'), 3, 2) || ':' || substr(lpad(CAST(ordertime AS VARCHAR), 6, '0'), 5, 2)
      END AS TIMESTAMP) AS event_time
  FROM (SELECT DISTINCT * FROM ledger_log)
  WHERE orderdate IS NOT NULL AND ordertime IS NOT NULL AND fundeffect IS NOT NULL
), v AS (SELECT * FROM r WHERE event_time IS NOT NULL), g AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMP '1970-01-01') AS window_start,
         trim(orgid) AS branch, count(*) AS movements, sum(fundeffect)::DECIMAL(38,2) AS net
  FROM v GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, branch, movements, net FROM g
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 1 SECOND FROM v)
"""


# --- keyed store and archive ---------------------------------------------------------

ACCOUNT_FAMILIES = {"cf": ("sno", "cptl_occr_amt", "crrc_cd", "etl_dt")}


def account_rows(cleansed: DataFrame) -> DataFrame:
    """Cleansed movements keyed by the reversed account id, ready to upsert."""
    rows = cleansed.where(F.col("cptl_acid") != "")
    return rows.select(
        F.col("reverse_cptl_acid").alias("rowkey"),
        F.struct("sno", "cptl_occr_amt", "crrc_cd", "etl_dt").alias("cf"),
        F.col("sno").cast("bigint").alias("_sno"),
        F.col("cptl_occr_amt").try_cast("decimal(38,2)").alias("_amt"),
    )


def cash_account_latest_upsert(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Upsert each account's latest movement into a wide-column table.

    The serial number is the cell version, so a replayed older movement never
    replaces a newer one.
    """
    from tidepool.sinks.keyed import read_wide_table, upsert_wide_cells

    path = out_path or run_dir(spark, "cash_account_latest_upsert")
    rows = account_rows(ledger_cleanse(spark, root))
    upsert_wide_cells(rows, path, "rowkey", ACCOUNT_FAMILIES, "_sno", order=["_amt"])
    return read_wide_table(spark, path, ACCOUNT_FAMILIES)


CLEANSED_SCHEMA = ", ".join(f"{c} STRING" for c, _, _ in CLEANSE_MAPPING)


def write_cleansed_archive(cleansed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cleansed rows as Parquet files partitioned by ``etl_dt``."""
    write_table(cleansed, path, partition_by=["etl_dt"], mode=mode)


def read_cleansed_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back; ``etl_dt`` comes from the folder name, as text.

    Spark stores an empty partition value as its default-partition folder and
    reads it as NULL; cleansed columns are never NULL, so NULL means empty text.
    """
    df = spark.read.schema(CLEANSED_SCHEMA).parquet(path)
    return df.withColumn("etl_dt", F.coalesce("etl_dt", F.lit(""))).select(*[c for c, _, _ in CLEANSE_MAPPING])


def ledger_partitioned_archive(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Archive the cleansed ledger by business date and read the archive back."""
    path = out_path or run_dir(spark, "ledger_partitioned_archive")
    write_cleansed_archive(ledger_cleanse(spark, root), path)
    return read_cleansed_archive(spark, path)


# Each account's latest cleansed movement by (sno, amount), keyed by reversed id.
CASH_ACCOUNT_LATEST_SQL = LEDGER_CLEANSE_SQL.join(["WITH c AS (", """)
SELECT reverse_cptl_acid AS rowkey,
       {'sno': sno, 'cptl_occr_amt': cptl_occr_amt, 'crrc_cd': crrc_cd, 'etl_dt': etl_dt} AS cf
FROM (
  SELECT *, row_number() OVER (PARTITION BY reverse_cptl_acid
                               ORDER BY CAST(sno AS BIGINT) DESC, TRY_CAST(cptl_occr_amt AS DECIMAL(38,2)) DESC NULLS LAST) AS n
  FROM c WHERE cptl_acid <> '') WHERE n = 1
"""])


# --- relational sink -------------------------------------------------------------

# Column types of the cleansed ledger when it is created through JDBC.
CLEANSED_COLUMN_TYPES = ", ".join(f"{c} VARCHAR(4000)" for c, _, _ in CLEANSE_MAPPING)


def write_cleansed_jdbc(cleansed: DataFrame, url: str, table: str, connection=None, mode: str = "append") -> None:
    """Write cleansed rows into a relational table in batched inserts."""
    from tidepool.sources import jdbc

    jdbc.write_table(cleansed, url, table, connection, mode=mode, column_types=CLEANSED_COLUMN_TYPES)


def read_cleansed_jdbc(spark: SparkSession, url: str, table: str, connection=None) -> DataFrame:
    """Read the cleansed table back, split by ranges of the business date text."""
    from tidepool.sources import jdbc

    preds = jdbc.key_range_predicates('"etl_dt"', ["20240305", "20240307", "20240309"])
    return jdbc.read_ranges(spark, url, table, preds, connection).select(*[c for c, _, _ in CLEANSE_MAPPING])
