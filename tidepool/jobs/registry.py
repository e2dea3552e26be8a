"""Jobs over the application registry ``app_info``.

The registry is small and does not grow with data volume; it is summarized
with one aggregation and round-tripped through a relational table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, use_utc

APP_TABLE = "app_info"
APP_COLUMNS = (
    "bid", "type", "state", "latest_snapshot", "app_id", "job_id", "url",
    "modifier", "modify_time", "creator", "create_time", "attributes",
)
# Column types of the registry table when it is created through JDBC: the
# business id is comparable text for range reads; other columns keep the
# dialect's default text type (which also takes NULLs on every database).
APP_COLUMN_TYPES = "bid VARCHAR(4000)"
# Boundaries that split business ids into read ranges.
BID_BOUNDARIES = ("4", "8", "c", "g", "n", "u")


def apps(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, APP_TABLE)


def app_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Applications per type and state (state trimmed and lower-cased)."""
    state = F.lower(F.regexp_replace("state", r"^\s+|\s+$", ""))
    return apps(spark, root).groupBy("type", state.alias("state")).agg(
        F.count(F.lit(1)).alias("apps"),
        F.count("latest_snapshot").alias("with_snapshot"),
        F.max("modify_time").alias("last_modified"),
    )


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

# Applications per type and normalized state.
APP_STATE_SUMMARY_SQL = r"""
SELECT type, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, count(*) AS apps,
       count(latest_snapshot) AS with_snapshot, max(modify_time) AS last_modified
FROM app_info GROUP BY 1, 2
"""

# The registry unchanged.
APP_INFO_SQL = "SELECT * FROM app_info"
