"""Jobs over the wide-column cell dump ``wide_cells``.

The declared table has family ``cf`` with qualifiers ``c1``, ``c2`` and family
``meta`` with ``owner``, ``note``; other qualifiers are ignored by reads and
kept by compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import read_table, run_dir, use_utc
from tidepool.sinks.files import write_table
from tidepool.sources.wide_column import CELL_COLUMNS, compact, scan

CELLS_TABLE = "wide_cells"
DECLARED = {"cf": ("c1", "c2"), "meta": ("owner", "note")}
# 2024-03-07 12:00:00 UTC in epoch milliseconds.
SNAPSHOT_MS = 1709812800000


def cells(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, CELLS_TABLE).select(*CELL_COLUMNS)


def wide_column_scan(spark: SparkSession, root: str) -> DataFrame:
    """The declared table: one row per row key, one struct per family."""
    return scan(cells(spark, root), DECLARED)


def wide_column_snapshot_as_of(spark: SparkSession, root: str, as_of_ms: int = SNAPSHOT_MS) -> DataFrame:
    """The declared table as it stood at ``as_of_ms``."""
    return scan(cells(spark, root), DECLARED, as_of_ms=as_of_ms)


def wide_column_compaction(spark: SparkSession, root: str, out_path: str | None = None,
                           max_versions: int = 3) -> DataFrame:
    """Compact the dump into a new cell table and return that table."""
    path = out_path or run_dir(spark, "wide_column_compaction")
    write_table(compact(cells(spark, root), max_versions), path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB dialect) used by the tests -------------------------

_LIVE_CELLS = """
WITH c AS (SELECT DISTINCT * FROM wide_cells {where}),
puts AS (SELECT rowkey, family, qualifier, version_ms, max(value) AS value FROM c WHERE kind = 'put' GROUP BY ALL),
dels AS (SELECT rowkey, family, qualifier, max(version_ms) AS d FROM c WHERE kind = 'delete' GROUP BY ALL),
live AS (
  SELECT p.* FROM puts p LEFT JOIN dels USING (rowkey, family, qualifier)
  WHERE d IS NULL OR p.version_ms > d
),
best AS (
  SELECT rowkey, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version_ms DESC) AS n FROM live)
  WHERE n = 1
),
piv AS (
  SELECT rowkey,
    max(CASE WHEN family = 'cf' AND qualifier = 'c1' THEN {{'v': value}} END) AS c1,
    max(CASE WHEN family = 'cf' AND qualifier = 'c2' THEN {{'v': value}} END) AS c2,
    max(CASE WHEN family = 'meta' AND qualifier = 'owner' THEN {{'v': value}} END) AS owner,
    max(CASE WHEN family = 'meta' AND qualifier = 'note' THEN {{'v': value}} END) AS note
  FROM best GROUP BY rowkey
)
SELECT rowkey,
  CASE WHEN c1 IS NOT NULL OR c2 IS NOT NULL THEN {{'c1': c1.v, 'c2': c2.v}} END AS cf,
  CASE WHEN owner IS NOT NULL OR note IS NOT NULL THEN {{'owner': owner.v, 'note': note.v}} END AS meta
FROM piv WHERE c1 IS NOT NULL OR c2 IS NOT NULL OR owner IS NOT NULL OR note IS NOT NULL
"""

# The declared table: newest live put per qualifier, one struct per family.
WIDE_COLUMN_SCAN_SQL = _LIVE_CELLS.format(where="")

# The declared table as of 2024-03-07 12:00:00 UTC.
WIDE_COLUMN_SNAPSHOT_SQL = _LIVE_CELLS.format(where=f"WHERE version_ms <= {SNAPSHOT_MS}")

# Compacted cells: deletes applied, three newest versions per cell.
WIDE_COLUMN_COMPACTION_SQL = """
WITH c AS (SELECT DISTINCT * FROM wide_cells),
puts AS (SELECT rowkey, family, qualifier, version_ms, max(value) AS value FROM c WHERE kind = 'put' GROUP BY ALL),
dels AS (SELECT rowkey, family, qualifier, max(version_ms) AS d FROM c WHERE kind = 'delete' GROUP BY ALL),
live AS (SELECT p.* FROM puts p LEFT JOIN dels USING (rowkey, family, qualifier) WHERE d IS NULL OR p.version_ms > d)
SELECT rowkey, family, qualifier, version_ms, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version_ms DESC) AS n FROM live
) WHERE n <= 3
"""
