"""Cash-ledger cleansing: code filter, text normalization, job dates.

The cleanse job keeps movements of four cash transaction codes and maps the
feed's twelve columns to thirteen trimmed, non-NULL text columns, including
the account id reversed character by character (a row key that spreads
sequential account ids).  The mapping is data, so a job spec can change it.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Transaction codes of cash movements kept by the cleanse job.
CASH_CODES = ("160021", "160022", "140055", "140057")

# Output column, source column, and whether the output is the reversed text.
CLEANSE_MAPPING: tuple[tuple[str, str, bool], ...] = (
    ("sno", "sno", False),
    ("cust_id", "custid", False),
    ("cust_name", "custname", False),
    ("cptl_acid", "fundid", False),
    ("reverse_cptl_acid", "fundid", True),
    ("crrc_cd", "moneytype", False),
    ("brch_id", "orgid", False),
    ("cptl_occr_amt", "fundeffect", False),
    ("operdate", "operdate", False),
    ("orde_dt", "orderdate", False),
    ("orde_time", "ordertime", False),
    ("busi_digt_cd", "digestid", False),
    ("etl_dt", "bizdate", False),
)

CLEANSED_COLUMNS = tuple(m[0] for m in CLEANSE_MAPPING)
LEDGER_COLUMNS = (
    "sno", "custid", "custname", "fundid", "moneytype", "orgid",
    "fundeffect", "operdate", "orderdate", "ordertime", "digestid", "bizdate",
)


def normalized_text(value: Column) -> Column:
    """Any value as text, NULL as empty text, leading/trailing spaces removed.

    The cast comes first, so numbers and decimals print plainly (a decimal
    keeps its two digits and no exponent); only spaces are trimmed, tabs stay.
    """
    return F.trim(F.coalesce(value.cast("string"), F.lit("")))


def cleanse(
    df: DataFrame,
    mapping: Sequence[tuple[str, str, bool]] = CLEANSE_MAPPING,
    codes: Sequence[str] = CASH_CODES,
    code_col: str = "digestid",
) -> DataFrame:
    """Keep rows whose raw code is listed and map them to trimmed text columns.

    The filter tests the raw column, before cleaning, so it reaches the scan
    and a padded code is not kept.
    """
    kept = df.where(F.col(code_col).isin(*codes))
    cols = []
    for out, src, reverse in mapping:
        text = normalized_text(F.col(src))
        cols.append((F.reverse(text) if reverse else text).alias(out))
    return kept.select(*cols)


def yyyymmdd_date(value: Column) -> Column:
    """A ``yyyyMMdd`` number as a DATE, NULL when it is not a valid date."""
    text = value.cast("string")
    return F.when(
        text.rlike(r"^[0-9]{8}$"),
        F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)).try_cast("date"),
    )


def resolve_job_date(
    configured: str | int | None,
    environment: Mapping[str, str] | None = None,
    env_key: str = "JOB_DATE",
    today: _dt.date | None = None,
) -> int:
    """The business date a job runs for, as a ``yyyyMMdd`` number.

    The configured value wins, then the environment value under ``env_key``,
    then yesterday.  ``-1`` stands for all history and is returned as is.
    """
    env = os.environ if environment is None else environment
    for candidate in (configured, env.get(env_key)):
        if candidate is not None and str(candidate).strip() != "":
            value = int(str(candidate).strip())
            if value != -1:
                _dt.datetime.strptime(str(value), "%Y%m%d")
            return value
    day = (today or _dt.date.today()) - _dt.timedelta(days=1)
    return int(day.strftime("%Y%m%d"))


def business_date_rows(df: DataFrame, job_date: int, date_col: str = "bizdate") -> DataFrame:
    """The rows of business date ``job_date``; ``-1`` selects all history.

    The comparison is on the bare column, so a table partitioned by it is
    pruned to one folder.
    """
    if int(job_date) == -1:
        return df
    return df.where(F.col(date_col) == F.lit(int(job_date)))
