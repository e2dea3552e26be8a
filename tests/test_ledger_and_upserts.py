"""Ledger cleansing rules, job dates, and replay-safe keyed upserts."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tidepool.functions.ledger import business_date_rows, cleanse, resolve_job_date
from tidepool.jobs import ledger

LEDGER = ("sno BIGINT, custid BIGINT, custname STRING, fundid BIGINT, moneytype STRING, orgid STRING, "
          "fundeffect DECIMAL(19,2), operdate INT, orderdate INT, ordertime INT, digestid STRING, bizdate INT")


def test_job_date_priority():
    assert resolve_job_date("20240306", {"JOB_DATE": "20240101"}) == 20240306
    assert resolve_job_date(None, {"JOB_DATE": "20240101"}) == 20240101
    assert resolve_job_date("", {}, today=dt.date(2024, 3, 1)) == 20240229
    assert resolve_job_date(-1, {}) == -1
    with pytest.raises(ValueError):
        resolve_job_date("20241340", {})


def test_cleanse_rules(spark):
    # Made-up ledger rows: NULLs, padding, an unlisted and a padded code.
    rows = [
        (1, 7, "  Ann", 1230, " 0", "0305 ", Decimal("10000000.00"), 20240306, 20240306, 320, "160021", 20240306),
        (2, None, None, None, None, None, None, None, None, None, "140057", None),
        (3, 7, "x", 1, "1", "0101", Decimal("1.00"), 1, 1, 1, " 160021", 1),
        (4, 7, "x", 1, "1", "0101", Decimal("1.00"), 1, 1, 1, "999999", 1),
        (5, 7, "x\t", 1, "1", "0101", Decimal("0.00"), 1, 1, 1, "160022", 1),
    ]
    out = {r["sno"]: r for r in cleanse(spark.createDataFrame(rows, LEDGER)).collect()}
    assert set(out) == {"1", "2", "5"}
    r1 = out["1"]
    assert (r1["cust_name"], r1["cptl_acid"], r1["reverse_cptl_acid"], r1["crrc_cd"], r1["brch_id"]) == (
        "Ann", "1230", "0321", "0", "0305")
    assert (r1["cptl_occr_amt"], r1["orde_time"]) == ("10000000.00", "320")
    assert all(out["2"][c] == "" for c in ("cust_id", "cust_name", "cptl_acid", "cptl_occr_amt", "etl_dt"))
    assert out["5"]["cust_name"] == "x\t" and out["5"]["cptl_occr_amt"] == "0.00"


def test_business_date_rows(spark):
    df = spark.createDataFrame([(1, 20240306), (2, 20240305), (3, None)], "sno BIGINT, bizdate INT")
    assert [r["sno"] for r in business_date_rows(df, 20240306).collect()] == [1]
    assert business_date_rows(df, -1).count() == 3


def test_repeated_account_upsert_changes_nothing(spark, tmp_path):
    first = sorted(map(str, ledger.cash_account_latest_upsert(spark, data_dir("odd"), str(tmp_path / "t")).collect()))
    assert sorted(map(str, ledger.cash_account_latest_upsert(spark, data_dir("odd"), str(tmp_path / "t")).collect())) == first
