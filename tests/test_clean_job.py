"""The cleaning job validates strictly before writing and replaces earlier output."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riskframe.operators.cleaning import ValidationError, clean_customers, validation_report
from riskframe.plans.cleaned import write_validated
from riskframe.schema import RAW_SCHEMA
from riskframe.sources.tables import read_table


def _raw_row(cid, occupation, income):
    values = dict(
        Customer_ID=cid, Age=40, Gender="Female", Income=income, Occupation=occupation, Region="East",
        Branch="Branch_002", Account_Type="Savings", Account_Balance=5000.0, Credit_Score=700.0,
        Card_Type="Gold", Has_Loan=0, Loan_Amount=0.0, Interest_Rate=0.0, EMI=0.0, Loan_Status="No Loan",
        Transaction_Count=12, Avg_Monthly_Spend=900.0, Last_Transaction_Date=dt.date(2026, 6, 1),
        Default_Risk=0, Fraud_Flag=0, Customer_Churn=0,
    )
    return tuple(values[f.name] for f in RAW_SCHEMA.fields)


def test_failed_check_writes_nothing(spark, tmp_path):
    # Made-up extract: the occupation "Retired" has no known income, so a null stays.
    rows = [_raw_row("CUST_000001", "Salaried", 50000.0), _raw_row("CUST_000002", "Retired", None)]
    cleaned = clean_customers(spark.createDataFrame(rows, RAW_SCHEMA))
    target = str(tmp_path / "cleaned")
    with pytest.raises(ValidationError):
        write_validated(cleaned, target)
    assert not os.path.exists(target)


def test_nulls_of_every_copy_count(spark):
    # Made-up rows: one comes three times, with a null income.
    rows = [_raw_row("CUST_000001", "Salaried", None)] * 3 + [_raw_row("CUST_000002", "Salaried", 1.0)]
    found = {r["Check"]: (r["Violations"], r["Passed"]) for r in validation_report(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == {"null_income": (3, False), "null_credit_score": (0, True), "duplicate_rows": (2, False)}
    none = validation_report(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert [(r["Violations"], r["Passed"]) for r in none] == [(0, True)] * 3


def test_rows_without_any_date_have_no_recency(spark):
    # Made-up row without a date; an empty extract gives an empty table.
    undated = dict(zip(RAW_SCHEMA.fieldNames(), _raw_row("CUST_000001", "Salaried", 1.0), strict=True)) | {"Last_Transaction_Date": None}
    (row,) = clean_customers(spark.createDataFrame([tuple(undated.values())], RAW_SCHEMA)).collect()
    assert row["Days_Since_Last_Tx"] is None and row["Income"] == 1.0
    assert clean_customers(spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def test_rerun_replaces_the_table(spark, small_dir, tmp_path):
    target = str(tmp_path / "cleaned")
    cleaned = clean_customers(read_table(spark, small_dir, "bank_raw"))
    first = write_validated(cleaned, target).count()
    second = write_validated(clean_customers(read_table(spark, small_dir, "bank_raw")), target)
    assert second.count() == first
    assert second.exceptAll(cleaned).count() == 0
