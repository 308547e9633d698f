"""Text stage files keep every value, including awkward text."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.schema import RAW_SCHEMA
from riskframe.sources.files import read_customers, write_customers


def _row(cid, **over):
    base = dict(
        Customer_ID=cid, Age=30, Gender="Male", Income=50000.0, Occupation="Salaried", Region="North",
        Branch="Branch_001", Account_Type="Savings", Account_Balance=1200.5, Credit_Score=650.0,
        Card_Type="None", Has_Loan=0, Loan_Amount=0.0, Interest_Rate=0.0, EMI=0.0, Loan_Status="No Loan",
        Transaction_Count=15, Avg_Monthly_Spend=800.25, Last_Transaction_Date=dt.date(2026, 6, 30),
        Default_Risk=0, Fraud_Flag=0, Customer_Churn=0,
    )
    base.update(over)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def test_round_trip_keeps_values(spark, tmp_path):
    # Made-up rows for the test: padded, quoted and comma-holding text, nulls, the card type "None".
    rows = [
        _row("CUST_000001"),
        _row("CUST_000002", Gender="female ", Occupation='Owner, "two outlets"', Income=None, Card_Type=None),
        _row("CUST_000003", Occupation="  spaced  ", Last_Transaction_Date=None, Credit_Score=None, Region=""),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = str(tmp_path / "stage")
    write_customers(df, path)
    write_customers(df, path)
    back = read_customers(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_line_breaks_in_values_come_back(spark, tmp_path):
    # Made-up rows for the test: line feeds and carriage returns inside text.
    rows = [_row("CUST_000001", Occupation="a\nb"), _row("CUST_000002", Occupation="a\r\nb"), _row("CUST_000003", Occupation="a\rb")]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = str(tmp_path / "stage")
    write_customers(df, path)
    back = read_customers(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert sorted(r[0] for r in back.select("Occupation").collect()) == ["a\nb", "a\r\nb", "a\rb"]


def test_missing_path_and_bad_values_fail(spark, tmp_path):
    with pytest.raises(Exception):
        read_customers(spark, str(tmp_path / "absent")).collect()
    bad = tmp_path / "bad.csv"
    header = ",".join(f.name for f in RAW_SCHEMA.fields)
    bad.write_text(header + "\n" + "CUST_1,abc" + ",x" * 20 + "\n")
    with pytest.raises(Exception):
        read_customers(spark, str(bad)).collect()


def test_parquet_stage_round_trip(spark, tmp_path):
    # Made-up row for the test.
    df = spark.createDataFrame([_row("CUST_000009", Occupation=" padded ")], RAW_SCHEMA)
    path = str(tmp_path / "stage_parquet")
    write_customers(df, path, fmt="parquet")
    back = read_customers(spark, path, fmt="parquet")
    assert back.schema == df.schema and back.collect() == df.collect()
