"""Small hand-worked cases for thresholds, nulls, ties and one-to-many joins.

Customer rows, loans and accounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskframe.functions import features as fx
from riskframe.functions import scoring as sx
from riskframe.functions.draws import customer_number
from riskframe.operators import cleaning, profiling, reports, trends
from riskframe.operators.features import with_recency_days
from riskframe.operators.order_stats import percent_rank_column
from riskframe.schema import CUSTOMERS_SCHEMA, LOANS_SCHEMA


def test_winsorize_example(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in [1, 2, 3, 4, 100, None]], "v double")
    got = [r["v"] for r in cleaning.winsorize(df, ["v"]).collect()]
    assert got[:5] == pytest.approx([1.04, 2.0, 3.0, 4.0, 96.16])
    assert got[5] is None


def test_group_median_keeps_all_null_group(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 20.0), ("A", None), ("B", None), (None, 5.0), (None, None)],
                               "g string, x double")
    got = cleaning.impute_group_median(df, "x", "g").collect()
    assert sorted((r["g"] or "", r["x"] or -1.0) for r in got) == sorted(
        [("A", 10.0), ("A", 20.0), ("A", 15.0), ("B", -1.0), ("", 5.0), ("", 5.0)]
    )
    got_df = spark.createDataFrame(got).withColumnRenamed("x", "Income").withColumn("Credit_Score", F.lit(1.0))
    report = {r["Check"]: r["Violations"] for r in cleaning.validation_report(got_df).collect()}
    assert report["null_income"] == 1
    with pytest.raises(cleaning.ValidationError):
        cleaning.validate_clean(got_df, strict=True)


def test_duplicates_with_nulls_count_equal(spark):
    df = spark.createDataFrame([("x", None)] * 3 + [("y", 1.0), ("y", 2.0)], "k string, v double")
    summary = cleaning.duplicate_summary(df).first()
    assert (summary["Row_Count"], summary["Column_Count"], summary["Duplicate_Rows"]) == (5, 2, 2)
    assert cleaning.drop_duplicate_rows(df).count() == 3


def test_recency_from_table_latest(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 3, 1),), (None,)], "Last_Transaction_Date date")
    got = [r["Days_Since_Last_Tx"] for r in with_recency_days(df).collect()]
    assert got == [2, 0, None]


def test_risk_segments_and_tiers(spark):
    rows = [(750.0, 0.29), (750.0, 0.3), (650.0, 0.49), (650.0, 0.5), (649.0, 0.0), (None, 0.1), (None, 0.5)]
    df = spark.createDataFrame(rows, "Credit_Score double, Debt_to_Income_Ratio double")
    got = [r[0] for r in df.select(fx.risk_segment()).collect()]
    assert got == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk", "Unknown", "High Risk"]
    tiers = spark.createDataFrame([(750,), (749,), (650,), (649,), (None,)], "Credit_Score int")
    assert [r[0] for r in tiers.select(fx.credit_tier()).collect()] == ["Excellent", "Good", "Good", "Poor", "Poor"]


def test_debt_to_income_zero_income(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, None), (100.0, 1200.0)], "EMI double, Income double")
    assert [r[0] for r in df.select(fx.debt_to_income()).collect()] == [0.0, 0.0, 1.0]


def test_pricing_and_instalments(spark):
    df = spark.createDataFrame([(300.0, 1), (575.0, 1), (850.0, 1), (None, 1), (700.0, 0)], "Credit_Score double, Has_Loan int")
    assert [r[0] for r in df.select(sx.priced_rate()).collect()] == [15.0, 10.0, 5.0, None, 0.0]
    loans = spark.createDataFrame([(10000.0, 12.0, 1), (100000.0, 5.0, 1), (6000.0, 0.0, 1), (5000.0, 9.0, 0)],
                                  "Loan_Amount double, Interest_Rate double, Has_Loan int")
    assert [r[0] for r in loans.select(sx.installment()).collect()] == [222.44, 1887.12, 100.0, 0.0]


def test_probabilities(spark):
    d = spark.createDataFrame([(1000.0, 60000.0, 600.0, 1), (1.0, 0.0, 600.0, 1), (1.0, 1.0, 600.0, 0)],
                              "EMI double, Income double, Credit_Score double, Has_Loan int")
    got = [r[0] for r in d.select(sx.default_probability()).collect()]
    assert got[0] == pytest.approx(0.268941, abs=1e-6) and got[1] is None and got[2] == 0.0
    f = spark.createDataFrame([(40,), (41,)], "Transaction_Count int")
    assert [r[0] for r in f.select(sx.fraud_probability()).collect()] == [0.01, 0.15]
    c = spark.createDataFrame([(999.0, 0, 4), (1000.0, 1, 5), (None, 0, 1)],
                              "Account_Balance double, Has_Loan int, Transaction_Count int")
    got = [r[0] for r in c.select(sx.churn_probability()).collect()]
    assert got[0] == pytest.approx(0.119203, abs=1e-6) and got[1] == pytest.approx(0.029312, abs=1e-6)
    assert got[2] is None


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def test_branch_report_one_to_many(spark):
    customers = _customers(spark, [
        ("CUST_000001", 30, "Male", Decimal("1000.00"), "Salaried", "North", "B1"),
        ("CUST_000002", 40, "Male", Decimal("1000.00"), "Salaried", "North", "B2"),
    ])
    loans = spark.createDataFrame([
        (1, "CUST_000001", True, Decimal("100.00"), Decimal("5.00"), Decimal("10.00"), "Active", True),
        (2, "CUST_000001", True, Decimal("200.00"), Decimal("5.00"), Decimal("10.00"), "Active", False),
        (3, "CUST_000002", False, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), "No Loan", False),
        (4, "CUST_999999", True, Decimal("50.00"), Decimal("5.00"), Decimal("10.00"), "Active", True),
    ], LOANS_SCHEMA)
    got = {r["Branch"]: r for r in reports.branch_default_rates(customers, loans).collect()}
    assert (got["B1"]["Total_Customers"], got["B1"]["Total_Loans"], got["B1"]["Default_Rate_Pct"]) == (2, 2, 50.0)
    assert got["B1"]["Total_Loan_Disbursed"] == Decimal("300.00")
    b2 = got["B2"]
    assert (b2["Total_Customers"], b2["Total_Loans"], b2["Defaulted_Loans"]) == (1, 0, 0)
    assert b2["Total_Loan_Disbursed"] is None and b2["Default_Rate_Pct"] is None


def test_riskiest_rounds_before_tie_break(spark):
    customers = _customers(spark, [
        ("CUST_000001", 30, "M", Decimal("10000.00"), "S", "N", "B"),
        ("CUST_000002", 30, "M", Decimal("10000.00"), "S", "N", "B"),
        ("CUST_000003", 30, "M", Decimal("0.00"), "S", "N", "B"),
    ])
    accounts = spark.createDataFrame([(i, f"CUST_00000{i}", "Savings", Decimal("1.00"), 500, "Gold") for i in (1, 2, 3)],
                                     "Account_ID long, Customer_ID string, Account_Type string, Account_Balance decimal(15,2), Credit_Score int, Card_Type string")
    loans = spark.createDataFrame([
        (1, "CUST_000001", True, Decimal("10000.00"), Decimal("5.00"), Decimal("420.00"), "Active", False),
        (2, "CUST_000002", True, Decimal("20000.00"), Decimal("5.00"), Decimal("413.33"), "Active", False),
        (3, "CUST_000003", True, Decimal("30000.00"), Decimal("5.00"), Decimal("100.00"), "Active", False),
    ], LOANS_SCHEMA)
    got = reports.riskiest_customers(customers, accounts, loans).collect()
    assert [r["Customer_ID"] for r in got] == ["CUST_000002", "CUST_000001", "CUST_000003"]
    assert [r["DTI_Ratio"] for r in got] == [0.5, 0.5, None]


def test_percent_rank_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4]], "v double")
    got = sorted(r["_percent_rank"] for r in percent_rank_column(df, "v").collect())
    assert got == [0.0, 0.25, 0.25, 0.75, 1.0]


def test_moving_average_counts_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d), float(v)) for d, v in [(1, 1), (3, 2), (9, 3), (20, 4)]],
                               "d date, v double")
    got = [r["m"] for r in trends.moving_average(df, "v", "d", 3, "m").orderBy("d").collect()]
    assert got == [None, None, 2.0, 3.0]


def test_histogram_of_ages(spark):
    df = spark.createDataFrame([(a,) for a in range(18, 75)], "Age int")
    counts = [r["Count"] for r in profiling.histogram(df, "Age", 30).collect()]
    assert len(counts) == 30 and sum(counts) == 57
    assert [i + 1 for i, c in enumerate(counts) if c == 1] == [8, 15, 23]


def test_correlation_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 7.0, 5.0), (None, 9.0, 5.0), (8.0, None, 5.0)],
                               "x double, y double, c double")
    got = {(r[0], r[1]): r[2] for r in profiling.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.777714, abs=1e-6) and got[("y", "x")] == got[("x", "y")]
    assert got[("x", "c")] is None and got[("c", "c")] is None and got[("x", "x")] == 1.0


def test_box_stats_example(spark):
    df = spark.createDataFrame([(0, v) for v in [1, 2, 3, 4, 100]], "g int, v int")
    r = profiling.box_stats(df, "v", "g").first()
    assert (r["Q1"], r["Median"], r["Q3"], r["Lower_Whisker"], r["Upper_Whisker"], r["Outliers"]) == (2, 3, 4, 1, 4, 1)


def test_customer_number_above_six_digits(spark):
    df = spark.createDataFrame([("CUST_1234567",), ("CUST_000001",), ("bad",)], "k string")
    assert [r[0] for r in df.select(customer_number("k")).collect()] == [1234567, 1, None]


def test_nan_is_missing_when_cleaning(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 3.0), (None, 4.0)], "a double, b double")
    got = [r["a"] for r in cleaning.nan_to_null(df).collect()]
    assert got == [1.0, None, None]
