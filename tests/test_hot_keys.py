"""Reports stay exact when one customer holds a third of all child rows.

The tables are made up for the test: one hot customer with many accounts,
summaries, loans and status rows (and a duplicated customer row), plus a
tail of ordinary customers and a few orphans and null keys.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskframe.operators import reports
from riskframe.plans import relational
from riskframe.schema import (
    ACCOUNTS_SCHEMA,
    CUSTOMERS_SCHEMA,
    LOANS_SCHEMA,
    STATUS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

from .sql_compare import compare, duck


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    root = tmp_path_factory.mktemp("hot")
    ids = [f"CUST_{i:06d}" for i in range(1, 201)]
    hot = ids[0]

    def money(a, b):
        return Decimal(f"{rng.uniform(a, b):.2f}")

    customers = [(c, rng.randint(18, 74), "Male", money(20000, 250000), "Salaried", "North",
                  f"Branch_{rng.randint(1, 5):03d}") for c in ids]
    customers.append(customers[0])
    accounts, loans, txns, status = [], [], [], []
    for n, owner in enumerate([hot] * 150 + ids[1:] + ["CUST_999999", None]):
        accounts.append((n, owner, rng.choice(["Savings", "Current", "Salary"]), money(-500, 150000),
                         rng.choice([None, rng.randint(300, 850)]), rng.choice(["None", "Gold", None])))
        loans.append((n, owner, rng.choice([True, False, None]), money(5000, 100000), money(5, 24),
                      money(100, 3000), "Active", rng.choice([True, False])))
        txns.append((n, owner, rng.randint(0, 40), rng.choice([None, money(500, 10000)]),
                     dt.date(2026, 6, rng.randint(1, 30)), rng.random() < 0.05))
    for n, owner in enumerate([hot] * 120 + ids[1:]):
        status.append((n, owner, rng.choice([True, False, False, None])))
    for name, rows, schema in [("bank_customers", customers, CUSTOMERS_SCHEMA), ("accounts", accounts, ACCOUNTS_SCHEMA),
                               ("loans", loans, LOANS_SCHEMA), ("txn_summary", txns, TRANSACTIONS_SCHEMA),
                               ("customer_status", status, STATUS_SCHEMA)]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
    spark.createDataFrame([], "Customer_ID string").write.mode("overwrite").parquet(str(root / "bank_raw.parquet"))
    return str(root)


@pytest.mark.parametrize(
    "query,sql,ordered",
    [
        (relational.card_tier_spend, reports.CARD_TIER_SPEND_SQL, False),
        (relational.churn_by_account_type, reports.CHURN_BY_ACCOUNT_TYPE_SQL, False),
        (relational.branch_default_rates, reports.BRANCH_DEFAULT_RATES_SQL, False),
        (relational.top_lifetime_value, reports.TOP_LIFETIME_VALUE_SQL, True),
        (relational.riskiest_customers, reports.RISKIEST_CUSTOMERS_SQL, True),
        (relational.check_constraints, relational.CHECK_CONSTRAINTS_SQL, False),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_reports_with_a_hot_customer(spark, hot_dir, query, sql, ordered):
    problems = compare(query(spark, hot_dir), duck(hot_dir), sql, ordered=ordered)
    assert not problems, problems


def test_only_rows_that_can_win_are_combined(spark):
    """One made-up customer with thousands of accounts, loans and summaries; all pairs would be 25 million rows."""
    many = spark.range(5000)
    key = F.lit("CUST_000001").alias("Customer_ID")
    customers = spark.range(1).select(key, F.lit(40).alias("Age"), F.lit("Retired").alias("Occupation"), F.lit(1200).cast("decimal(15,2)").alias("Income"))
    accounts = many.select(key, (F.col("id") % 500 + 300).cast("int").alias("Credit_Score"), F.col("id").cast("decimal(15,2)").alias("Account_Balance"))
    loans = many.select(key, F.lit(True).alias("Has_Loan"), F.col("id").cast("decimal(15,2)").alias("Loan_Amount"), (F.col("id") % 100).cast("decimal(10,2)").alias("EMI"))
    txns = many.select(key, F.col("id").cast("decimal(15,2)").alias("Avg_Monthly_Spend"))
    status = spark.range(3).select(key, F.lit(False).alias("Customer_Churn"))

    risky = reports.riskiest_customers(customers, accounts, loans, n=15).collect()
    # ten accounts have the lowest score, so the largest loan of the highest ratio takes ten places
    assert [(r["DTI_Ratio"], r["Loan_Amount"], r["Credit_Score"]) for r in risky] == [(0.99, 4999, 300)] * 10 + [(0.99, 4999, 301)] * 5

    top = reports.top_lifetime_value(customers, accounts, txns, status, n=7).collect()
    assert [(r["Avg_Monthly_Spend"], r["Account_Balance"]) for r in top] == [(4999, 4999)] * 3 + [(4999, 4998)] * 3 + [(4999, 4997)]
