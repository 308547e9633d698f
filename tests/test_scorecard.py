"""The kept default model equals a direct Newton solve, wherever it is applied and whatever is missing."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.modeling.scorecard import INPUTS, fit_scorecard
from riskframe.operators import extracts
from riskframe.operators.cleaning import clean_customers
from riskframe.plans import portfolio
from riskframe.schema import DEFAULT_FEATURES, EXTRACTS_SCHEMA
from riskframe.sources.tables import read_relations, read_table

from .conftest import data_root

LOAN = "id long, " + ", ".join(f"{c} double" for c in INPUTS) + ", bad int"


def solved(x, y, asked, iters=60):
    """Probabilities at the optimum of 0.5 |w|^2 + sum of log-loss on standardized columns."""
    mean, sd = x.mean(0), x.std(0)
    sd[x.min(0) == x.max(0)] = 1
    xb = np.hstack([np.ones((len(x), 1)), (x - mean) / sd])
    w, penalty = np.zeros(xb.shape[1]), np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        w -= np.linalg.solve(xb.T @ (xb * (p * (1 - p))[:, None]) + penalty, xb.T @ (p - y) + penalty @ w)
    return 1 / (1 + np.exp(-(w[0] + ((asked - mean) / sd) @ w[1:])))


def features(rows, medians, ratio=None):
    """Inputs with missing ones at their median, and the debt-to-income ratio."""
    x = np.array([[medians[c] if r[c] is None else float(r[c]) for c in INPUTS] for r in rows])
    income, emi = x[:, INPUTS.index("Income")], x[:, INPUTS.index("EMI")]
    ratio = np.where(income > 0, 12 * emi / np.where(income > 0, income, 1), 0) if ratio is None else ratio
    assert DEFAULT_FEATURES[:-1] == INPUTS
    return np.column_stack([x, ratio])


def medians_of(rows):
    return {c: float(np.median([float(r[c]) for r in rows if r[c] is not None] or [0])) for c in INPUTS}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_early_warning_is_the_exact_optimum(spark, scale):
    folder = os.path.join(data_root(), scale)
    known = clean_customers(read_table(spark, folder, "bank_raw")).filter("Has_Loan = 1").collect()
    t = read_relations(spark, folder)
    people, scores = {r["Customer_ID"]: r for r in t["bank_customers"].collect()}, {}
    for r in t["accounts"].filter("Credit_Score is not null").collect():
        scores[r["Customer_ID"]] = min(r["Credit_Score"], scores.get(r["Customer_ID"], 1000))
    asked = [
        {**r.asDict(), "Age": people[r["Customer_ID"]]["Age"], "Income": people[r["Customer_ID"]]["Income"], "Credit_Score": scores.get(r["Customer_ID"])}
        for r in t["loans"].filter("Has_Loan and Loan_Status = 'Active'").collect() if r["Customer_ID"] in people]
    medians = medians_of(known)
    x = features(known, medians, np.array([r["Debt_to_Income_Ratio"] for r in known]))
    expected = solved(x, np.array([r["Default_Risk"] for r in known], float), features(asked, medians))
    found = {r["Loan_ID"]: r["Default_Probability"] for r in portfolio.loan_early_warning(spark, folder).collect()}
    assert len(found) == len({r["Loan_ID"] for r in asked}) > 0
    if scale == "odd":  # repeated customers there may differ, so only loans of the others are compared
        repeated = {r[0] for r in t["bank_customers"].groupBy("Customer_ID").count().filter("count > 1").collect()}
    else:
        repeated = set()
    for r, p in zip(asked, expected, strict=True):
        if r["Customer_ID"] not in repeated:
            assert found[r["Loan_ID"]] == pytest.approx(p, rel=1e-5)


def test_backtest_is_the_exact_optimum(spark, mid_dir):
    days, rows = {}, extracts.one_per_day(read_table(spark, mid_dir, "bank_extracts")).collect()
    for r in sorted(rows, key=lambda r: r["Extract_Date"]):
        days.setdefault(r["Customer_ID"], []).append(r)
    seen = [(a, b) for own in days.values() for a, b in zip(own, own[1:]) if a["Loan_Status"] == "Active" and a["Default_Risk"] == 0]
    cutoff = max(r["Extract_Date"] for r in rows) - dt.timedelta(days=91)
    train = [(a, b) for a, b in seen if b["Extract_Date"] <= cutoff]
    asked = [(a, b) for a, b in seen if a["Extract_Date"] >= cutoff]
    medians = medians_of([a for a, _ in train])
    expected = solved(features([a for a, _ in train], medians), np.array([b["Default_Risk"] for _, b in train], float), features([a for a, _ in asked], medians))
    found = {(r["Customer_ID"], r["Extract_Date"]): (r["Probability"], r["Defaulted"]) for r in portfolio.default_backtest(spark, mid_dir).collect()}
    assert len(found) == len(asked) > 0
    for (a, b), p in zip(asked, expected, strict=True):
        assert found[a["Customer_ID"], a["Extract_Date"]] == (pytest.approx(p, rel=1e-5), b["Default_Risk"])


def test_missing_values_constant_features_and_single_classes(spark):
    rng = np.random.default_rng(4)
    rows = [(i, *(None if rng.random() < 0.1 else float(v) for v in rng.integers(1, 99, 5)), 7.0, int(rng.random() < 0.4)) for i in range(200)]
    loans = spark.createDataFrame(rows, LOAN)
    dicts = [dict(zip(["id", *INPUTS, "bad"], r)) for r in rows]
    medians = medians_of(dicts)
    expected = solved(features(dicts, medians), np.array([r[-1] for r in rows], float), features(dicts, medians))
    found = {r["id"]: r["Default_Probability"] for r in fit_scorecard(loans, "bad").score(loans).collect()}
    assert found == {i: pytest.approx(p, rel=1e-6) for i, p in enumerate(expected)}
    for training, probability in ((loans.filter("bad = 1"), 1.0), (loans.filter("bad = 0"), 0.0), (loans.limit(0), None)):
        assert {r[0] for r in fit_scorecard(training, "bad").score(loans).select("Default_Probability").collect()} == {probability}


def test_backtest_of_nothing_is_empty(spark, tmp_path):
    spark.createDataFrame([], EXTRACTS_SCHEMA).write.parquet(str(tmp_path / "bank_extracts.parquet"))
    assert portfolio.default_backtest(spark, str(tmp_path)).count() == 0
