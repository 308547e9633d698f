"""Physical plans: no Python evaluation anywhere, ranks windowed per bucket,
and filters and column pruning pushed into the parquet scans."""

from __future__ import annotations

import re

import pytest

from riskframe.operators import cleaning
from riskframe.plans import cleaned, relational, wide
from riskframe.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [relational.branch_default_rates, relational.card_tier_spend, relational.top_lifetime_value,
     relational.fraud_watchlist, wide.impute_group_median, wide.box_stats, wide.score_portfolio,
     cleaned.correlation_matrix, cleaned.churn_balance_density, cleaned.revenue_trend_report],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_percent_rank_windows_are_partitioned_by_bucket(spark, small_dir):
    df = relational.global_percent_rank(spark, small_dir)
    df.collect()
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    per_bucket = [w for w in windows if re.search(r"\], \[_b#\d+\], \[", w)]
    assert per_bucket, windows


def test_scans_are_pruned_and_filtered(spark, small_dir):
    df = relational.riskiest_customers(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(Credit_Score,600)" in text
    assert "EqualTo(Has_Loan,true)" in text
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert scans and all(len(re.findall(r"\w+:", s)) <= 4 for s in scans)


def test_validation_reads_the_table_once(spark, small_dir):
    report = cleaning.validation_report(read_table(spark, small_dir, "bank_raw"))
    assert _plan(report).count("FileScan parquet") == 1


def test_medians_do_not_shuffle_the_table_by_group(spark, small_dir):
    """Under a broadcast limit that only the written medians stay below, the rows are not shuffled."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "15000")
    try:
        plan = _plan(wide.impute_group_median(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
