"""Each query equals its reference SQL (DuckDB) on the small and the dirty tables."""

from __future__ import annotations

import os

import pytest

from riskframe.operators import cleaning as cleaning_ops
from riskframe.operators import conform, reports
from riskframe.plans import cleaned, extracts, files, portfolio, relational, wide
from riskframe.streaming import jobs

from .conftest import data_root
from .sql_compare import compare, duck

CASES = {
    "impute_group_median": (wide.impute_group_median, cleaning_ops.IMPUTE_GROUP_MEDIAN_SQL),
    "impute_median": (wide.impute_median, cleaning_ops.IMPUTE_MEDIAN_SQL),
    "winsorize": (wide.winsorize, cleaning_ops.WINSORIZE_SQL),
    "validate_clean": (wide.validate_clean, cleaning_ops.VALIDATE_CLEAN_SQL),
    "duplicate_summary": (wide.duplicate_summary, cleaning_ops.DUPLICATE_SUMMARY_SQL),
    "drop_duplicate_rows": (wide.drop_duplicate_rows, cleaning_ops.DROP_DUPLICATE_ROWS_SQL),
    "check_constraints": (relational.check_constraints, relational.CHECK_CONSTRAINTS_SQL),
    "debt_to_income": (wide.debt_to_income, wide.DEBT_TO_INCOME_SQL),
    "credit_utilization": (wide.credit_utilization, wide.CREDIT_UTILIZATION_SQL),
    "recency_days": (wide.recency_days, wide.RECENCY_DAYS_SQL),
    "clv_proxy": (wide.clv_proxy, wide.CLV_PROXY_SQL),
    "risk_segment": (wide.risk_segment, wide.RISK_SEGMENT_SQL),
    "write_customer_file": (files.write_customer_file, cleaning_ops.RAW_ROWS_SQL),
    "normalize_customers": (wide.normalize_customers, wide.NORMALIZE_CUSTOMERS_SQL),
    "normalize_accounts": (wide.normalize_accounts, wide.NORMALIZE_ACCOUNTS_SQL),
    "normalize_loans": (wide.normalize_loans, wide.NORMALIZE_LOANS_SQL),
    "normalize_transactions": (wide.normalize_transactions, wide.NORMALIZE_TRANSACTIONS_SQL),
    "normalize_status": (wide.normalize_status, wide.NORMALIZE_STATUS_SQL),
    "clean_customer_table": (cleaned.clean_customer_table, cleaned.CLEAN_CUSTOMER_TABLE_SQL),
    "revenue_trend_report": (cleaned.revenue_trend_report, cleaned.REVENUE_TREND_REPORT_SQL),
    "revenue_trend_tail": (cleaned.revenue_trend_tail, cleaned.REVENUE_TREND_TAIL_SQL),
    "load_relational_tables": (cleaned.load_relational_tables, cleaned.LOAD_RELATIONAL_TABLES_SQL),
    "standardize": (cleaned.standardize, cleaned.STANDARDIZE_SQL),
    "correlation_matrix": (cleaned.correlation_matrix, cleaned.CORRELATION_MATRIX_SQL),
    "age_histogram": (wide.age_histogram, wide.AGE_HISTOGRAM_SQL),
    "score_rate_grid": (wide.score_rate_grid, wide.SCORE_RATE_GRID_SQL),
    "box_stats": (wide.box_stats, wide.BOX_STATS_SQL),
    "risk_default_counts": (cleaned.risk_default_counts, reports.RISK_DEFAULT_COUNTS_SQL),
    "default_rate_by_segment": (cleaned.default_rate_by_segment, reports.DEFAULT_RATE_BY_SEGMENT_SQL),
    "cleaned_branch_report": (cleaned.cleaned_branch_report, reports.CLEANED_BRANCH_REPORT_SQL),
    "riskiest_customers": (relational.riskiest_customers, reports.RISKIEST_CUSTOMERS_SQL),
    "branch_default_rates": (relational.branch_default_rates, reports.BRANCH_DEFAULT_RATES_SQL),
    "card_tier_spend": (relational.card_tier_spend, reports.CARD_TIER_SPEND_SQL),
    "fraud_watchlist": (relational.fraud_watchlist, reports.FRAUD_WATCHLIST_SQL),
    "churn_by_account_type": (relational.churn_by_account_type, reports.CHURN_BY_ACCOUNT_TYPE_SQL),
    "top_lifetime_value": (relational.top_lifetime_value, reports.TOP_LIFETIME_VALUE_SQL),
    "global_percent_rank": (relational.global_percent_rank, relational.GLOBAL_PERCENT_RANK_SQL),
    "daily_spend": (wide.daily_spend, wide.DAILY_SPEND_SQL),
    "moving_average": (relational.moving_average, relational.MOVING_AVERAGE_SQL),
    "credit_tier": (relational.credit_tier, relational.CREDIT_TIER_SQL),
    "price_loans": (wide.price_loans, wide.PRICE_LOANS_SQL),
    "loan_installment": (wide.loan_installment, wide.LOAN_INSTALLMENT_SQL),
    "default_probability": (wide.default_probability, wide.DEFAULT_PROBABILITY_SQL),
    "fraud_probability": (wide.fraud_probability, wide.FRAUD_PROBABILITY_SQL),
    "churn_probability": (wide.churn_probability, wide.CHURN_PROBABILITY_SQL),
    "score_portfolio": (wide.score_portfolio, wide.SCORE_PORTFOLIO_SQL),
    "current_customer_table": (extracts.current_customer_table, extracts.CURRENT_CUSTOMER_TABLE_SQL),
    "customer_history": (extracts.customer_history, extracts.CUSTOMER_HISTORY_SQL),
    "risk_migration": (extracts.risk_migration, extracts.RISK_MIGRATION_SQL),
    "loan_vintages": (extracts.loan_vintages, extracts.LOAN_VINTAGES_SQL),
    "spend_forecast": (extracts.spend_forecast, extracts.SPEND_FORECAST_SQL),
    "conform_customers": (relational.conform_customers, conform.CONFORM_CUSTOMERS_SQL),
    "customer_360": (portfolio.customer_360, portfolio.CUSTOMER_360_SQL),
    "dashboard_kpis": (portfolio.dashboard_kpis, portfolio.DASHBOARD_KPIS_SQL),
    "feature_drift": (portfolio.feature_drift, portfolio.FEATURE_DRIFT_SQL),
    "loan_stress_test": (portfolio.loan_stress_test, portfolio.LOAN_STRESS_TEST_SQL),
}
ORDERED = {"riskiest_customers", "top_lifetime_value", "revenue_trend_tail"}
ROUNDED = {"loan_installment", "price_loans", "score_portfolio"}
LOOSE = {"correlation_matrix", "revenue_trend_report", "revenue_trend_tail", "standardize", "moving_average"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    query, sql = CASES[name]
    rel = 1e-7 if name in LOOSE | ROUNDED else 1e-9
    abs_ = 0.011 if name in ROUNDED else (1e-7 if name in LOOSE else 1e-9)
    problems = compare(query(spark, data_dir), duck(data_dir), sql, ordered=name in ORDERED, rel=rel, abs_=abs_)
    assert not problems, problems


def test_quarantine_reasons_match_sql(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from riskframe.sources.tables import read_table

    raw = read_table(spark, small_dir, "bank_raw")
    got = raw.select("Customer_ID", jobs.quarantine_reason().alias("Reason"))
    assert not compare(got, duck(small_dir), jobs.QUARANTINE_SQL)
    assert got.filter(F.col("Reason").isNotNull()).count() > 0


DISTRIBUTED = ["impute_group_median", "impute_median", "winsorize", "box_stats", "clean_customer_table",
               "global_percent_rank", "fraud_watchlist", "cleaned_branch_report"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", DISTRIBUTED)
def test_distributed_ranking_path_matches_sql(spark, name, scale, monkeypatch):
    """A few hundred values per bucket, so that many buckets are used."""
    from riskframe.operators import order_stats

    monkeypatch.setattr(order_stats, "ROWS_PER_BUCKET", 300)
    data_dir = os.path.join(data_root(), scale)
    query, sql = CASES[name]
    problems = compare(query(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_=1e-9)
    assert not problems, problems
