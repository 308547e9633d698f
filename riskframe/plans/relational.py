"""Jobs over the five relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import conform, constraints, reports, sampling, trends
from riskframe.operators.order_stats import percent_rank_column
from riskframe.functions.features import credit_tier as credit_tier_expr
from riskframe.schema import RELATIONS
from riskframe.session import output_dir
from riskframe.sources.tables import read_relations, read_table
from riskframe.sources.versions import VersionedTable


def riskiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 low-score borrowers by rounded debt-to-income, then loan amount."""
    t = read_relations(spark, data_dir)
    return reports.riskiest_customers(t["bank_customers"], t["accounts"], t["loans"])


def branch_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: customers, amount disbursed, defaulted and total loans, rate."""
    t = read_relations(spark, data_dir)
    return reports.branch_default_rates(t["bank_customers"], t["loans"])


def card_tier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows and mean monthly spend per card type and credit tier."""
    t = read_relations(spark, data_dir)
    return reports.card_tier_spend(t["bank_customers"], t["accounts"], t["txn_summary"])


def fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged summaries plus those in the top 1% of both spend and count."""
    return reports.fraud_watchlist(read_table(spark, data_dir, "txn_summary"))


def churn_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, churned rows and churn rate per account type."""
    t = read_relations(spark, data_dir)
    return reports.churn_by_account_type(t["bank_customers"], t["accounts"], t["customer_status"])


def top_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 retained rows by estimated five-year lifetime value."""
    t = read_relations(spark, data_dir)
    return reports.top_lifetime_value(
        t["bank_customers"], t["accounts"], t["txn_summary"], t["customer_status"]
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary- and foreign-key violations of the five relational tables."""
    t = read_relations(spark, data_dir)
    keys = {stored: pk for stored, pk in RELATIONS.values()}
    return constraints.check_constraints(t, keys, parent="bank_customers")


def credit_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's credit tier from its score."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("Account_ID", "Credit_Score", credit_tier_expr().alias("Credit_Tier"))


def global_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each summary's monthly spend over the whole table."""
    txns = read_table(spark, data_dir, "txn_summary").select("Transaction_ID", "Avg_Monthly_Spend")
    ranked = percent_rank_column(txns, "Avg_Monthly_Spend")
    return ranked.select(
        "Transaction_ID", "Avg_Monthly_Spend", F.col("_percent_rank").alias("Spend_Percentile")
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of the summaries with a seven-row trailing mean."""
    txns = read_table(spark, data_dir, "txn_summary")
    daily = trends.daily_totals(txns, out="Daily_Spend")
    return trends.moving_average(daily, "Daily_Spend", "Last_Transaction_Date", 7, "MA_7").orderBy(
        "Last_Transaction_Date"
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dirty copy of the customers with 2% of incomes blanked by keyed draw."""
    customers = read_table(spark, data_dir, "bank_customers")
    return sampling.inject_nulls(customers, "Income", 0.02, key="Customer_ID", seed=42)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dirty copy of the customers with 0.5% of rows copied by keyed draw."""
    customers = read_table(spark, data_dir, "bank_customers")
    return sampling.inject_duplicates(customers, 0.005, key="Customer_ID", seed=42)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table with standard categories, and a quarantine table of the values that match none."""
    customers = read_table(spark, data_dir, "bank_customers")
    VersionedTable(spark, output_dir(spark, "unmatched_categories")).replace(conform.unmatched_values(customers))
    return VersionedTable(spark, output_dir(spark, "conformed_customers")).replace(conform.conform_customers(customers))


# Reference SQL (DuckDB dialect) over the relational tables.

CHECK_CONSTRAINTS_SQL = """
WITH pk AS (
  SELECT 'bank_customers' AS t, COUNT(*) FILTER (WHERE Customer_ID IS NULL) AS nulls,
         COUNT(Customer_ID) - COUNT(DISTINCT Customer_ID) AS dups FROM bank_customers
  UNION ALL SELECT 'accounts', COUNT(*) FILTER (WHERE Account_ID IS NULL),
         COUNT(Account_ID) - COUNT(DISTINCT Account_ID) FROM accounts
  UNION ALL SELECT 'loans', COUNT(*) FILTER (WHERE Loan_ID IS NULL),
         COUNT(Loan_ID) - COUNT(DISTINCT Loan_ID) FROM loans
  UNION ALL SELECT 'txn_summary', COUNT(*) FILTER (WHERE Transaction_ID IS NULL),
         COUNT(Transaction_ID) - COUNT(DISTINCT Transaction_ID) FROM txn_summary
  UNION ALL SELECT 'customer_status', COUNT(*) FILTER (WHERE Status_ID IS NULL),
         COUNT(Status_ID) - COUNT(DISTINCT Status_ID) FROM customer_status
),
fk AS (
  SELECT 'accounts' AS t, COUNT(*) AS missing FROM accounts x
    WHERE x.Customer_ID IS NOT NULL AND x.Customer_ID NOT IN (SELECT Customer_ID FROM bank_customers)
  UNION ALL SELECT 'loans', COUNT(*) FROM loans x
    WHERE x.Customer_ID IS NOT NULL AND x.Customer_ID NOT IN (SELECT Customer_ID FROM bank_customers)
  UNION ALL SELECT 'txn_summary', COUNT(*) FROM txn_summary x
    WHERE x.Customer_ID IS NOT NULL AND x.Customer_ID NOT IN (SELECT Customer_ID FROM bank_customers)
  UNION ALL SELECT 'customer_status', COUNT(*) FROM customer_status x
    WHERE x.Customer_ID IS NOT NULL AND x.Customer_ID NOT IN (SELECT Customer_ID FROM bank_customers)
)
SELECT t AS Table_Name, 'pk_null' AS "Check", CAST(nulls AS BIGINT) AS Violations FROM pk
UNION ALL SELECT t, 'pk_duplicate', CAST(dups AS BIGINT) FROM pk
UNION ALL SELECT t, 'fk_missing', CAST(missing AS BIGINT) FROM fk
"""

CREDIT_TIER_SQL = """
SELECT Account_ID, Credit_Score,
       CASE WHEN Credit_Score >= 750 THEN 'Excellent' WHEN Credit_Score >= 650 THEN 'Good' ELSE 'Poor' END
         AS Credit_Tier
FROM accounts
"""

GLOBAL_PERCENT_RANK_SQL = """
SELECT Transaction_ID, Avg_Monthly_Spend,
       CASE WHEN COUNT(*) OVER () > 1 THEN
         (RANK() OVER (ORDER BY Avg_Monthly_Spend ASC NULLS FIRST) - 1) * 1.0e0 / (COUNT(*) OVER () - 1)
       ELSE 0.0e0 END AS Spend_Percentile
FROM txn_summary
"""

MOVING_AVERAGE_SQL = """
WITH daily AS (
  SELECT Last_Transaction_Date, COALESCE(SUM(Avg_Monthly_Spend), 0) AS Daily_Spend
  FROM txn_summary WHERE Last_Transaction_Date IS NOT NULL GROUP BY Last_Transaction_Date
)
SELECT Last_Transaction_Date, CAST(Daily_Spend AS DECIMAL(25, 2)) AS Daily_Spend,
       CASE WHEN COUNT(*) OVER w = 7 THEN AVG(CAST(Daily_Spend AS DOUBLE)) OVER w END AS MA_7
FROM daily
WINDOW w AS (ORDER BY Last_Transaction_Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY Last_Transaction_Date
"""
