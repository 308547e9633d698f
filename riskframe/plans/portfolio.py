"""Jobs that look at the whole portfolio: customer view, dashboard, drift, early warning, backtest, stress test."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scoring import ACTIVE
from riskframe.modeling.scorecard import INPUTS, fit_scorecard
from riskframe.operators import cleaning, extracts, portfolio
from riskframe.plans.cleaned import cleaned_table
from riskframe.session import cut_lineage
from riskframe.sources.tables import read_relations, read_table


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, accounts, loans, activity and churn status in one row per customer."""
    t = read_relations(spark, data_dir)
    return portfolio.customer_360(t["bank_customers"], t["accounts"], t["loans"], t["txn_summary"], t["customer_status"])


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key figures of the cleaned table: overall, per region and per branch within a region."""
    return portfolio.dashboard_kpis(cut_lineage(cleaned_table(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the database portfolio has moved from the raw extract, per model feature."""
    t = read_relations(spark, data_dir)
    return portfolio.feature_drift(read_table(spark, data_dir, "bank_raw"), t["bank_customers"], t["accounts"], t["loans"], t["txn_summary"])


def loan_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model once on all cleaned borrowers and score every active loan of the database."""
    borrowers = cut_lineage(cleaned_table(spark, data_dir).filter(F.col("Has_Loan") == 1))
    card = fit_scorecard(borrowers, "Default_Risk", keep_ratio=True)
    t = read_relations(spark, data_dir)
    return card.score(portfolio.active_loans(t["bank_customers"], t["accounts"], t["loans"])).select("Loan_ID", "Customer_ID", "Default_Probability")


#: Days before the latest extract at which a backtest stands.
BACKTEST_DAYS = 91


def default_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the loans whose outcome was known at the cutoff, then score the active loans seen since.

    An observation is an active, sound loan whose customer has a later extract; the outcome is that of the next one.
    """
    key, day, arrival = extracts.KEY, extracts.DAY, extracts.ARRIVAL
    rows = extracts.one_per_day(read_table(spark, data_dir, "bank_extracts").select(key, day, arrival, *INPUTS, "Loan_Status", "Default_Risk"))
    latest = rows.agg(F.max(day)).first()[0]
    cutoff = F.lit(latest and latest - timedelta(days=BACKTEST_DAYS)).cast("date")
    later = Window.partitionBy(key).orderBy(day)
    seen = rows.withColumn("_next", F.lead(day).over(later)).withColumn("Defaulted", F.lead("Default_Risk").over(later))
    seen = cut_lineage(seen.filter((F.col("Loan_Status") == ACTIVE) & (F.col("Default_Risk") == 0) & F.col("_next").isNotNull()))
    card = fit_scorecard(seen.filter(F.col("_next") <= cutoff), "Defaulted")
    return card.score(seen.filter(F.col(day) >= cutoff)).select(key, day, F.col("Default_Probability").alias("Probability"), "Defaulted")


def loan_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected defaults and amount at risk per branch if interest rates rise and incomes fall."""
    t = read_relations(spark, data_dir)
    return portfolio.loan_stress_test(t["bank_customers"], t["accounts"], t["loans"])


# Reference SQL (DuckDB dialect).

CUSTOMER_360_SQL = """
WITH a AS (
  SELECT Customer_ID, COUNT(*) AS Accounts, SUM(Account_Balance) AS Total_Balance, MIN(Credit_Score) AS Lowest_Credit_Score
  FROM accounts GROUP BY 1),
l AS (
  SELECT Customer_ID, COUNT(*) AS Loans, SUM(Loan_Amount) AS Total_Loan_Amount, SUM(EMI) AS Total_EMI, bool_or(Default_Risk) AS Defaulted
  FROM loans WHERE Has_Loan GROUP BY 1),
t AS (
  SELECT * FROM (
    SELECT *, bool_or(Fraud_Flag) OVER (PARTITION BY Customer_ID) AS fraud,
           row_number() OVER (PARTITION BY Customer_ID ORDER BY Last_Transaction_Date DESC NULLS LAST, Transaction_ID DESC) AS turn
    FROM txn_summary) WHERE turn = 1),
s AS (SELECT Customer_ID, arg_max(Customer_Churn, Status_ID) AS Customer_Churn FROM customer_status WHERE Customer_Churn IS NOT NULL GROUP BY 1)
SELECT c.Customer_ID, c.Branch, c.Income, COALESCE(Accounts, 0) AS Accounts, Total_Balance, Lowest_Credit_Score, COALESCE(Loans, 0) AS Loans,
       Total_Loan_Amount, Total_EMI, COALESCE(Defaulted, FALSE) AS Defaulted,
       CASE WHEN c.Income > 0 AND Total_EMI IS NOT NULL THEN 12.0e0 * CAST(Total_EMI AS DOUBLE) / CAST(c.Income AS DOUBLE) ELSE 0.0e0 END AS Debt_to_Income_Ratio,
       Transaction_Count, Avg_Monthly_Spend, Last_Transaction_Date, COALESCE(fraud, FALSE) AS Fraud_Flag, s.Customer_Churn
FROM bank_customers c LEFT JOIN a USING (Customer_ID) LEFT JOIN l USING (Customer_ID) LEFT JOIN t USING (Customer_ID) LEFT JOIN s USING (Customer_ID)
"""

DASHBOARD_KPIS_SQL = cleaning.with_cleaned("""
WITH counted AS (
  SELECT CASE WHEN grouping(Region) = 1 THEN 'total' WHEN grouping(Branch) = 1 THEN 'region' ELSE 'branch' END AS Level, Region, Branch,
         COUNT(DISTINCT Customer_ID) AS Customers, COUNT(DISTINCT CASE WHEN Has_Loan = 1 THEN Customer_ID END) AS Borrowers,
         COUNT(DISTINCT CASE WHEN Default_Risk = 1 THEN Customer_ID END) AS d, COUNT(DISTINCT CASE WHEN Fraud_Flag = 1 THEN Customer_ID END) AS f,
         COUNT(DISTINCT CASE WHEN Customer_Churn = 1 THEN Customer_ID END) AS c, AVG(CLV_Proxy) AS Mean_CLV
  FROM cleaned GROUP BY GROUPING SETS ((), (Region), (Region, Branch)))
SELECT Level, Region, Branch, Customers, Borrowers,
       CASE WHEN Borrowers > 0 THEN (20000 * d + Borrowers) // (2 * Borrowers) / 100.0e0 END AS Default_Rate_Pct,
       CASE WHEN Customers > 0 THEN (20000 * f + Customers) // (2 * Customers) / 100.0e0 END AS Fraud_Rate_Pct,
       CASE WHEN Customers > 0 THEN (20000 * c + Customers) // (2 * Customers) / 100.0e0 END AS Churn_Rate_Pct, Mean_CLV
FROM counted
""")

FEATURE_DRIFT_SQL = """
WITH raw AS (SELECT DISTINCT * FROM bank_raw),
v AS (
  SELECT 0 AS side, * FROM (
    UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, Income, Credit_Score, Account_Balance, CASE WHEN Has_Loan = 1 THEN Loan_Amount END AS Loan_Amount,
                    CASE WHEN Has_Loan = 1 THEN Interest_Rate END AS Interest_Rate, CASE WHEN Has_Loan = 1 THEN EMI END AS EMI,
                    CAST(Transaction_Count AS DOUBLE) AS Transaction_Count, Avg_Monthly_Spend FROM raw)
    ON COLUMNS(*) INTO NAME Feature VALUE x)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Income AS DOUBLE) AS Income FROM bank_customers) ON COLUMNS(*) INTO NAME Feature VALUE x)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT CAST(Credit_Score AS DOUBLE) AS Credit_Score, CAST(Account_Balance AS DOUBLE) AS Account_Balance FROM accounts) ON COLUMNS(*) INTO NAME Feature VALUE x)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT CAST(Loan_Amount AS DOUBLE) AS Loan_Amount, CAST(Interest_Rate AS DOUBLE) AS Interest_Rate, CAST(EMI AS DOUBLE) AS EMI FROM loans WHERE Has_Loan) ON COLUMNS(*) INTO NAME Feature VALUE x)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT CAST(Transaction_Count AS DOUBLE) AS Transaction_Count, CAST(Avg_Monthly_Spend AS DOUBLE) AS Avg_Monthly_Spend FROM txn_summary) ON COLUMNS(*) INTO NAME Feature VALUE x)),
b AS (SELECT Feature, quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS bounds FROM v WHERE side = 0 GROUP BY 1),
n AS (SELECT Feature, side, len(list_filter(bounds, lambda y: y < x)) AS bin, COUNT(*) AS n FROM v JOIN b USING (Feature) GROUP BY ALL),
t AS (SELECT Feature, SUM(n) FILTER (side = 0) AS Baseline_Rows, SUM(n) FILTER (side = 1) AS Current_Rows FROM n GROUP BY 1),
shares AS (
  SELECT t.Feature, Baseline_Rows, Current_Rows, g.bin,
         COALESCE((SELECT n.n FROM n WHERE n.Feature = t.Feature AND side = 0 AND n.bin = g.bin) / Baseline_Rows, 0.0001) AS p,
         COALESCE((SELECT n.n FROM n WHERE n.Feature = t.Feature AND side = 1 AND n.bin = g.bin) / Current_Rows, 0.0001) AS q
  FROM t, range(10) g(bin))
SELECT Feature, CAST(Baseline_Rows AS BIGINT) AS Baseline_Rows, CAST(Current_Rows AS BIGINT) AS Current_Rows, SUM((q - p) * ln(q / p)) AS PSI
FROM shares GROUP BY ALL
"""

LOAN_STRESS_TEST_SQL = """
WITH book AS (
  SELECT c.Branch, CAST(l.Loan_Amount AS DOUBLE) AS amount, CAST(l.Interest_Rate AS DOUBLE) AS rate, CAST(c.Income AS DOUBLE) AS income, a.score
  FROM loans l JOIN (SELECT DISTINCT ON (Customer_ID) * FROM bank_customers) c USING (Customer_ID)
  LEFT JOIN (SELECT Customer_ID, MIN(Credit_Score) AS score FROM accounts GROUP BY 1) a USING (Customer_ID)
  WHERE l.Has_Loan AND l.Loan_Status = 'Active'),
cases AS (
  SELECT *, (rate + rise) / 1200.0e0 AS r, income * (100 - cut) / 100.0e0 AS earned
  FROM book, (SELECT unnest([0, 1, 2, 3]) AS rise), (SELECT unnest([0, 10, 20]) AS cut)),
scored AS (
  SELECT *, CASE WHEN income > 0 THEN 1 / (1 + exp(2 - 5 * (CASE WHEN r = 0 THEN amount / 60 ELSE amount * r * pow(1 + r, 60) / (pow(1 + r, 60) - 1) END)
                                   / (earned / 12) + 0.005e0 * (score - 600))) END AS p
  FROM cases)
SELECT rise AS Rate_Rise, cut AS Income_Cut_Pct, Branch, COUNT(*) AS Loans, COUNT(*) - COUNT(p) AS Unscored_Loans,
       COALESCE(SUM(p), 0) AS Expected_Defaults, COALESCE(SUM(p * amount), 0) AS Amount_At_Risk
FROM scored GROUP BY 1, 2, 3
"""
