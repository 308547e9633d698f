"""Jobs over the raw wide customer extract, row by row or over its distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import features as fx
from riskframe.functions import scoring as sx
from riskframe.operators import cleaning, normalize, profiling, sampling, trends
from riskframe.operators.features import with_recency_days
from riskframe.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_raw")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and surplus exact copies of the raw extract."""
    return cleaning.duplicate_summary(_raw(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw row once, all 22 columns compared, nulls equal."""
    return cleaning.drop_duplicate_rows(_raw(spark, data_dir))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing income filled by their occupation's median."""
    raw = _raw(spark, data_dir).select("Customer_ID", "Occupation", "Income")
    return cleaning.impute_group_median(raw, "Income", "Occupation")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing credit score filled by the overall median."""
    raw = _raw(spark, data_dir).select("Customer_ID", "Credit_Score")
    return cleaning.impute_median(raw, ["Credit_Score"])


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and spend of every raw row clipped to their 1st and 99th percentiles."""
    raw = _raw(spark, data_dir).select("Customer_ID", "Account_Balance", "Avg_Monthly_Spend")
    return cleaning.winsorize(raw, ["Account_Balance", "Avg_Monthly_Spend"])


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """As winsorize, with caps from a one-pass quantile sketch."""
    raw = _raw(spark, data_dir).select("Customer_ID", "Account_Balance", "Avg_Monthly_Spend")
    return cleaning.approx_winsorize(raw, ["Account_Balance", "Avg_Monthly_Spend"])


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, known incomes and a sketch median income per occupation."""
    return cleaning.approx_group_median(_raw(spark, data_dir), "Income", "Occupation")


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pre-write checks over the raw extract, reported without failing."""
    return cleaning.validate_clean(_raw(spark, data_dir), strict=False)


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's debt-to-income ratio, 12 EMI / Income (0 without income)."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "EMI", "Income", fx.debt_to_income().alias("Debt_to_Income_Ratio")
    )


def credit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's spend-to-balance utilisation proxy."""
    return _raw(spark, data_dir).select(
        "Customer_ID",
        "Avg_Monthly_Spend",
        "Account_Balance",
        fx.credit_utilization().alias("Credit_Utilization_Proxy"),
    )


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each raw row's last transaction to the table's latest date."""
    raw = _raw(spark, data_dir).select("Customer_ID", "Last_Transaction_Date")
    return with_recency_days(raw)


def clv_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's undiscounted five-year lifetime value."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Avg_Monthly_Spend", fx.clv_proxy().alias("CLV_Proxy")
    )


def risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's rule-based risk segment from score and debt-to-income."""
    raw = _raw(spark, data_dir).withColumn("Debt_to_Income_Ratio", fx.debt_to_income())
    return raw.select(
        "Customer_ID", "Credit_Score", "Debt_to_Income_Ratio", fx.risk_segment().alias("Risk_Segment")
    )


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Customers relation from the distinct raw rows."""
    return normalize.customers_relation(cleaning.drop_duplicate_rows(_raw(spark, data_dir)))


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Accounts relation from the distinct raw rows."""
    return normalize.accounts_relation(cleaning.drop_duplicate_rows(_raw(spark, data_dir)))


def normalize_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Loans relation from the distinct raw rows, non-borrowers included."""
    return normalize.loans_relation(cleaning.drop_duplicate_rows(_raw(spark, data_dir)))


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Transactions summary relation from the distinct raw rows."""
    return normalize.transactions_relation(cleaning.drop_duplicate_rows(_raw(spark, data_dir)))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Customer_Status churn relation from the distinct raw rows."""
    return normalize.status_relation(cleaning.drop_duplicate_rows(_raw(spark, data_dir)))


def price_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's priced annual rate from its credit score, without noise."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Credit_Score", "Has_Loan", sx.priced_rate().alias("Priced_Rate")
    )


def loan_installment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's standard 60-month instalment from amount and rate."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Loan_Amount", "Interest_Rate", sx.installment().alias("EMI_60")
    )


def default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's rule-based probability of default."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Has_Loan", sx.default_probability().alias("Default_Probability")
    )


def loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's loan status, Active or Closed drawn per customer."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Has_Loan", "Default_Risk", sx.loan_status().alias("Drawn_Status")
    )


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's rule-based fraud probability from its activity."""
    return _raw(spark, data_dir).select(
        "Customer_ID", "Transaction_Count", sx.fraud_probability().alias("Fraud_Probability")
    )


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's rule-based churn probability."""
    return _raw(spark, data_dir).select(
        "Customer_ID", sx.churn_probability().alias("Churn_Probability")
    )


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five rule-based scores of each raw row in one pass."""
    return _raw(spark, data_dir).select(
        "Customer_ID",
        sx.priced_rate().alias("Priced_Rate"),
        sx.installment().alias("EMI_60"),
        sx.default_probability().alias("Default_Probability"),
        sx.fraud_probability().alias("Fraud_Probability"),
        sx.churn_probability().alias("Churn_Probability"),
    )


def draw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed 0/1 churn outcome for each raw row from its churn probability."""
    raw = _raw(spark, data_dir).select(
        "Customer_ID", sx.churn_probability().alias("Churn_Probability")
    )
    return sampling.draw_labels(raw, "Churn_Probability", "Customer_ID", "Outcome", seed=42)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows in a seeded pseudo-random order of their content."""
    return sampling.shuffle_rows(_raw(spark, data_dir), seed=42)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total monthly spend per last-transaction date of the raw extract."""
    return trends.daily_totals(_raw(spark, data_dir)).orderBy("Last_Transaction_Date")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width age bins over the distinct raw rows."""
    distinct = cleaning.drop_duplicate_rows(_raw(spark, data_dir))
    return profiling.histogram(distinct, "Age", 30)


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of age on 200 points from the youngest to the oldest, and the
    density scaled to the expected count of a 30-bin histogram bin."""
    distinct = cleaning.drop_duplicate_rows(_raw(spark, data_dir))
    dens = profiling.kernel_density(distinct, "Age", grid=200, cut=0.0)
    width = (F.col("_hi_age") - F.col("_lo_age")) / F.lit(30.0)
    bounds = distinct.agg(F.min("Age").alias("lo"), F.max("Age").alias("hi"))
    dens = dens.withColumns(
        {"_lo_age": bounds.select("lo").scalar(), "_hi_age": bounds.select("hi").scalar()}
    )
    return dens.select(
        "Point",
        F.col("x").alias("Age"),
        "Density",
        (F.col("Density") * F.col("_n").cast("double") * width).alias("Expected_Count"),
    ).orderBy("Point")


def score_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per credit-score band and interest-rate band."""
    return profiling.score_rate_grid(_raw(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of transaction counts by fraud flag."""
    distinct = cleaning.drop_duplicate_rows(_raw(spark, data_dir))
    return profiling.box_stats(distinct, "Transaction_Count", "Fraud_Flag")


# Reference SQL (DuckDB dialect) over the raw extract ``bank_raw``.

DEBT_TO_INCOME_SQL = """
SELECT Customer_ID, EMI, Income,
       CASE WHEN Income > 0 THEN 12.0e0 * EMI / Income ELSE 0.0e0 END AS Debt_to_Income_Ratio
FROM bank_raw
"""

CREDIT_UTILIZATION_SQL = """
SELECT Customer_ID, Avg_Monthly_Spend, Account_Balance,
       CASE WHEN Account_Balance > 0 THEN Avg_Monthly_Spend / Account_Balance ELSE 0.0e0 END
         AS Credit_Utilization_Proxy
FROM bank_raw
"""

RECENCY_DAYS_SQL = """
SELECT Customer_ID, Last_Transaction_Date,
       CAST(date_diff('day', Last_Transaction_Date,
                      (SELECT MAX(Last_Transaction_Date) FROM bank_raw)) AS INTEGER) AS Days_Since_Last_Tx
FROM bank_raw
"""

CLV_PROXY_SQL = """
SELECT Customer_ID, Avg_Monthly_Spend, Avg_Monthly_Spend * 12.0e0 * 5.0e0 AS CLV_Proxy FROM bank_raw
"""

RISK_SEGMENT_SQL = """
WITH r AS (
  SELECT Customer_ID, Credit_Score,
         CASE WHEN Income > 0 THEN 12.0e0 * EMI / Income ELSE 0.0e0 END AS Debt_to_Income_Ratio
  FROM bank_raw
)
SELECT Customer_ID, Credit_Score, Debt_to_Income_Ratio,
       CASE WHEN Credit_Score >= 750 AND Debt_to_Income_Ratio < 0.3e0 THEN 'Low Risk'
            WHEN Credit_Score >= 650 AND Debt_to_Income_Ratio < 0.5e0 THEN 'Medium Risk'
            WHEN Credit_Score < 650 OR Debt_to_Income_Ratio >= 0.5e0 THEN 'High Risk'
            ELSE 'Unknown' END AS Risk_Segment
FROM r
"""

NORMALIZE_CUSTOMERS_SQL = """
SELECT Customer_ID, Age, Gender, CAST(Income AS DECIMAL(15, 2)) AS Income, Occupation, Region, Branch
FROM (SELECT DISTINCT * FROM bank_raw)
"""

NORMALIZE_ACCOUNTS_SQL = """
SELECT CAST(substr(Customer_ID, 6) AS BIGINT) AS Account_ID, Customer_ID, Account_Type,
       CAST(Account_Balance AS DECIMAL(15, 2)) AS Account_Balance,
       CAST(floor(Credit_Score + 0.5e0) AS INTEGER) AS Credit_Score, Card_Type
FROM (SELECT DISTINCT * FROM bank_raw)
"""

NORMALIZE_LOANS_SQL = """
SELECT CAST(substr(Customer_ID, 6) AS BIGINT) AS Loan_ID, Customer_ID, Has_Loan = 1 AS Has_Loan,
       CAST(Loan_Amount AS DECIMAL(15, 2)) AS Loan_Amount, CAST(Interest_Rate AS DECIMAL(5, 2)) AS Interest_Rate,
       CAST(EMI AS DECIMAL(10, 2)) AS EMI, Loan_Status, Default_Risk = 1 AS Default_Risk
FROM (SELECT DISTINCT * FROM bank_raw)
"""

NORMALIZE_TRANSACTIONS_SQL = """
SELECT CAST(substr(Customer_ID, 6) AS BIGINT) AS Transaction_ID, Customer_ID, Transaction_Count,
       CAST(Avg_Monthly_Spend AS DECIMAL(15, 2)) AS Avg_Monthly_Spend, Last_Transaction_Date,
       Fraud_Flag = 1 AS Fraud_Flag
FROM (SELECT DISTINCT * FROM bank_raw)
"""

NORMALIZE_STATUS_SQL = """
SELECT CAST(substr(Customer_ID, 6) AS BIGINT) AS Status_ID, Customer_ID, Customer_Churn = 1 AS Customer_Churn
FROM (SELECT DISTINCT * FROM bank_raw)
"""

PRICE_LOANS_SQL = """
SELECT Customer_ID, Credit_Score, Has_Loan,
       CASE WHEN Has_Loan = 1 AND Credit_Score IS NULL THEN NULL
            WHEN Has_Loan = 1 THEN
         floor(LEAST(GREATEST(15.0e0 - (Credit_Score - 300.0e0) / 550.0e0 * 10.0e0, 5.0e0), 24.0e0) * 100.0e0 + 0.5e0)
           / 100.0e0
       ELSE 0.0e0 END AS Priced_Rate
FROM bank_raw
"""

LOAN_INSTALLMENT_SQL = """
WITH r AS (SELECT *, Interest_Rate / 1200.0e0 AS r, pow(1.0e0 + Interest_Rate / 1200.0e0, 60.0e0) AS g FROM bank_raw)
SELECT Customer_ID, Loan_Amount, Interest_Rate,
       CASE WHEN Has_Loan = 1 THEN
         floor((CASE WHEN r = 0 THEN Loan_Amount / 60.0e0 ELSE Loan_Amount * r * g / (g - 1.0e0) END)
               * 100.0e0 + 0.5e0) / 100.0e0
       ELSE 0.0e0 END AS EMI_60
FROM r
"""

DEFAULT_PROBABILITY_SQL = """
SELECT Customer_ID, Has_Loan,
       CASE WHEN Has_Loan = 1 THEN
         1.0e0 / (1.0e0 + exp(-(-2.0e0 + 5.0e0 * (CASE WHEN Income <> 0 THEN EMI / (Income / 12.0e0) END)
                                 - 0.005e0 * (Credit_Score - 600.0e0))))
       ELSE 0.0e0 END AS Default_Probability
FROM bank_raw
"""

FRAUD_PROBABILITY_SQL = """
SELECT Customer_ID, Transaction_Count,
       CASE WHEN Transaction_Count > 40 THEN 0.15e0 ELSE 0.01e0 END AS Fraud_Probability
FROM bank_raw
"""

CHURN_PROBABILITY_SQL = """
SELECT Customer_ID,
       CASE WHEN Account_Balance IS NOT NULL THEN
         1.0e0 / (1.0e0 + exp(-(-3.0e0 + 0.5e0 * (CASE WHEN Account_Balance < 1000 THEN 1.0e0 ELSE 0.0e0 END)
                                 - 0.5e0 * Has_Loan
                                 + 0.5e0 * (CASE WHEN Transaction_Count < 5 THEN 1.0e0 ELSE 0.0e0 END))))
       END AS Churn_Probability
FROM bank_raw
"""

DAILY_SPEND_SQL = """
SELECT Last_Transaction_Date, COALESCE(SUM(Avg_Monthly_Spend), 0.0e0) AS Avg_Monthly_Spend
FROM bank_raw WHERE Last_Transaction_Date IS NOT NULL
GROUP BY Last_Transaction_Date ORDER BY Last_Transaction_Date
"""

AGE_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_raw),
b AS (
  SELECT CASE WHEN MIN(Age) = MAX(Age) THEN MIN(Age) - 0.5e0 ELSE MIN(Age) * 1.0e0 END AS lo,
         CASE WHEN MIN(Age) = MAX(Age) THEN MAX(Age) + 0.5e0 ELSE MAX(Age) * 1.0e0 END AS hi
  FROM d WHERE Age IS NOT NULL
),
bins AS (SELECT range + 1 AS Bin FROM range(30)),
edges AS (
  SELECT Bin, lo + (Bin - 1) * (hi - lo) / 30.0e0 AS Bin_Start, lo + Bin * (hi - lo) / 30.0e0 AS Bin_End
  FROM bins, b
)
SELECT e.Bin, e.Bin_Start, e.Bin_End,
       CAST((SELECT COUNT(*) FROM d
             WHERE d.Age >= e.Bin_Start AND (d.Age < e.Bin_End OR (e.Bin = 30 AND d.Age <= e.Bin_End)))
            AS BIGINT) AS Count
FROM edges e ORDER BY e.Bin
"""

SCORE_RATE_GRID_SQL = """
SELECT CAST(10 * floor(Credit_Score / 10) AS INTEGER) AS Score_Band,
       floor(CAST(Interest_Rate AS DECIMAL(12, 2)) / 0.5) * 0.5e0 AS Rate_Band,
       CAST(COUNT(*) AS BIGINT) AS Count
FROM bank_raw WHERE Has_Loan = 1 AND Credit_Score IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

BOX_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_raw),
q AS (
  SELECT Fraud_Flag, quantile_cont(Transaction_Count, 0.25) AS Q1, quantile_cont(Transaction_Count, 0.5) AS Median,
         quantile_cont(Transaction_Count, 0.75) AS Q3
  FROM d WHERE Transaction_Count IS NOT NULL GROUP BY Fraud_Flag
),
f AS (SELECT *, Q1 - 1.5e0 * (Q3 - Q1) AS lo, Q3 + 1.5e0 * (Q3 - Q1) AS hi FROM q)
SELECT f.Fraud_Flag, CAST(COUNT(*) AS BIGINT) AS Rows, f.Q1, f.Median, f.Q3,
       MIN(d.Transaction_Count) FILTER (WHERE d.Transaction_Count >= f.lo) * 1.0e0 AS Lower_Whisker,
       MAX(d.Transaction_Count) FILTER (WHERE d.Transaction_Count <= f.hi) * 1.0e0 AS Upper_Whisker,
       CAST(COUNT(*) FILTER (WHERE d.Transaction_Count < f.lo OR d.Transaction_Count > f.hi) AS BIGINT) AS Outliers
FROM d JOIN f ON d.Fraud_Flag = f.Fraud_Flag
WHERE d.Transaction_Count IS NOT NULL
GROUP BY f.Fraud_Flag, f.Q1, f.Median, f.Q3 ORDER BY f.Fraud_Flag
"""


SCORE_PORTFOLIO_SQL = f"""
SELECT p.Customer_ID, p.Priced_Rate, i.EMI_60, d.Default_Probability, f.Fraud_Probability, c.Churn_Probability
FROM (SELECT row_number() OVER () AS rn, * FROM ({PRICE_LOANS_SQL})) p
JOIN (SELECT row_number() OVER () AS rn, * FROM ({LOAN_INSTALLMENT_SQL})) i USING (rn)
JOIN (SELECT row_number() OVER () AS rn, * FROM ({DEFAULT_PROBABILITY_SQL})) d USING (rn)
JOIN (SELECT row_number() OVER () AS rn, * FROM ({FRAUD_PROBABILITY_SQL})) f USING (rn)
JOIN (SELECT row_number() OVER () AS rn, * FROM ({CHURN_PROBABILITY_SQL})) c USING (rn)
"""
