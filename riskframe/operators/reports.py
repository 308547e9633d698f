"""Portfolio reports over the relational tables and over the cleaned wide table.

Child tables (accounts, loans, summaries, status rows) are aggregated per
``Customer_ID`` before they are joined.  The report semantics still count
one row per matching combination -- a customer with two accounts and two
summaries counts four times -- but the combinations are weighted products
of per-customer counts instead of materialised rows, so a customer with
thousands of child rows costs no more than one with a single row, and every
join input is already partitioned by ``Customer_ID``.

Ratios are rounded half up on their exact value with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from riskframe.functions.features import credit_tier
from riskframe.functions.numeric import cents, exact_sum, half_up_ratio
from riskframe.operators.cleaning import with_cleaned
from riskframe.operators.order_stats import smallest_with_rank_above

_KEY = "Customer_ID"


def _keyed(df: DataFrame) -> DataFrame:
    """Rows with a usable key.

    Not repartitioned by the key on purpose: the per-customer aggregates that
    follow combine map-side first, so a customer holding a large share of the
    rows is one row per task before any shuffle, and the joins' own exchanges
    stay eligible for adaptive skew splitting.
    """
    return df.filter(F.col(_KEY).isNotNull())


def _customer_multiplicity(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col(_KEY).isNotNull()).groupBy(_KEY).agg(
        F.count(F.lit(1)).alias("_c")
    )


def _first_per_customer(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """Each customer's first ``n`` rows; a task drops its surplus rows before the shuffle."""
    place = F.row_number().over(Window.partitionBy(_KEY).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def riskiest_customers(
    customers: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    score_below: int = 600,
    n: int = 10,
) -> DataFrame:
    """Top ``n`` borrowers with a score under ``score_below`` by rounded DTI, then loan.

    One candidate row per (customer, account, loan) combination; DTI_Ratio is
    ``12 EMI / Income`` rounded half up to 2 places, null for a missing or
    zero income.  Ties fall to the larger loan, then customer key and score.
    Ratio and loan come before the score in the order, so only the first ``n``
    loans of customers with such an account, and each customer's ``n`` lowest
    scores, can be in the result; nothing else is combined.
    """
    acc = accounts.filter((F.col("Credit_Score") < score_below) & F.col(_KEY).isNotNull()).select(
        _KEY, "Credit_Score"
    )
    ln = loans.filter((F.col("Has_Loan") == F.lit(True)) & F.col(_KEY).isNotNull())
    dti = half_up_ratio(F.lit(12) * cents(F.col("EMI")), cents(F.col("Income")), 2)
    order = [
        F.col("DTI_Ratio").desc_nulls_last(),
        F.col("Loan_Amount").desc_nulls_last(),
        F.col(_KEY).asc(),
    ]
    borrowed = (
        customers.select(_KEY, "Age", "Income")
        .join(ln.select(_KEY, "Loan_Amount", "EMI"), _KEY)
        .join(acc, _KEY, "left_semi")
        .withColumn("DTI_Ratio", F.when(F.col("Income") != 0, dti))
        .orderBy(*order)
        .limit(n)
    )
    return (
        borrowed.join(_first_per_customer(acc, n, F.col("Credit_Score").asc()), _KEY)
        .select(_KEY, "Age", "Credit_Score", "Loan_Amount", "Income", "DTI_Ratio")
        .orderBy(*order, F.col("Credit_Score").asc())
        .limit(n)
    )


def branch_default_rates(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per branch: customers, amount disbursed, defaulted and total loans, rate.

    Each customer row is left-joined to its loans with ``Has_Loan`` true, so a
    customer with two loans counts twice and one with none once.  A branch
    without loans has a null amount and rate.  Loans of unknown customers
    are ignored.
    """
    per_customer = (
        loans.filter((F.col("Has_Loan") == F.lit(True)) & F.col(_KEY).isNotNull())
        .groupBy(_KEY)
        .agg(
            F.count(F.lit(1)).alias("_loans"),
            F.sum("Loan_Amount").alias("_amount"),
            F.count_if(F.col("Default_Risk") == F.lit(True)).alias("_defaults"),
        )
    )
    joined = customers.select(_KEY, "Branch").join(per_customer, _KEY, "left")
    agg = joined.groupBy("Branch").agg(
        F.sum(F.coalesce(F.col("_loans"), F.lit(1))).alias("Total_Customers"),
        F.sum("_amount").cast(DecimalType(25, 2)).alias("Total_Loan_Disbursed"),
        F.sum(F.coalesce(F.col("_defaults"), F.lit(0))).alias("Defaulted_Loans"),
        F.sum(F.coalesce(F.col("_loans"), F.lit(0))).alias("Total_Loans"),
    )
    agg = agg.withColumn(
        "Default_Rate_Pct",
        half_up_ratio(F.col("Defaulted_Loans") * 100, F.col("Total_Loans"), 2),
    )
    return agg.select(
        "Branch",
        F.col("Total_Customers").cast("long"),
        "Total_Loan_Disbursed",
        F.col("Defaulted_Loans").cast("long"),
        F.col("Total_Loans").cast("long"),
        "Default_Rate_Pct",
    ).orderBy(F.col("Default_Rate_Pct").desc_nulls_last(), F.col("Branch").asc())


def card_tier_spend(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Joined rows and mean monthly spend per card type and credit tier.

    Counts one row per (customer, account, summary) combination; the mean is
    over the non-null spends of those rows, rounded half up to 2 places.
    """
    acc = (
        _keyed(accounts)
        .withColumn("Credit_Tier", credit_tier("Credit_Score"))
        .groupBy(_KEY, "Card_Type", "Credit_Tier")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    tx = _keyed(txns).groupBy(_KEY).agg(
        F.count(F.lit(1)).alias("_t"),
        F.sum(cents(F.col("Avg_Monthly_Spend"))).alias("_cents"),
        F.count("Avg_Monthly_Spend").alias("_m"),
    )
    joined = _customer_multiplicity(customers).join(acc, _KEY).join(tx, _KEY)
    w = F.col("_c") * F.col("_k")
    agg = joined.groupBy("Card_Type", "Credit_Tier").agg(
        F.sum(w * F.col("_t")).alias("Customer_Count"),
        F.sum(w.cast(DecimalType(38, 0)) * F.col("_cents")).alias("_cents"),
        F.sum(w * F.col("_m")).alias("_m"),
    )
    avg = half_up_ratio(F.col("_cents"), F.col("_m"), 0) / F.lit(100.0)
    return agg.select(
        "Card_Type",
        "Credit_Tier",
        F.col("Customer_Count").cast("long"),
        avg.alias("Avg_Monthly_Spend"),
    ).orderBy(
        F.col("Avg_Monthly_Spend").desc_nulls_last(), F.col("Card_Type"), F.col("Credit_Tier")
    )


def fraud_watchlist(
    txns: DataFrame,
    num: int = 99,
    den: int = 100,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Flagged rows plus rows whose spend and count percent ranks both exceed 0.99.

    Ranks are over the whole table before any filter, nulls lowest.  As a
    percent rank only grows with the value, "rank above the cutoff" is
    "value at least the smallest qualifying value", found exactly by the
    distributed ranking; the rows are then filtered in one scan.
    """
    spend_cut = smallest_with_rank_above(txns, "Avg_Monthly_Spend", num, den, rows_per_bucket)
    count_cut = smallest_with_rank_above(txns, "Transaction_Count", num, den, rows_per_bucket)
    anomalous = (F.col("Avg_Monthly_Spend") >= spend_cut) & (
        F.col("Transaction_Count") >= count_cut
    )
    keep = (F.col("Fraud_Flag") == F.lit(True)) | F.coalesce(anomalous, F.lit(False))
    return (
        txns.filter(keep)
        .select("Transaction_ID", _KEY, "Transaction_Count", "Avg_Monthly_Spend", "Fraud_Flag")
        .orderBy(F.col("Avg_Monthly_Spend").desc_nulls_last(), F.col("Transaction_ID"))
    )


def churn_by_account_type(
    customers: DataFrame, accounts: DataFrame, status: DataFrame
) -> DataFrame:
    """Joined rows, churned rows and churn rate per account type."""
    acc = _keyed(accounts).groupBy(_KEY, "Account_Type").agg(F.count(F.lit(1)).alias("_k"))
    st = _keyed(status).groupBy(_KEY).agg(
        F.count(F.lit(1)).alias("_s"),
        F.count_if(F.col("Customer_Churn") == F.lit(True)).alias("_ch"),
    )
    joined = _customer_multiplicity(customers).join(acc, _KEY).join(st, _KEY)
    w = F.col("_c") * F.col("_k")
    agg = joined.groupBy("Account_Type").agg(
        F.sum(w * F.col("_s")).cast("long").alias("Total_Customers"),
        F.sum(w * F.col("_ch")).cast("long").alias("Churned_Customers"),
    )
    rate = half_up_ratio(F.col("Churned_Customers") * 100, F.col("Total_Customers"), 2)
    return agg.withColumn("Churn_Rate_Pct", rate).orderBy(
        F.col("Churn_Rate_Pct").desc_nulls_last(), F.col("Account_Type")
    )


def top_lifetime_value(
    customers: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    status: DataFrame,
    n: int = 50,
) -> DataFrame:
    """Top ``n`` retained rows by five-year value ``spend * 12 * 5``.

    Retained means ``Customer_Churn`` false; null is excluded.  One row per
    (customer, account, summary, status row) combination.  Value comes before
    balance in the order, so only the first ``n`` summaries of retained account
    holders and each customer's ``n`` largest balances are combined, and only
    the first ``n`` of those rows are repeated per status row, ``n`` times at most.
    """
    retained = _keyed(status).groupBy(_KEY).agg(
        F.count_if(F.col("Customer_Churn") == F.lit(False)).alias("_f")
    ).filter(F.col("_f") > 0)
    acc = _keyed(accounts).select(_KEY, "Account_Balance")
    clv = (F.col("Avg_Monthly_Spend") * 12 * 5).cast("double")
    order = [F.col("Estimated_5Yr_CLV").desc_nulls_last(), F.col(_KEY)]
    largest = F.col("Account_Balance").desc_nulls_last()
    valued = (
        _keyed(customers)
        .select(_KEY, "Age", "Occupation")
        .join(_keyed(txns).select(_KEY, "Avg_Monthly_Spend"), _KEY)
        .join(retained, _KEY)
        .join(acc, _KEY, "left_semi")
        .withColumn("Estimated_5Yr_CLV", clv)
        .orderBy(*order)
        .limit(n)
    )
    rows = valued.join(_first_per_customer(acc, n, largest), _KEY).orderBy(*order, largest).limit(n)
    copies = F.explode(F.sequence(F.lit(1), F.least(F.col("_f"), F.lit(n)).cast("int")))
    return (
        rows.withColumn("_copy", copies)
        .orderBy(*order, largest)
        .limit(n)
        .select(_KEY, "Age", "Occupation", "Account_Balance", "Avg_Monthly_Spend", "Estimated_5Yr_CLV")
    )


def cleaned_branch_report(cleaned: DataFrame) -> DataFrame:
    """Per branch of the wide table: rows, borrowers' amount, defaults, rate."""
    borrower = F.col("Has_Loan") == 1
    agg = cleaned.groupBy("Branch").agg(
        F.count(F.lit(1)).alias("Total_Customers"),
        exact_sum(F.when(borrower, F.col("Loan_Amount"))).alias("Total_Loan_Disbursed"),
        F.count_if(borrower & (F.col("Default_Risk") == 1)).alias("Defaulted_Loans"),
        F.count_if(borrower).alias("Total_Loans"),
    )
    rate = half_up_ratio(F.col("Defaulted_Loans") * 100, F.col("Total_Loans"), 2)
    return agg.select(
        "Branch",
        "Total_Customers",
        "Total_Loan_Disbursed",
        "Defaulted_Loans",
        "Total_Loans",
        rate.alias("Default_Rate_Pct"),
    ).orderBy(F.col("Default_Rate_Pct").desc_nulls_last(), F.col("Branch"))


def default_rate_by_segment(cleaned: DataFrame) -> DataFrame:
    """Borrowers, defaults and default rate per risk segment."""
    agg = (
        cleaned.filter(F.col("Has_Loan") == 1)
        .groupBy("Risk_Segment")
        .agg(
            F.count(F.lit(1)).alias("Borrowers"),
            F.count_if(F.col("Default_Risk") == 1).alias("Defaults"),
        )
    )
    rate = half_up_ratio(F.col("Defaults") * 100, F.col("Borrowers"), 2)
    return agg.withColumn("Default_Rate_Pct", rate).orderBy("Risk_Segment")


def cross_counts(df: DataFrame, row: str = "Risk_Segment", col: str = "Default_Risk") -> DataFrame:
    """Rows per (row, col) pair that occurs."""
    return df.groupBy(row, col).agg(F.count(F.lit(1)).alias("Count")).orderBy(row, col)


# Reference SQL (DuckDB dialect) stating each report over the stored tables.
# Ratios are rounded half up with whole-number arithmetic, as above.

RISKIEST_CUSTOMERS_SQL = """
SELECT c.Customer_ID, c.Age, a.Credit_Score, l.Loan_Amount, c.Income,
       CASE WHEN c.Income > 0 AND l.EMI IS NOT NULL THEN
         CAST((2400 * CAST(l.EMI * 100 AS HUGEINT) + CAST(c.Income * 100 AS HUGEINT))
              // (2 * CAST(c.Income * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS DTI_Ratio
FROM bank_customers c
JOIN accounts a ON c.Customer_ID = a.Customer_ID
JOIN loans l ON c.Customer_ID = l.Customer_ID
WHERE l.Has_Loan = TRUE AND a.Credit_Score < 600
ORDER BY DTI_Ratio DESC NULLS LAST, l.Loan_Amount DESC NULLS LAST, c.Customer_ID, a.Credit_Score
LIMIT 10
"""

BRANCH_DEFAULT_RATES_SQL = """
WITH joined AS (
  SELECT c.Branch, l.Loan_ID, l.Loan_Amount, l.Default_Risk
  FROM bank_customers c
  LEFT JOIN loans l ON c.Customer_ID = l.Customer_ID AND l.Has_Loan = TRUE
), per_branch AS (
  SELECT Branch, COUNT(*) AS Total_Customers,
         CAST(SUM(Loan_Amount) AS DECIMAL(25, 2)) AS Total_Loan_Disbursed,
         COUNT(*) FILTER (WHERE Default_Risk = TRUE) AS Defaulted_Loans,
         COUNT(Loan_ID) AS Total_Loans
  FROM joined GROUP BY Branch
)
SELECT Branch, CAST(Total_Customers AS BIGINT) AS Total_Customers, Total_Loan_Disbursed,
       CAST(Defaulted_Loans AS BIGINT) AS Defaulted_Loans, CAST(Total_Loans AS BIGINT) AS Total_Loans,
       CASE WHEN Total_Loans > 0 THEN
         CAST((20000 * Defaulted_Loans + Total_Loans) // (2 * Total_Loans) AS DOUBLE) / 100 END
         AS Default_Rate_Pct
FROM per_branch
ORDER BY Default_Rate_Pct DESC NULLS LAST, Branch
"""

CARD_TIER_SPEND_SQL = """
WITH joined AS (
  SELECT a.Card_Type,
         CASE WHEN a.Credit_Score >= 750 THEN 'Excellent'
              WHEN a.Credit_Score >= 650 THEN 'Good' ELSE 'Poor' END AS Credit_Tier,
         CAST(t.Avg_Monthly_Spend * 100 AS HUGEINT) AS spend_cents
  FROM bank_customers c
  JOIN accounts a ON c.Customer_ID = a.Customer_ID
  JOIN txn_summary t ON c.Customer_ID = t.Customer_ID
)
SELECT Card_Type, Credit_Tier, CAST(COUNT(*) AS BIGINT) AS Customer_Count,
       CASE WHEN COUNT(spend_cents) > 0 THEN
         CAST((2 * SUM(spend_cents) + COUNT(spend_cents)) // (2 * COUNT(spend_cents)) AS DOUBLE) / 100
       END AS Avg_Monthly_Spend
FROM joined GROUP BY Card_Type, Credit_Tier
ORDER BY Avg_Monthly_Spend DESC NULLS LAST, Card_Type, Credit_Tier
"""

FRAUD_WATCHLIST_SQL = """
WITH ranked AS (
  SELECT *, COUNT(*) OVER () AS n,
         RANK() OVER (ORDER BY Avg_Monthly_Spend ASC NULLS FIRST) AS spend_rank,
         RANK() OVER (ORDER BY Transaction_Count ASC NULLS FIRST) AS count_rank
  FROM txn_summary
)
SELECT Transaction_ID, Customer_ID, Transaction_Count, Avg_Monthly_Spend, Fraud_Flag
FROM ranked
WHERE Fraud_Flag = TRUE
   OR (n > 1 AND (spend_rank - 1) * 100 > 99 * (n - 1) AND (count_rank - 1) * 100 > 99 * (n - 1))
ORDER BY Avg_Monthly_Spend DESC NULLS LAST, Transaction_ID
"""

CHURN_BY_ACCOUNT_TYPE_SQL = """
WITH per_type AS (
  SELECT a.Account_Type, COUNT(*) AS Total_Customers,
         COUNT(*) FILTER (WHERE s.Customer_Churn = TRUE) AS Churned_Customers
  FROM bank_customers c
  JOIN accounts a ON c.Customer_ID = a.Customer_ID
  JOIN customer_status s ON c.Customer_ID = s.Customer_ID
  GROUP BY a.Account_Type
)
SELECT Account_Type, CAST(Total_Customers AS BIGINT) AS Total_Customers,
       CAST(Churned_Customers AS BIGINT) AS Churned_Customers,
       CAST((20000 * Churned_Customers + Total_Customers) // (2 * Total_Customers) AS DOUBLE) / 100
         AS Churn_Rate_Pct
FROM per_type
ORDER BY Churn_Rate_Pct DESC, Account_Type
"""

TOP_LIFETIME_VALUE_SQL = """
SELECT c.Customer_ID, c.Age, c.Occupation, a.Account_Balance, t.Avg_Monthly_Spend,
       CAST(t.Avg_Monthly_Spend * 12 * 5 AS DOUBLE) AS Estimated_5Yr_CLV
FROM bank_customers c
JOIN accounts a ON c.Customer_ID = a.Customer_ID
JOIN txn_summary t ON c.Customer_ID = t.Customer_ID
JOIN customer_status s ON c.Customer_ID = s.Customer_ID
WHERE s.Customer_Churn = FALSE
ORDER BY Estimated_5Yr_CLV DESC NULLS LAST, c.Customer_ID, a.Account_Balance DESC NULLS LAST
LIMIT 50
"""

CLEANED_BRANCH_REPORT_SQL = with_cleaned("""
WITH per_branch AS (
  SELECT Branch, COUNT(*) AS Total_Customers,
         SUM(Loan_Amount) FILTER (WHERE Has_Loan = 1) AS Total_Loan_Disbursed,
         COUNT(*) FILTER (WHERE Has_Loan = 1 AND Default_Risk = 1) AS Defaulted_Loans,
         COUNT(*) FILTER (WHERE Has_Loan = 1) AS Total_Loans
  FROM cleaned GROUP BY Branch
)
SELECT Branch, CAST(Total_Customers AS BIGINT) AS Total_Customers,
       CAST(Total_Loan_Disbursed AS DOUBLE) AS Total_Loan_Disbursed,
       CAST(Defaulted_Loans AS BIGINT) AS Defaulted_Loans, CAST(Total_Loans AS BIGINT) AS Total_Loans,
       CASE WHEN Total_Loans > 0 THEN
         CAST((20000 * Defaulted_Loans + Total_Loans) // (2 * Total_Loans) AS DOUBLE) / 100 END
         AS Default_Rate_Pct
FROM per_branch ORDER BY Default_Rate_Pct DESC NULLS LAST, Branch
""")

DEFAULT_RATE_BY_SEGMENT_SQL = with_cleaned("""
WITH per_segment AS (
  SELECT Risk_Segment, COUNT(*) AS Borrowers, COUNT(*) FILTER (WHERE Default_Risk = 1) AS Defaults
  FROM cleaned WHERE Has_Loan = 1 GROUP BY Risk_Segment
)
SELECT Risk_Segment, CAST(Borrowers AS BIGINT) AS Borrowers, CAST(Defaults AS BIGINT) AS Defaults,
       CAST((20000 * Defaults + Borrowers) // (2 * Borrowers) AS DOUBLE) / 100 AS Default_Rate_Pct
FROM per_segment ORDER BY Risk_Segment
""")

RISK_DEFAULT_COUNTS_SQL = with_cleaned("""
SELECT Risk_Segment, Default_Risk, CAST(COUNT(*) AS BIGINT) AS Count
FROM cleaned GROUP BY Risk_Segment, Default_Risk ORDER BY Risk_Segment, Default_Risk
""")
