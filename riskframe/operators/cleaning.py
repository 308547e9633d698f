"""Deduplication, imputation, capping and validation of the customer extract.

Statistics are exact: medians and percentiles interpolate linearly between
order statistics and are computed by the distributed ranking in
``order_stats``, never by gathering a column into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clip
from riskframe.operators.order_stats import (
    different,
    exact_quantiles,
    join_null_safe,
    quantile_columns,
)
from riskframe.session import cut_lineage


class ValidationError(RuntimeError):
    """A cleaned table failed a check that must pass before it is written."""


def duplicate_summary(df: DataFrame, nulls_in: Sequence[str] = ()) -> DataFrame:
    """One row: ``Row_Count``, ``Column_Count`` and ``Duplicate_Rows``.

    Duplicates are surplus exact copies over all columns with nulls equal: a
    row seen three times adds 2.  Rows sharing only a key are not copies.
    ``Null_<column>`` follows for each column of ``nulls_in``: its rows with a null.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("Row_Count"),
        F.lit(len(df.columns)).cast("int").alias("Column_Count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("Duplicate_Rows"),
        *[
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(f"Null_{c}")
            for c in nulls_in
        ],
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in any double column becomes null: missing is missing.

    Spark orders NaN above every number and treats ``NaN > 0`` as true, which
    would move quantile caps and risk rules; as null it is simply unknown.
    """
    from pyspark.sql.types import DoubleType, FloatType

    fixes = {
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column (nulls equal); not by key."""
    return df.dropDuplicates()


def impute_group_median(
    df: DataFrame,
    col: str = "Income",
    by: str = "Occupation",
    rows_per_bucket: int | None = None,
    distinct: int | None = None,
) -> DataFrame:
    """Fill nulls of ``col`` with the exact median of its ``by`` group.

    Groups match on exact text and a null key is one group.  A group without a
    known value keeps its nulls.  The medians, one row per group, are written
    first: the planner then knows their size and does not shuffle the whole
    table by a column of few values.  ``distinct`` is about how many values
    ``col`` has, counted here if not given.
    """
    med = exact_quantiles(df, col, [0.5], by=[by], rows_per_bucket=rows_per_bucket, distinct=distinct)
    med = cut_lineage(med.select(by, F.col("q0").alias("_median")), "medians")
    out = join_null_safe(df, med, [by], "left")
    filled = F.coalesce(F.col(col).cast("double"), F.col("_median"))
    return out.withColumn(col, filled.cast(df.schema[col].dataType)).drop("_median").select(
        *df.columns
    )


def impute_median(
    df: DataFrame, cols: Sequence[str], rows_per_bucket: int | None = None
) -> DataFrame:
    """Fill nulls of each column with its overall exact median (may end in .5)."""
    medians = quantile_columns(df, {c: [0.5] for c in cols}, rows_per_bucket=rows_per_bucket)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), medians[c][0]) for c in cols})


def winsorize(
    df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Clip each column to its own exact ``lower`` and ``upper`` quantiles.

    Every row is kept; null stays null and never becomes a bound.
    """
    bounds = quantile_columns(df, {c: [lower, upper] for c in cols}, rows_per_bucket=rows_per_bucket)
    return df.withColumns({c: clip(F.col(c).cast("double"), *bounds[c]) for c in cols})


def approx_winsorize(
    df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    accuracy: int = 10_000,
) -> DataFrame:
    """As ``winsorize`` with caps from one streaming quantile sketch per column.

    One pass with mergeable partial sketches; each cap's rank is within
    ``n / accuracy`` of the exact one.  For tables too large for two exact
    passes.
    """
    stats = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), [lower, upper], accuracy).alias(c)
            for c in cols
        ]
    )
    caps = {}
    for c in cols:
        lo = stats.select(F.col(c)[0]).scalar()
        hi = stats.select(F.col(c)[1]).scalar()
        caps[c] = clip(F.col(c).cast("double"), lo, hi)
    return df.withColumns(caps)


def approx_group_median(
    df: DataFrame, col: str = "Income", by: str = "Occupation", accuracy: int = 10_000
) -> DataFrame:
    """Per group: ``Rows``, ``Known`` and an approximate median from a sketch.

    The median's rank is within ``Known / accuracy`` of the middle rank.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count(col).alias("Known"),
        F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy).alias("Median_Income"),
    )


def validation_report(
    df: DataFrame, not_null: Sequence[str] = ("Income", "Credit_Score")
) -> DataFrame:
    """Three checks: null income, null credit score and duplicate rows.

    Columns ``Check``, ``Violations``, ``Passed``.
    """
    names = {"Income": "null_income", "Credit_Score": "null_credit_score"}
    found = {names.get(c, f"null_{c.lower()}"): f"Null_{c}" for c in not_null} | {"duplicate_rows": "Duplicate_Rows"}
    entries = [F.struct(F.lit(n).alias("Check"), F.col(c).alias("Violations")) for n, c in found.items()]
    report = duplicate_summary(df, not_null).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return report.withColumn("Passed", F.col("Violations") == 0)


def validate_clean(
    df: DataFrame,
    not_null: Sequence[str] = ("Income", "Credit_Score"),
    strict: bool = True,
) -> DataFrame:
    """Compute the validation report; in strict mode raise when a check fails.

    The report (three rows) is materialised so that the decision is made
    once; a failure stops the caller before anything is written.
    """
    rows = validation_report(df, not_null).collect()
    report = df.sparkSession.createDataFrame(rows, "Check string, Violations bigint, Passed boolean")
    failed = [r["Check"] for r in rows if not r["Passed"]]
    if strict and failed:
        raise ValidationError(f"cleaned table failed checks: {', '.join(failed)}")
    return report


def clean_customers(raw: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """The cleaned 27-column table from the raw 22-column extract.

    In order: read NaN as missing; drop exact duplicate rows; fill a null
    income with its occupation's median; fill a null score with the overall
    median; clip balance and spend to their 1st and 99th percentiles; append
    the five features over the filled and clipped values.  Every statistic is
    taken over the distinct rows, which are written once so that each statistic
    pass reads only its columns instead of repeating the deduplicating shuffle.
    """
    from riskframe.operators.features import (
        with_clv_proxy,
        with_credit_utilization,
        with_debt_to_income,
        with_recency_days,
        with_risk_segment,
    )
    from riskframe.schema import CLEANED_COLUMNS

    distinct = cut_lineage(drop_duplicate_rows(nan_to_null(raw)), "distinct_customers")
    spec = {"Credit_Score": [0.5], "Account_Balance": [0.01, 0.99], "Avg_Monthly_Spend": [0.01, 0.99]}
    seen = distinct.agg(
        *[different(c).alias(c) for c in ["Income", *spec]],
        F.unix_date(F.max("Last_Transaction_Date")).alias("latest"),
    ).first().asDict()
    filled = impute_group_median(distinct, "Income", "Occupation", rows_per_bucket, seen["Income"])
    stats = quantile_columns(distinct, spec, rows_per_bucket, seen)
    (score_median,) = stats["Credit_Score"]
    bal_lo, bal_hi = stats["Account_Balance"]
    sp_lo, sp_hi = stats["Avg_Monthly_Spend"]
    latest = F.date_from_unix_date(F.lit(seen["latest"]).cast("int"))

    filled = filled.withColumns(
        {
            "Credit_Score": F.coalesce(F.col("Credit_Score"), score_median),
            "Account_Balance": clip(F.col("Account_Balance"), bal_lo, bal_hi),
            "Avg_Monthly_Spend": clip(F.col("Avg_Monthly_Spend"), sp_lo, sp_hi),
        }
    )
    out = (
        filled.transform(with_debt_to_income)
        .transform(with_credit_utilization)
        .transform(lambda d: with_recency_days(d, latest=latest))
        .transform(with_clv_proxy)
        .transform(with_risk_segment)
    )
    return out.select(*CLEANED_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw extract ``bank_raw``.

DUPLICATE_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS Row_Count, 22 AS Column_Count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bank_raw)) AS BIGINT)
         AS Duplicate_Rows
FROM bank_raw
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM bank_raw"

IMPUTE_GROUP_MEDIAN_SQL = """
WITH med AS (
  SELECT Occupation, quantile_cont(Income, 0.5) AS m
  FROM bank_raw WHERE Income IS NOT NULL GROUP BY Occupation
)
SELECT r.Customer_ID, r.Occupation, COALESCE(r.Income, med.m) AS Income
FROM bank_raw r LEFT JOIN med ON r.Occupation IS NOT DISTINCT FROM med.Occupation
"""

IMPUTE_MEDIAN_SQL = """
SELECT Customer_ID,
       COALESCE(Credit_Score, (SELECT quantile_cont(Credit_Score, 0.5) FROM bank_raw)) AS Credit_Score
FROM bank_raw
"""

WINSORIZE_SQL = """
WITH caps AS (
  SELECT quantile_cont(Account_Balance, 0.01) AS blo, quantile_cont(Account_Balance, 0.99) AS bhi,
         quantile_cont(Avg_Monthly_Spend, 0.01) AS slo, quantile_cont(Avg_Monthly_Spend, 0.99) AS shi
  FROM bank_raw
)
SELECT Customer_ID,
       CASE WHEN Account_Balance IS NOT NULL THEN LEAST(GREATEST(Account_Balance, blo), bhi) END
         AS Account_Balance,
       CASE WHEN Avg_Monthly_Spend IS NOT NULL THEN LEAST(GREATEST(Avg_Monthly_Spend, slo), shi) END
         AS Avg_Monthly_Spend
FROM bank_raw, caps
"""

VALIDATE_CLEAN_SQL = """
WITH v AS (
  SELECT COUNT(*) FILTER (WHERE Income IS NULL) AS null_income,
         COUNT(*) FILTER (WHERE Credit_Score IS NULL) AS null_credit_score,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bank_raw)) AS duplicate_rows
  FROM bank_raw
)
SELECT 'null_income' AS "Check", CAST(null_income AS BIGINT) AS Violations, null_income = 0 AS Passed FROM v
UNION ALL SELECT 'null_credit_score', CAST(null_credit_score AS BIGINT), null_credit_score = 0 FROM v
UNION ALL SELECT 'duplicate_rows', CAST(duplicate_rows AS BIGINT), duplicate_rows = 0 FROM v
"""

# The cleaned table as a query: distinct rows, filled, clipped, five features.
CLEANED_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_raw),
med AS (
  SELECT Occupation, quantile_cont(Income, 0.5) AS m FROM d WHERE Income IS NOT NULL GROUP BY Occupation
),
st AS (
  SELECT quantile_cont(Credit_Score, 0.5) AS score_median,
         quantile_cont(Account_Balance, 0.01) AS blo, quantile_cont(Account_Balance, 0.99) AS bhi,
         quantile_cont(Avg_Monthly_Spend, 0.01) AS slo, quantile_cont(Avg_Monthly_Spend, 0.99) AS shi,
         MAX(Last_Transaction_Date) AS latest
  FROM d
),
f AS (
  SELECT d.Customer_ID, d.Age, d.Gender, COALESCE(d.Income, med.m) AS Income, d.Occupation, d.Region,
         d.Branch, d.Account_Type,
         CASE WHEN d.Account_Balance IS NOT NULL THEN LEAST(GREATEST(d.Account_Balance, st.blo), st.bhi) END
           AS Account_Balance,
         COALESCE(d.Credit_Score, st.score_median) AS Credit_Score, d.Card_Type, d.Has_Loan, d.Loan_Amount,
         d.Interest_Rate, d.EMI, d.Loan_Status, d.Transaction_Count,
         CASE WHEN d.Avg_Monthly_Spend IS NOT NULL THEN LEAST(GREATEST(d.Avg_Monthly_Spend, st.slo), st.shi) END
           AS Avg_Monthly_Spend,
         d.Last_Transaction_Date, d.Default_Risk, d.Fraud_Flag, d.Customer_Churn, st.latest
  FROM d LEFT JOIN med ON d.Occupation IS NOT DISTINCT FROM med.Occupation CROSS JOIN st
),
g AS (
  SELECT *, CASE WHEN Income > 0 THEN 12.0e0 * EMI / Income ELSE 0.0e0 END AS Debt_to_Income_Ratio FROM f
)
SELECT Customer_ID, Age, Gender, Income, Occupation, Region, Branch, Account_Type, Account_Balance,
       Credit_Score, Card_Type, Has_Loan, Loan_Amount, Interest_Rate, EMI, Loan_Status, Transaction_Count,
       Avg_Monthly_Spend, Last_Transaction_Date, Default_Risk, Fraud_Flag, Customer_Churn,
       Debt_to_Income_Ratio,
       CASE WHEN Account_Balance > 0 THEN Avg_Monthly_Spend / Account_Balance ELSE 0.0e0 END
         AS Credit_Utilization_Proxy,
       CAST(date_diff('day', Last_Transaction_Date, latest) AS INTEGER) AS Days_Since_Last_Tx,
       Avg_Monthly_Spend * 12.0e0 * 5.0e0 AS CLV_Proxy,
       CASE WHEN Credit_Score >= 750 AND Debt_to_Income_Ratio < 0.3e0 THEN 'Low Risk'
            WHEN Credit_Score >= 650 AND Debt_to_Income_Ratio < 0.5e0 THEN 'Medium Risk'
            WHEN Credit_Score < 650 OR Debt_to_Income_Ratio >= 0.5e0 THEN 'High Risk'
            ELSE 'Unknown' END AS Risk_Segment
FROM g
"""


def with_cleaned(sql: str) -> str:
    """Prefix a query over ``cleaned`` with the cleaned-table definition."""
    body = sql.strip()
    head = f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})"
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"

RAW_ROWS_SQL = "SELECT * FROM bank_raw"
