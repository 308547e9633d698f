"""Jobs over the cleaned customer table.

``cleaned_table`` builds the cleaned table from the raw extract as a lazy
DataFrame (its distinct rows are checkpointed once).  ``clean_customer_table``
is the production step: validate strictly, then write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, constraints, normalize, profiling, reports, sampling, trends
from riskframe.operators.modelprep import standardize_columns
from riskframe.schema import CLEANED_NUMERIC, CLEANED_SCHEMA, RELATIONS, SEGMENT_FEATURES
from riskframe.session import cut_lineage, output_dir
from riskframe.sources import catalog
from riskframe.sources.tables import read_table
from riskframe.sources.versions import VersionedTable


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 27-column table built from the raw extract (not written)."""
    return cleaning.clean_customers(read_table(spark, data_dir, "bank_raw"))


def write_validated(cleaned: DataFrame, path: str) -> DataFrame:
    """Materialise, validate strictly, then switch the table at ``path`` to the new rows in one step.

    The table is staged first so that validation and the write read
    the same rows without recomputing them; a failed check raises before
    anything is written.
    """
    staged = cut_lineage(cleaned)
    cleaning.validate_clean(staged, strict=True)
    return VersionedTable(cleaned.sparkSession, path).replace(staged)


def clean_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract, clean it, validate it and write the cleaned table."""
    path = output_dir(spark, "cleaned_customers")
    return write_validated(cleaned_table(spark, data_dir), path).select(
        *[f.name for f in CLEANED_SCHEMA.fields]
    )


def cleaned_branch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-branch customers, loans, defaults and rate of the cleaned table."""
    return reports.cleaned_branch_report(cleaned_table(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers, defaults and default rate per risk segment."""
    return reports.default_rate_by_segment(cleaned_table(spark, data_dir))


def risk_default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per risk segment and default label."""
    return reports.cross_counts(cleaned_table(spark, data_dir), "Risk_Segment", "Default_Risk")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the 17 numeric cleaned columns, all pairs."""
    return profiling.correlation_matrix(cleaned_table(spark, data_dir), CLEANED_NUMERIC)


def churn_balance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance density of churned and retained customers, each normalised."""
    dens = profiling.kernel_density(
        cleaned_table(spark, data_dir), "Account_Balance", by="Customer_Churn", grid=200, cut=3.0
    )
    return dens.select(
        "Customer_Churn", "Point", F.col("x").alias("Account_Balance"), "Density"
    ).orderBy("Customer_Churn", "Point")


def revenue_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of the cleaned table with 7- and 30-row trailing means."""
    return trends.revenue_trend(cleaned_table(spark, data_dir), windows=(7, 30))


def revenue_trend_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten days of the spend trend."""
    return trends.revenue_trend(cleaned_table(spark, data_dir), windows=(7, 30), last=10)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned customer's keyed train or test assignment."""
    return sampling.holdout_split(cleaned_table(spark, data_dir), "Customer_ID", 0.2, seed=42)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five segmentation features scaled to mean 0 and unit population sd."""
    cleaned = cleaned_table(spark, data_dir)
    scaled = standardize_columns(cleaned, SEGMENT_FEATURES)
    return scaled.select("Customer_ID", *SEGMENT_FEATURES)


def load_relational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five typed tables if missing, load them from the cleaned table,
    and report their key violations."""
    database = "riskframe_bank"
    location = output_dir(spark, "relational")
    catalog.create_tables(spark, database, location)
    cleaned = cut_lineage(cleaned_table(spark, data_dir))
    tables = normalize.normalize_tables(cleaned)
    for name, df in tables.items():
        catalog.load_table(df, f"{database}.{name}")
    loaded = {name: spark.table(f"{database}.{name}") for name in tables}
    keys = {name: pk for name, (_, pk) in RELATIONS.items()}
    return constraints.check_constraints(loaded, keys, parent="Customers")


# Reference SQL (DuckDB dialect); ``cleaned`` is defined by ``cleaning.with_cleaned``.

CLEAN_CUSTOMER_TABLE_SQL = cleaning.with_cleaned("SELECT * FROM cleaned")

CORRELATION_MATRIX_SQL = cleaning.with_cleaned(
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS Column_X, '{y}' AS Column_Y, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y "
        f"FROM cleaned"
        for x in CLEANED_NUMERIC
        for y in CLEANED_NUMERIC
    )
    + """)
SELECT Column_X, Column_Y,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN
         CASE WHEN Column_X = Column_Y THEN 1.0e0 ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END
       END AS Correlation
FROM long GROUP BY Column_X, Column_Y"""
)

REVENUE_TREND_REPORT_SQL = cleaning.with_cleaned(
    """
WITH daily AS (
  SELECT Last_Transaction_Date, COALESCE(SUM(Avg_Monthly_Spend), 0.0e0) AS Avg_Monthly_Spend
  FROM cleaned WHERE Last_Transaction_Date IS NOT NULL GROUP BY Last_Transaction_Date
)
SELECT Last_Transaction_Date, Avg_Monthly_Spend,
       CASE WHEN COUNT(*) OVER w7 = 7 THEN AVG(Avg_Monthly_Spend) OVER w7 END AS "7_Day_MA",
       CASE WHEN COUNT(*) OVER w30 = 30 THEN AVG(Avg_Monthly_Spend) OVER w30 END AS "30_Day_MA"
FROM daily
WINDOW w7 AS (ORDER BY Last_Transaction_Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY Last_Transaction_Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY Last_Transaction_Date
"""
)

REVENUE_TREND_TAIL_SQL = (
    "SELECT * FROM (SELECT * FROM ("
    + REVENUE_TREND_REPORT_SQL
    + ") ORDER BY Last_Transaction_Date DESC LIMIT 10) ORDER BY Last_Transaction_Date"
)

STANDARDIZE_SQL = cleaning.with_cleaned(
    """
WITH s AS (
  SELECT AVG(Age) AS ma, stddev_pop(Age) AS sa, AVG(Income) AS mi, stddev_pop(Income) AS si,
         AVG(Account_Balance) AS mb, stddev_pop(Account_Balance) AS sb,
         AVG(Transaction_Count) AS mt, stddev_pop(Transaction_Count) AS st,
         AVG(Avg_Monthly_Spend) AS mm, stddev_pop(Avg_Monthly_Spend) AS sm
  FROM cleaned
)
SELECT Customer_ID,
       (Age - ma) / CASE WHEN sa = 0 OR sa IS NULL THEN 1 ELSE sa END AS Age,
       (Income - mi) / CASE WHEN si = 0 OR si IS NULL THEN 1 ELSE si END AS Income,
       (Account_Balance - mb) / CASE WHEN sb = 0 OR sb IS NULL THEN 1 ELSE sb END AS Account_Balance,
       (Transaction_Count - mt) / CASE WHEN st = 0 OR st IS NULL THEN 1 ELSE st END AS Transaction_Count,
       (Avg_Monthly_Spend - mm) / CASE WHEN sm = 0 OR sm IS NULL THEN 1 ELSE sm END AS Avg_Monthly_Spend
FROM cleaned, s
"""
)

LOAD_RELATIONAL_TABLES_SQL = cleaning.with_cleaned(
    """
WITH keys AS (SELECT CAST(substr(Customer_ID, 6) AS BIGINT) AS k, Customer_ID FROM cleaned),
pk AS (
  SELECT COUNT(*) FILTER (WHERE Customer_ID IS NULL) AS cnull,
         COUNT(Customer_ID) - COUNT(DISTINCT Customer_ID) AS cdup,
         COUNT(*) FILTER (WHERE k IS NULL) AS knull, COUNT(k) - COUNT(DISTINCT k) AS kdup
  FROM keys
)
"""
    + "\nUNION ALL ".join(
        ["SELECT 'Customers' AS Table_Name, 'pk_null' AS \"Check\", CAST(cnull AS BIGINT) AS Violations FROM pk",
         "SELECT 'Customers', 'pk_duplicate', CAST(cdup AS BIGINT) FROM pk"]
        + [
            part
            for t in ("Accounts", "Loans", "Transactions", "Customer_Status")
            for part in (
                f"SELECT '{t}', 'pk_null', CAST(knull AS BIGINT) FROM pk",
                f"SELECT '{t}', 'pk_duplicate', CAST(kdup AS BIGINT) FROM pk",
                f"SELECT '{t}', 'fk_missing', CAST(0 AS BIGINT) FROM pk",
            )
        ]
    )
)
