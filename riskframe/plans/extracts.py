"""Jobs over the dated customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import extracts as ops
from riskframe.schema import EXTRACTS_SCHEMA
from riskframe.session import output_dir
from riskframe.sources.tables import read_table
from riskframe.sources.versions import VersionedTable


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_extracts")


def apply_delivery(current: VersionedTable, quarantine: VersionedTable, delivery: DataFrame) -> DataFrame:
    """Bring the table of current rows up to date with a delivery of extracts.

    Deliveries may come in any order and more than once.  Rows without Extract_Date go to quarantine, each
    different row once.  The quarantine is written first: a job stopped before the second switch is
    simply run again.
    """
    undated = delivery.filter(delivery[ops.DAY].isNull())
    quarantine.replace((quarantine.read().unionByName(undated) if quarantine.exists() else undated).dropDuplicates())
    rows = current.read().unionByName(delivery) if current.exists() else delivery
    return current.replace(ops.current_rows(rows))


def current_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table with one current row per customer, and its quarantine, from all extracts."""
    current, quarantine = (VersionedTable(spark, output_dir(spark, name)) for name in ("current_customers", "undated_extracts"))
    nothing = spark.createDataFrame([], EXTRACTS_SCHEMA)
    for table in (current, quarantine):
        table.replace(nothing)
    return apply_delivery(current, quarantine, _extracts(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of each customer's branch, card, loan status and churn."""
    return ops.validity_periods(ops.tracked_states(_extracts(spark, data_dir)))


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month by risk segment at the previous and at this month's end."""
    return ops.risk_migration(_extracts(spark, data_dir))


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate of borrowers by the month their loan first appeared."""
    return ops.loan_vintages(_extracts(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's customer spend in the next three months, by the method that fitted its past best."""
    return ops.spend_forecast(_extracts(spark, data_dir))


# Reference SQL (DuckDB dialect).

CURRENT_CUSTOMER_TABLE_SQL = """
SELECT * EXCLUDE (_turn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY Extract_Date DESC, Extract_ID DESC) AS _turn
  FROM bank_extracts WHERE Extract_Date IS NOT NULL)
WHERE _turn = 1
"""

_DAILY = """
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID, Extract_Date ORDER BY Extract_ID DESC) AS _turn
    FROM bank_extracts WHERE Extract_Date IS NOT NULL)
  WHERE _turn = 1)
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_DAILY},
marked AS (
  SELECT *, row_number() OVER w = 1
            OR row(Branch, Card_Type, Loan_Status, Customer_Churn) IS DISTINCT FROM
               lag(row(Branch, Card_Type, Loan_Status, Customer_Churn)) OVER w AS starts
  FROM daily WINDOW w AS (PARTITION BY Customer_ID ORDER BY Extract_Date))
SELECT Customer_ID, Extract_Date AS Valid_From,
       lead(Extract_Date) OVER (PARTITION BY Customer_ID ORDER BY Extract_Date) AS Valid_To,
       Branch, Card_Type, Loan_Status, Customer_Churn
FROM marked WHERE starts
"""

# One row per customer and month here, which the job itself avoids.
RISK_MIGRATION_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN Income > 0 THEN 12.0e0 * EMI / Income ELSE 0.0e0 END AS ratio
  FROM bank_extracts WHERE Extract_Date IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(Extract_Date)), date_trunc('month', MAX(Extract_Date)), INTERVAL 1 MONTH)) AS DATE) AS Month
  FROM dated),
held AS (
  SELECT Month, Customer_ID,
         arg_max(CASE WHEN Credit_Score >= 750 AND ratio < 0.3e0 THEN 'Low Risk'
                      WHEN Credit_Score >= 650 AND ratio < 0.5e0 THEN 'Medium Risk'
                      WHEN Credit_Score < 650 OR ratio >= 0.5e0 THEN 'High Risk' ELSE 'Unknown' END,
                 row(Extract_Date, Extract_ID)) AS segment
  FROM months JOIN dated ON Extract_Date < Month + INTERVAL 1 MONTH GROUP BY ALL),
pairs AS (
  SELECT h.Month, p.segment AS From_Segment, h.segment AS To_Segment, COUNT(*) AS Customers
  FROM held h JOIN held p ON h.Customer_ID = p.Customer_ID AND p.Month = h.Month - INTERVAL 1 MONTH GROUP BY ALL)
SELECT * EXCLUDE (t), (20000 * Customers + t) // (2 * t) / 100.0e0 AS Share_Pct
FROM (SELECT *, CAST(SUM(Customers) OVER (PARTITION BY Month, From_Segment) AS BIGINT) AS t FROM pairs)
"""

LOAN_VINTAGES_SQL = f"""
WITH {_DAILY},
loans AS (SELECT * FROM daily WHERE Has_Loan = 1),
firsts AS (SELECT Customer_ID, CAST(date_trunc('month', MIN(Extract_Date)) AS DATE) AS Vintage FROM loans GROUP BY 1),
latest AS (SELECT date_trunc('month', MAX(Extract_Date)) AS m FROM bank_extracts),
grid AS (
  SELECT Vintage, CAST(unnest(generate_series(0, date_diff('month', Vintage, m))) AS INTEGER) AS Months_Since, n AS Borrowers
  FROM (SELECT Vintage, COUNT(*) AS n FROM firsts GROUP BY 1), latest)
SELECT g.Vintage, g.Months_Since, g.Borrowers, COUNT(DISTINCT l.Customer_ID) AS Defaulted,
       (20000 * COUNT(DISTINCT l.Customer_ID) + g.Borrowers) // (2 * g.Borrowers) / 100.0e0 AS Default_Rate_Pct
FROM grid g JOIN firsts f USING (Vintage)
LEFT JOIN loans l ON l.Customer_ID = f.Customer_ID AND l.Default_Risk = 1
  AND date_diff('month', g.Vintage, l.Extract_Date) <= g.Months_Since
GROUP BY 1, 2, 3
"""

RISK_ALERTS_SQL = f"""
WITH {_DAILY},
graded AS (
  SELECT *, CASE WHEN Credit_Score >= 750 AND ratio < 0.3e0 THEN 1 WHEN Credit_Score >= 650 AND ratio < 0.5e0 THEN 2
                 WHEN Credit_Score < 650 OR ratio >= 0.5e0 THEN 3 END AS grade
  FROM (SELECT *, CASE WHEN Income > 0 THEN 12.0e0 * EMI / Income ELSE 0.0e0 END AS ratio FROM daily)),
steps AS (
  SELECT *, lag(grade) OVER (PARTITION BY Customer_ID ORDER BY Extract_Date) AS earlier FROM graded WHERE grade IS NOT NULL)
SELECT Customer_ID, Extract_Date, Extract_ID,
       ['Low Risk', 'Medium Risk', 'High Risk'][earlier] AS From_Segment, ['Low Risk', 'Medium Risk', 'High Risk'][grade] AS To_Segment
FROM steps WHERE grade > earlier
"""

# One row per customer and month, and one per pair of months, which the job itself avoids.
SPEND_FORECAST_SQL = """
WITH dated AS (SELECT * FROM bank_extracts WHERE Extract_Date IS NOT NULL),
months AS (
  SELECT CAST(m AS DATE) AS Month, row_number() OVER (ORDER BY m) AS t
  FROM (SELECT unnest(generate_series(date_trunc('month', MIN(Extract_Date)), date_trunc('month', MAX(Extract_Date)), INTERVAL 1 MONTH)) AS m FROM dated)),
held AS (
  SELECT t, Customer_ID, arg_max({'b': Branch, 'c': Customer_Churn, 's': COALESCE(Avg_Monthly_Spend, 0)}, row(Extract_Date, Extract_ID)) AS r
  FROM months JOIN dated ON Extract_Date < Month + INTERVAL 1 MONTH GROUP BY ALL),
sums AS (SELECT r.b AS Branch, t, SUM(CAST(r.s AS DECIMAL(20, 2))) AS v FROM held WHERE r.c = 0 GROUP BY ALL),
series AS (
  SELECT b.Branch, m.t, CAST(COALESCE(v, 0) AS DOUBLE) AS v
  FROM (SELECT DISTINCT Branch FROM sums) b CROSS JOIN months m LEFT JOIN sums s ON s.Branch IS NOT DISTINCT FROM b.Branch AND s.t = m.t),
targets AS (SELECT t, t AS upto FROM months WHERE t > 1 UNION ALL SELECT MAX(t) + k, MAX(t) + 1 FROM months, range(1, 4) r(k) GROUP BY k),
guesses AS (
  SELECT Branch, g.t, arg_max(v, s.t) AS Last, AVG(v) FILTER (s.t >= upto - 3) AS Average,
         greatest(0, CASE WHEN COUNT(*) = 1 THEN MAX(v) ELSE regr_intercept(v, s.t) + regr_slope(v, s.t) * g.t END) AS Trend
  FROM series s JOIN targets g ON s.t < upto GROUP BY Branch, g.t, upto),
errors AS (
  SELECT s.Branch, AVG(abs(Last - v)) AS l, AVG(abs(Average - v)) AS a, AVG(abs(Trend - v)) AS r
  FROM series s LEFT JOIN guesses g ON g.Branch IS NOT DISTINCT FROM s.Branch AND g.t = s.t GROUP BY 1),
chosen AS (
  SELECT *, CASE WHEN l IS NULL OR l <= least(l, a, r) * (1 + 1e-9) THEN 'Last' WHEN a <= least(l, a, r) * (1 + 1e-9) THEN 'Average' ELSE 'Trend' END AS Method
  FROM errors)
SELECT c.Branch, CAST((SELECT MIN(Month) FROM months) + to_months(CAST(g.t - 1 AS INTEGER)) AS DATE) AS Month, Method,
       CASE Method WHEN 'Last' THEN l WHEN 'Average' THEN a ELSE r END AS Error,
       CASE Method WHEN 'Last' THEN Last WHEN 'Average' THEN Average ELSE Trend END AS Forecast
FROM chosen c JOIN guesses g ON g.Branch IS NOT DISTINCT FROM c.Branch WHERE g.t > (SELECT MAX(t) FROM months)
"""
