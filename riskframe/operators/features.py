"""Append derived customer features to a wide customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import features as fx


def with_debt_to_income(df: DataFrame) -> DataFrame:
    return df.withColumn("Debt_to_Income_Ratio", fx.debt_to_income())


def with_credit_utilization(df: DataFrame) -> DataFrame:
    return df.withColumn("Credit_Utilization_Proxy", fx.credit_utilization())


def with_recency_days(
    df: DataFrame, date: str = "Last_Transaction_Date", latest: Column | None = None
) -> DataFrame:
    """Days from each row's date to the latest date of the whole table (not today).

    ``latest`` may pass that date in when it is already known.
    """
    if latest is None:
        latest = df.agg(F.max(date)).scalar()
    return df.withColumn("Days_Since_Last_Tx", F.datediff(latest, F.col(date)))


def with_clv_proxy(df: DataFrame, years: int = fx.CLV_YEARS) -> DataFrame:
    return df.withColumn("CLV_Proxy", fx.clv_proxy(years=years))


def with_risk_segment(df: DataFrame) -> DataFrame:
    return df.withColumn("Risk_Segment", fx.risk_segment())
