"""Rule-based customer features as column expressions.

All thresholds are the business rules of the customer analytics: a customer
is Low Risk with a score of at least 750 and a debt-to-income ratio under
0.3, Medium Risk with at least 650 and under 0.5, High Risk with a score
under 650 or a ratio of 0.5 or more, and Unknown otherwise (only reachable
through a missing score).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk segments and credit tiers, with their thresholds.
LOW_RISK, MEDIUM_RISK, HIGH_RISK, UNKNOWN_RISK = (
    "Low Risk",
    "Medium Risk",
    "High Risk",
    "Unknown",
)
SEGMENTS = [LOW_RISK, MEDIUM_RISK, HIGH_RISK, UNKNOWN_RISK]
EXCELLENT, GOOD, POOR = "Excellent", "Good", "Poor"
CLV_YEARS = 5


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def debt_to_income(emi: Column | str = "EMI", income: Column | str = "Income") -> Column:
    """``12 * EMI / Income`` when income > 0, else 0 (also for a null income)."""
    emi, income = _c(emi), _c(income)
    return F.when(income > 0, F.lit(12.0) * emi / income).otherwise(F.lit(0.0))


def credit_utilization(
    spend: Column | str = "Avg_Monthly_Spend", balance: Column | str = "Account_Balance"
) -> Column:
    """Spend over balance for a positive balance, else 0; may exceed 1."""
    spend, balance = _c(spend), _c(balance)
    return F.when(balance > 0, spend / balance).otherwise(F.lit(0.0))


def clv_proxy(spend: Column | str = "Avg_Monthly_Spend", years: int = CLV_YEARS) -> Column:
    """Undiscounted lifetime value: monthly spend * 12 * years."""
    return _c(spend) * F.lit(12.0) * F.lit(float(years))


def risk_segment(
    score: Column | str = "Credit_Score", dti: Column | str = "Debt_to_Income_Ratio"
) -> Column:
    score, dti = _c(score), _c(dti)
    return (
        F.when((score >= 750) & (dti < 0.3), F.lit(LOW_RISK))
        .when((score >= 650) & (dti < 0.5), F.lit(MEDIUM_RISK))
        .when((score < 650) | (dti >= 0.5), F.lit(HIGH_RISK))
        .otherwise(F.lit(UNKNOWN_RISK))
    )


def credit_tier(score: Column | str = "Credit_Score") -> Column:
    """Excellent from 750, Good from 650, else Poor (a missing score is Poor)."""
    score = _c(score)
    return (
        F.when(score >= 750, F.lit(EXCELLENT))
        .when(score >= 650, F.lit(GOOD))
        .otherwise(F.lit(POOR))
    )
