"""Rule-based loan pricing and outcome probabilities.

These are the portfolio's scoring rules: a base rate of 15% falling by up to
10 points across the 300-850 score range and held within 5%-24%; a standard
amortising instalment; and logistic probabilities of default and churn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.draws import keyed_uniform
from riskframe.functions.numeric import clip, flag, round_half_up, sigmoid

BASE_RATE = 15.0
RATE_SPAN = 10.0
RATE_FLOOR, RATE_CAP = 5.0, 24.0
SCORE_FLOOR, SCORE_RANGE = 300.0, 550.0
LOAN_MONTHS = 60
FRAUD_COUNT_THRESHOLD = 40
FRAUD_HIGH, FRAUD_LOW = 0.15, 0.01
ACTIVE_SHARE = 0.8
NO_LOAN, DEFAULTED, ACTIVE, CLOSED = "No Loan", "Defaulted", "Active", "Closed"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def priced_rate(
    score: Column | str = "Credit_Score",
    has_loan: Column | str = "Has_Loan",
    noise: Column | None = None,
) -> Column:
    """Annual percent rate from the score, clipped to 5-24 and rounded to 2 places.

    0 without a loan; null for a borrower without a score.  ``noise`` is an
    optional column added before clipping.
    """
    score, has_loan = _c(score), _c(has_loan)
    raw = F.lit(BASE_RATE) - (score - F.lit(SCORE_FLOOR)) / F.lit(SCORE_RANGE) * F.lit(RATE_SPAN)
    if noise is not None:
        raw = raw + noise
    rate = round_half_up(clip(raw, RATE_FLOOR, RATE_CAP), 2)
    return F.when(has_loan == 1, rate).otherwise(F.lit(0.0))


def unrounded_installment(amount: Column, annual_rate: Column, months: int = LOAN_MONTHS) -> Column:
    """``P r (1+r)^n / ((1+r)^n - 1)``, r = rate / 1200; ``P / n`` at a zero rate."""
    r = annual_rate / F.lit(1200.0)
    growth = F.pow(F.lit(1.0) + r, F.lit(float(months)))
    return F.when(r == 0, amount / F.lit(float(months))).otherwise(amount * r * growth / (growth - F.lit(1.0)))


def installment(
    amount: Column | str = "Loan_Amount",
    annual_rate: Column | str = "Interest_Rate",
    has_loan: Column | str = "Has_Loan",
    months: int = LOAN_MONTHS,
) -> Column:
    """Equated monthly instalment, rounded half up to 2 places; 0 without a loan."""
    emi = unrounded_installment(_c(amount), _c(annual_rate), months)
    return F.when(_c(has_loan) == 1, round_half_up(emi, 2)).otherwise(F.lit(0.0))


def default_probability(
    emi: Column | str = "EMI",
    income: Column | str = "Income",
    score: Column | str = "Credit_Score",
    has_loan: Column | str = "Has_Loan",
) -> Column:
    """``sigmoid(-2 + 5 EMI / (Income / 12) - 0.005 (score - 600))`` for borrowers.

    Null for a borrower with a missing or zero income or a missing score; 0
    for a non-borrower.
    """
    emi, income, score, has_loan = _c(emi), _c(income), _c(score), _c(has_loan)
    burden = F.when(income != 0, emi / (income / F.lit(12.0)))
    z = F.lit(-2.0) + F.lit(5.0) * burden - F.lit(0.005) * (score - F.lit(600.0))
    return F.when(has_loan == 1, sigmoid(z)).otherwise(F.lit(0.0))


def fraud_probability(
    count: Column | str = "Transaction_Count", threshold: int = FRAUD_COUNT_THRESHOLD
) -> Column:
    """0.15 above ``threshold`` monthly transactions, else 0.01."""
    return F.when(_c(count) > threshold, F.lit(FRAUD_HIGH)).otherwise(F.lit(FRAUD_LOW))


def churn_probability(
    balance: Column | str = "Account_Balance",
    has_loan: Column | str = "Has_Loan",
    count: Column | str = "Transaction_Count",
) -> Column:
    """``sigmoid(-3 + 0.5 [balance < 1000] - 0.5 Has_Loan + 0.5 [count < 5])``.

    Null when the balance is missing.
    """
    balance, has_loan, count = _c(balance), _c(has_loan), _c(count)
    z = (
        F.lit(-3.0)
        + F.lit(0.5) * flag(balance < 1000)
        - F.lit(0.5) * has_loan.cast("double")
        + F.lit(0.5) * flag(count < 5)
    )
    return F.when(balance.isNotNull(), sigmoid(z))


def loan_status(
    has_loan: Column | str = "Has_Loan",
    default_risk: Column | str = "Default_Risk",
    key: Column | str = "Customer_ID",
    seed: int = 42,
) -> Column:
    """No Loan, Defaulted, or a keyed draw of Active (80%) / Closed (20%)."""
    has_loan, default_risk = _c(has_loan), _c(default_risk)
    u = keyed_uniform(seed, "loan_status", key)
    return (
        F.when(has_loan == 0, F.lit(NO_LOAN))
        .when(default_risk == 1, F.lit(DEFAULTED))
        .when(u < ACTIVE_SHARE, F.lit(ACTIVE))
        .otherwise(F.lit(CLOSED))
    )


def draw_outcome(probability: Column, key: Column | str, label: str, seed: int = 42) -> Column:
    """A 0/1 outcome that is 1 with the row's probability; null stays null."""
    u = keyed_uniform(seed, label, key)
    return F.when(probability.isNotNull(), (u < probability).cast("int"))
