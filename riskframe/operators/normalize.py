"""Split the wide customer table into the five typed relations.

The 22 wide columns divide exactly among Customers, Accounts, Loans,
Transactions and Customer_Status.  Surrogate keys are the number after
``CUST_`` in the customer key, so re-extracts of a customer share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import customer_number
from riskframe.schema import INSTALMENT, MONEY, RATE


def _flag(c: str):
    return F.when(F.col(c).isNotNull(), F.col(c) == 1)


def customers_relation(wide: DataFrame) -> DataFrame:
    return wide.select(
        "Customer_ID",
        "Age",
        "Gender",
        F.col("Income").cast(MONEY).alias("Income"),
        "Occupation",
        "Region",
        "Branch",
    )


def accounts_relation(wide: DataFrame) -> DataFrame:
    return wide.select(
        customer_number("Customer_ID").alias("Account_ID"),
        "Customer_ID",
        "Account_Type",
        F.col("Account_Balance").cast(MONEY).alias("Account_Balance"),
        F.round(F.col("Credit_Score"), 0).cast("int").alias("Credit_Score"),
        "Card_Type",
    )


def loans_relation(wide: DataFrame) -> DataFrame:
    return wide.select(
        customer_number("Customer_ID").alias("Loan_ID"),
        "Customer_ID",
        _flag("Has_Loan").alias("Has_Loan"),
        F.col("Loan_Amount").cast(MONEY).alias("Loan_Amount"),
        F.col("Interest_Rate").cast(RATE).alias("Interest_Rate"),
        F.col("EMI").cast(INSTALMENT).alias("EMI"),
        "Loan_Status",
        _flag("Default_Risk").alias("Default_Risk"),
    )


def transactions_relation(wide: DataFrame) -> DataFrame:
    return wide.select(
        customer_number("Customer_ID").alias("Transaction_ID"),
        "Customer_ID",
        "Transaction_Count",
        F.col("Avg_Monthly_Spend").cast(MONEY).alias("Avg_Monthly_Spend"),
        "Last_Transaction_Date",
        _flag("Fraud_Flag").alias("Fraud_Flag"),
    )


def status_relation(wide: DataFrame) -> DataFrame:
    return wide.select(
        customer_number("Customer_ID").alias("Status_ID"),
        "Customer_ID",
        _flag("Customer_Churn").alias("Customer_Churn"),
    )


def normalize_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The five relations from a wide table, keyed by relation name."""
    return {
        "Customers": customers_relation(wide),
        "Accounts": accounts_relation(wide),
        "Loans": loans_relation(wide),
        "Transactions": transactions_relation(wide),
        "Customer_Status": status_relation(wide),
    }
