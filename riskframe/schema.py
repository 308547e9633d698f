"""Declared schemas of the banking tables.

Every read declares its schema; nothing is inferred.  The wide table keeps the
column names of the customer extract, and the five relations follow the
core-banking database layout (one customer table and four child tables keyed
by ``Customer_ID``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)
RATE = DecimalType(5, 2)
INSTALMENT = DecimalType(10, 2)

# The 22 columns of the wide customer extract, in file order.
RAW_SCHEMA = StructType(
    [
        StructField("Customer_ID", StringType()),
        StructField("Age", IntegerType()),
        StructField("Gender", StringType()),
        StructField("Income", DoubleType()),
        StructField("Occupation", StringType()),
        StructField("Region", StringType()),
        StructField("Branch", StringType()),
        StructField("Account_Type", StringType()),
        StructField("Account_Balance", DoubleType()),
        StructField("Credit_Score", DoubleType()),
        StructField("Card_Type", StringType()),
        StructField("Has_Loan", IntegerType()),
        StructField("Loan_Amount", DoubleType()),
        StructField("Interest_Rate", DoubleType()),
        StructField("EMI", DoubleType()),
        StructField("Loan_Status", StringType()),
        StructField("Transaction_Count", IntegerType()),
        StructField("Avg_Monthly_Spend", DoubleType()),
        StructField("Last_Transaction_Date", DateType()),
        StructField("Default_Risk", IntegerType()),
        StructField("Fraud_Flag", IntegerType()),
        StructField("Customer_Churn", IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The wide extract with the day whose state a row shows; Extract_ID rises in order of arrival.
EXTRACTS_SCHEMA = StructType(
    [StructField("Extract_ID", LongType()), StructField("Extract_Date", DateType()), *RAW_SCHEMA.fields]
)

# The five features that cleaning appends, in order.
FEATURE_FIELDS = [
    StructField("Debt_to_Income_Ratio", DoubleType()),
    StructField("Credit_Utilization_Proxy", DoubleType()),
    StructField("Days_Since_Last_Tx", IntegerType()),
    StructField("CLV_Proxy", DoubleType()),
    StructField("Risk_Segment", StringType()),
]
CLEANED_SCHEMA = StructType(RAW_SCHEMA.fields + FEATURE_FIELDS)
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

SEGMENTED_SCHEMA = StructType(
    CLEANED_SCHEMA.fields + [StructField("Customer_Cluster", IntegerType())]
)

CUSTOMERS_SCHEMA = StructType(
    [
        StructField("Customer_ID", StringType(), False),
        StructField("Age", IntegerType()),
        StructField("Gender", StringType()),
        StructField("Income", MONEY),
        StructField("Occupation", StringType()),
        StructField("Region", StringType()),
        StructField("Branch", StringType()),
    ]
)
ACCOUNTS_SCHEMA = StructType(
    [
        StructField("Account_ID", LongType(), False),
        StructField("Customer_ID", StringType()),
        StructField("Account_Type", StringType()),
        StructField("Account_Balance", MONEY),
        StructField("Credit_Score", IntegerType()),
        StructField("Card_Type", StringType()),
    ]
)
LOANS_SCHEMA = StructType(
    [
        StructField("Loan_ID", LongType(), False),
        StructField("Customer_ID", StringType()),
        StructField("Has_Loan", BooleanType()),
        StructField("Loan_Amount", MONEY),
        StructField("Interest_Rate", RATE),
        StructField("EMI", INSTALMENT),
        StructField("Loan_Status", StringType()),
        StructField("Default_Risk", BooleanType()),
    ]
)
TRANSACTIONS_SCHEMA = StructType(
    [
        StructField("Transaction_ID", LongType(), False),
        StructField("Customer_ID", StringType()),
        StructField("Transaction_Count", IntegerType()),
        StructField("Avg_Monthly_Spend", MONEY),
        StructField("Last_Transaction_Date", DateType()),
        StructField("Fraud_Flag", BooleanType()),
    ]
)
STATUS_SCHEMA = StructType(
    [
        StructField("Status_ID", LongType(), False),
        StructField("Customer_ID", StringType()),
        StructField("Customer_Churn", BooleanType()),
    ]
)

# Stored table name -> schema.  The relational tables are stored under the
# names the core-banking export uses.
TABLE_SCHEMAS = {
    "bank_raw": RAW_SCHEMA,
    "bank_extracts": EXTRACTS_SCHEMA,
    "bank_customers": CUSTOMERS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "txn_summary": TRANSACTIONS_SCHEMA,
    "customer_status": STATUS_SCHEMA,
}

# Relation name in the database layout -> (stored table name, primary key).
RELATIONS = {
    "Customers": ("bank_customers", "Customer_ID"),
    "Accounts": ("accounts", "Account_ID"),
    "Loans": ("loans", "Loan_ID"),
    "Transactions": ("txn_summary", "Transaction_ID"),
    "Customer_Status": ("customer_status", "Status_ID"),
}

# Feature sets of the modelling tasks, in model order.
DEFAULT_FEATURES = [
    "Age",
    "Income",
    "Credit_Score",
    "Loan_Amount",
    "Interest_Rate",
    "EMI",
    "Debt_to_Income_Ratio",
]
FRAUD_FEATURES = ["Transaction_Count", "Avg_Monthly_Spend", "Account_Balance"]
CHURN_FEATURES = [
    "Age",
    "Income",
    "Account_Balance",
    "Transaction_Count",
    "Avg_Monthly_Spend",
    "Has_Loan",
    "Credit_Score",
]
SEGMENT_FEATURES = [
    "Age",
    "Income",
    "Account_Balance",
    "Transaction_Count",
    "Avg_Monthly_Spend",
]

# Numeric columns of the cleaned table, in table order.
CLEANED_NUMERIC = [
    "Age",
    "Income",
    "Account_Balance",
    "Credit_Score",
    "Has_Loan",
    "Loan_Amount",
    "Interest_Rate",
    "EMI",
    "Transaction_Count",
    "Avg_Monthly_Spend",
    "Default_Risk",
    "Fraud_Flag",
    "Customer_Churn",
    "Debt_to_Income_Ratio",
    "Credit_Utilization_Proxy",
    "Days_Since_Last_Tx",
    "CLV_Proxy",
]
