"""Views of the whole portfolio: one row per customer, dashboard figures, drift and stress tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from riskframe.functions.numeric import half_up_ratio
from riskframe.functions.scoring import ACTIVE, default_probability, unrounded_installment
from riskframe.operators.order_stats import rank_values, unpivoted

KEY = "Customer_ID"


def customer_360(customers: DataFrame, accounts: DataFrame, loans: DataFrame, activity: DataFrame, status: DataFrame) -> DataFrame:
    """Each customer with totals of accounts and loans and the latest activity and churn status.

    Every child table is reduced to one row per customer before it is joined, so several children of one kind
    never multiply another kind's sums, and a customer with many children is combined before any shuffle.
    """
    account = accounts.groupBy(KEY).agg(
        F.count("*").alias("Accounts"), F.sum("Account_Balance").cast(DecimalType(25, 2)).alias("Total_Balance"), F.min("Credit_Score").alias("Lowest_Credit_Score"))
    loan = loans.filter("Has_Loan").groupBy(KEY).agg(
        F.count("*").alias("Loans"), F.sum("Loan_Amount").cast(DecimalType(25, 2)).alias("Total_Loan_Amount"),
        F.sum("EMI").cast(DecimalType(20, 2)).alias("Total_EMI"), F.coalesce(F.bool_or("Default_Risk"), F.lit(False)).alias("Defaulted"))
    shown = ["Transaction_Count", "Avg_Monthly_Spend", "Last_Transaction_Date"]
    latest = F.max(F.struct(F.col("Last_Transaction_Date").alias("_day"), "Transaction_ID", F.struct(*shown).alias("_row")))["_row"]
    active = activity.groupBy(KEY).agg(latest.alias("_latest"), F.coalesce(F.bool_or("Fraud_Flag"), F.lit(False)).alias("Fraud_Flag"))
    churn = status.filter(F.col("Customer_Churn").isNotNull()).groupBy(KEY).agg(F.max(F.struct("Status_ID", "Customer_Churn"))["Customer_Churn"].alias("Customer_Churn"))
    joined = customers.select(KEY, "Branch", "Income")
    for child in (account, loan, active.select(KEY, "_latest.*", "Fraud_Flag"), churn):
        joined = joined.join(child, KEY, "left")
    ratio = F.when((F.col("Income") > 0) & F.col("Total_EMI").isNotNull(), F.lit(12.0) * F.col("Total_EMI").cast("double") / F.col("Income").cast("double"))
    return joined.select(
        KEY, "Branch", "Income", F.coalesce("Accounts", F.lit(0)).alias("Accounts"), "Total_Balance", "Lowest_Credit_Score",
        F.coalesce("Loans", F.lit(0)).alias("Loans"), "Total_Loan_Amount", "Total_EMI", F.coalesce("Defaulted", F.lit(False)).alias("Defaulted"),
        F.coalesce(ratio, F.lit(0.0)).alias("Debt_to_Income_Ratio"), *shown, F.coalesce("Fraud_Flag", F.lit(False)).alias("Fraud_Flag"), "Customer_Churn")


def dashboard_kpis(cleaned: DataFrame) -> DataFrame:
    """Customers, borrowers, rates and mean lifetime value: in total, per region and per branch within a region.

    Each level first combines the rows of a customer and then counts customers, so a customer with rows in two
    branches counts in both but once in the total.  Each level starts from the customers of the finer one.
    """
    flags = {"_borrower": "Has_Loan", "_default": "Default_Risk", "_fraud": "Fraud_Flag", "_churn": "Customer_Churn"}
    people = cleaned.groupBy("Region", "Branch", KEY).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(n) for n, c in flags.items()],
        F.sum(F.col("CLV_Proxy").cast(DecimalType(38, 6))).alias("_value"), F.count("CLV_Proxy").alias("_valued"))
    combined = [F.max(n).alias(n) for n in flags] + [F.sum(n).alias(n) for n in ("_value", "_valued")]
    levels = []
    for level, keys in (("branch", ["Region", "Branch"]), ("region", ["Region"]), ("total", [])):
        if level != "branch":
            people = people.groupBy(*keys, KEY).agg(*combined)
        found = people.groupBy(*keys).agg(
            F.count("*").alias("Customers"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags],
            F.sum("_value").alias("_value"), F.sum("_valued").alias("_valued"))
        levels.append(found.select(
            F.lit(level).alias("Level"), *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("Region", "Branch")],
            "Customers", F.col("_borrower").alias("Borrowers"), half_up_ratio(F.col("_default") * 100, F.col("_borrower")).alias("Default_Rate_Pct"),
            half_up_ratio(F.col("_fraud") * 100, F.col("Customers")).alias("Fraud_Rate_Pct"),
            half_up_ratio(F.col("_churn") * 100, F.col("Customers")).alias("Churn_Rate_Pct"),
            F.when(F.col("_valued") > 0, F.col("_value").cast("double") / F.col("_valued")).alias("Mean_CLV")))
    return levels[2].unionByName(levels[1]).unionByName(levels[0])


BINS = 10
#: Share that stands for an empty bin, whose logarithm would be infinite.
LEAST_SHARE = 0.0001


def tenth_bounds(values: DataFrame) -> DataFrame:
    """Per _column the values b1 to b9: the smallest one that at least i tenths of the values do not exceed."""
    ranked = rank_values(values, ["_value"], ["_column"]).ranked
    upto = F.col("_below") + F.col("_n")
    bounds = [F.min(F.when(upto * BINS >= F.col("_count") * i, F.col("_value"))) for i in range(1, BINS)]
    return ranked.groupBy("_column").agg(F.array(*bounds).alias("_bounds"))


def population_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability index of each feature, from (_column, _value) rows of both sides.

    Bins are bounded by tenths of the baseline.  A feature without values on either side has no index.
    """
    baseline, current = (side.filter(F.col("_value").isNotNull()) for side in (baseline, current))
    bounds = F.broadcast(tenth_bounds(baseline))  # one row per feature
    both = baseline.withColumn("_side", F.lit(0)).unionByName(current.withColumn("_side", F.lit(1)))
    place = F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_value"))), F.lit(0))
    counts = both.join(bounds, "_column", "left").groupBy("_column", "_side", place.alias("_bin")).agg(F.count("*").alias("_n"))
    cells = {(side, k): f"_{side}_{k}" for side in (0, 1) for k in range(BINS)}
    table = counts.groupBy("_column").agg(
        *[F.sum(F.when((F.col("_side") == side) & (F.col("_bin") == k), F.col("_n")).otherwise(0)).alias(name) for (side, k), name in cells.items()])
    rows = [sum((F.col(cells[side, k]) for k in range(1, BINS)), F.col(cells[side, 0])) for side in (0, 1)]
    table = table.withColumns({"Baseline_Rows": rows[0], "Current_Rows": rows[1]})

    def share(side: int, k: int, total: str) -> Column:
        n = F.col(cells[side, k])
        return F.when(n == 0, F.lit(LEAST_SHARE)).otherwise(n / F.col(total))

    index = F.lit(0.0)
    for k in range(BINS):
        p, q = share(0, k, "Baseline_Rows"), share(1, k, "Current_Rows")
        index = index + (q - p) * F.log(q / p)
    known = table.select(
        F.col("_column").alias("Feature"), "Baseline_Rows", "Current_Rows", F.when((F.col("Baseline_Rows") > 0) & (F.col("Current_Rows") > 0), index).alias("PSI"))
    every = baseline.sparkSession.createDataFrame([(f,) for f in features], "Feature string")
    return every.join(known, "Feature", "left").withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("Baseline_Rows", "Current_Rows")})


LOAN_FEATURES = ["Loan_Amount", "Interest_Rate", "EMI"]
ACCOUNT_FEATURES = ["Credit_Score", "Account_Balance"]
ACTIVITY_FEATURES = ["Transaction_Count", "Avg_Monthly_Spend"]
CUSTOMER_FEATURES = ["Age", "Income"]


def feature_drift(raw: DataFrame, customers: DataFrame, accounts: DataFrame, loans: DataFrame, activity: DataFrame) -> DataFrame:
    """Drift of nine model features from the distinct rows of the raw extract to the relational tables."""
    features = CUSTOMER_FEATURES + ACCOUNT_FEATURES + LOAN_FEATURES + ACTIVITY_FEATURES
    known = raw.dropDuplicates().withColumns({c: F.when(F.col("Has_Loan") == 1, F.col(c)) for c in LOAN_FEATURES})
    current = unpivoted(customers, CUSTOMER_FEATURES)
    for table, columns in ((accounts, ACCOUNT_FEATURES), (loans.filter("Has_Loan"), LOAN_FEATURES), (activity, ACTIVITY_FEATURES)):
        current = current.unionByName(unpivoted(table, columns))
    return population_drift(unpivoted(known, features), current, features)


def active_loans(customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Active loans of known customers, with the customer's data and lowest known credit score."""
    scores = accounts.groupBy(KEY).agg(F.min("Credit_Score").alias("Credit_Score"))
    people = customers.groupBy(KEY).agg(F.max(F.struct("Age", "Income", "Branch")).alias("_person")).select(KEY, "_person.*")
    return (
        loans.filter(F.col("Has_Loan") & (F.col("Loan_Status") == ACTIVE)).select("Loan_ID", KEY, *LOAN_FEATURES)
        .join(people, KEY).join(scores, KEY, "left"))


RATE_RISES, INCOME_CUTS = (0, 1, 2, 3), (0, 10, 20)


def loan_stress_test(customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Expected defaults and amount at risk per branch, for every rise of rates with every cut of incomes.

    A loan's probabilities under all scenarios are computed in one row, and summed per branch in one pass.
    """
    scenarios = [(rise, cut) for rise in RATE_RISES for cut in INCOME_CUTS]
    book = active_loans(customers, accounts, loans).withColumns({c: F.col(c).cast("double") for c in (*LOAN_FEATURES, "Income")})
    scored = F.col("Loan_Amount").isNotNull() & F.col("Interest_Rate").isNotNull() & F.col("Credit_Score").isNotNull() & (F.col("Income") > 0)
    book = book.withColumn("_scored", F.coalesce(scored, F.lit(False)))
    chances = {
        f"_p{k}": F.when(F.col("_scored"), default_probability(
            unrounded_installment(F.col("Loan_Amount"), F.col("Interest_Rate") + F.lit(float(rise))), F.col("Income") * F.lit((100 - cut) / 100.0), "Credit_Score", F.lit(1)))
        for k, (rise, cut) in enumerate(scenarios)}
    sums = [s for k in range(len(scenarios)) for s in (
        F.coalesce(F.sum(f"_p{k}"), F.lit(0.0)).alias(f"_d{k}"), F.coalesce(F.sum(F.col(f"_p{k}") * F.col("Loan_Amount")), F.lit(0.0)).alias(f"_a{k}"))]
    branches = book.withColumns(chances).groupBy("Branch").agg(F.count("*").alias("Loans"), F.count_if(~F.col("_scored")).alias("Unscored_Loans"), *sums)
    cells = [
        F.struct(F.lit(rise).alias("Rate_Rise"), F.lit(cut).alias("Income_Cut_Pct"), F.col(f"_d{k}").alias("Expected_Defaults"), F.col(f"_a{k}").alias("Amount_At_Risk"))
        for k, (rise, cut) in enumerate(scenarios)]
    return branches.select("Branch", "Loans", "Unscored_Loans", F.explode(F.array(*cells)).alias("_s")).select(
        "_s.Rate_Rise", "_s.Income_Cut_Pct", "Branch", "Loans", "Unscored_Loans", "_s.Expected_Defaults", "_s.Amount_At_Risk")
