"""The streaming jobs: daily spend, deduplication, quarantine, branch report, risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from riskframe.functions.numeric import half_up_ratio
from riskframe.operators import extracts
from riskframe.schema import EXTRACTS_SCHEMA, LOANS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from riskframe.sources.versions import VersionedTable

DATE, SPEND = "Last_Transaction_Date", "Avg_Monthly_Spend"


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files appended to ``path``, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_spend_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily spend totals of a raw-extract stream, kept in the versioned table ``table``.

    No watermark: a row for an old date, however late, still updates its day;
    the state is one row per date.  Totals are summed in fixed point, so they
    do not depend on batching.
    """
    rows = file_stream(spark, source, RAW_SCHEMA, max_files_per_trigger)
    totals = rows.filter(F.col(DATE).isNotNull()).groupBy(DATE).agg(
        F.sum(F.col(SPEND).cast(DecimalType(38, 12))).alias("_sum")
    )

    target = VersionedTable(spark, table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        target.replace(batch.select(DATE, F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias(SPEND)))

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def dedup_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct raw row to ``table`` the first time it arrives.

    Rows are equal when all 22 columns are equal, nulls included.  Later
    copies are dropped however late, so the state holds every distinct row.
    """
    rows = file_stream(spark, source, RAW_SCHEMA, max_files_per_trigger)
    writer = (
        rows.dropDuplicates(RAW_COLUMNS)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
    )
    return _start(writer, checkpoint, available_now)


def quarantine_reason() -> F.Column:
    """null_income, null_credit_score, both comma-separated, or null for a good row."""
    reasons = F.concat_ws(
        ",",
        F.when(F.col("Income").isNull(), F.lit("null_income")),
        F.when(F.col("Credit_Score").isNull(), F.lit("null_credit_score")),
    )
    return F.when(reasons != "", reasons)


def quarantine_stream(
    spark: SparkSession,
    source: str,
    accepted: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Route each arriving row: good rows unchanged to ``accepted``, rows missing
    income or score to ``quarantine`` with their ``Reason``."""
    rows = file_stream(spark, source, RAW_SCHEMA, max_files_per_trigger).withColumn(
        "Reason", quarantine_reason()
    )
    good = rows.filter(F.col("Reason").isNull()).select(*RAW_COLUMNS)
    bad = rows.filter(F.col("Reason").isNotNull())
    queries = []
    for frame, path, name in ((good, accepted, "accepted"), (bad, quarantine, "quarantine")):
        writer = frame.writeStream.outputMode("append").format("parquet").option("path", path)
        queries.append(_start(writer, f"{checkpoint.rstrip('/')}/{name}", available_now))
    return queries


def branch_default_stream(
    spark: SparkSession,
    loans_source: str,
    customers: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The per-branch default report, kept current as loan records arrive, in the
    versioned table ``table``.

    Loans are joined to the fixed customer table.  A customer's first joined
    loan replaces its own "no loan" row, so Total_Customers is
    ``customers + joined loans - customers with a joined loan``; the first
    loan per customer is found by a streaming deduplication on the key.  The
    state is one row per branch plus one key per borrower.
    """
    loans = file_stream(spark, loans_source, LOANS_SCHEMA, max_files_per_trigger)
    people = customers.select("Customer_ID", "Branch").filter(F.col("Customer_ID").isNotNull())
    joined = loans.filter(
        (F.col("Has_Loan") == F.lit(True)) & F.col("Customer_ID").isNotNull()
    ).join(people, "Customer_ID")
    firsts = joined.dropDuplicates(["Customer_ID"])
    events = joined.select(
        "Branch",
        F.lit(1).alias("_loans"),
        (F.col("Default_Risk") == F.lit(True)).cast("int").alias("_defaults"),
        F.col("Loan_Amount").alias("_amount"),
        F.lit(0).alias("_borrowers"),
    ).unionByName(
        firsts.select(
            "Branch",
            F.lit(0).alias("_loans"),
            F.lit(0).alias("_defaults"),
            F.lit(None).cast(LOANS_SCHEMA["Loan_Amount"].dataType).alias("_amount"),
            F.lit(1).alias("_borrowers"),
        )
    )
    per_branch = events.groupBy("Branch").agg(
        F.sum("_loans").alias("_loans"),
        F.sum("_defaults").alias("_defaults"),
        F.sum("_amount").alias("_amount"),
        F.sum("_borrowers").alias("_borrowers"),
    )
    # Customers per branch come from the fixed table: one row per branch, kept
    # for the life of the query instead of rescanning customers every batch.
    sizes = customers.groupBy("Branch").agg(F.count(F.lit(1)).alias("_customers")).persist()

    target = VersionedTable(spark, table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        target.replace(branch_report(sizes, batch))

    writer = per_branch.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def branch_report(sizes: DataFrame, per_branch: DataFrame) -> DataFrame:
    """Combine customers per branch with the streamed loan totals per branch."""
    from riskframe.operators.order_stats import join_null_safe

    joined = join_null_safe(sizes, per_branch, ["Branch"], "left")
    loans = F.coalesce(F.col("_loans"), F.lit(0)).cast("long")
    defaults = F.coalesce(F.col("_defaults"), F.lit(0)).cast("long")
    borrowers = F.coalesce(F.col("_borrowers"), F.lit(0)).cast("long")
    return joined.select(
        "Branch",
        (F.col("_customers") + loans - borrowers).cast("long").alias("Total_Customers"),
        F.col("_amount").cast(DecimalType(25, 2)).alias("Total_Loan_Disbursed"),
        defaults.alias("Defaulted_Loans"),
        loans.alias("Total_Loans"),
        half_up_ratio(defaults * 100, loans, 2).alias("Default_Rate_Pct"),
    )


def risk_alert_stream(
    spark: SparkSession,
    source: str,
    table: str,
    states: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Alerts for customers whose risk segment gets worse, kept in the versioned table ``table`` as dated extracts arrive.

    The segments of all customers and days so far are appended to the folder ``states``.  A batch
    rebuilds the alerts of its own customers from there, so a late or corrected row adds, changes or
    withdraws alerts however late it is.  A batch repeated after a stop appends rows that count once.
    """
    rows = file_stream(spark, source, EXTRACTS_SCHEMA, max_files_per_trigger)
    target = VersionedTable(spark, table)

    def update(batch: DataFrame, batch_id: int) -> None:
        found = extracts.risk_states(batch)
        found.write.mode("append").parquet(states)
        arrived = extracts.dated(batch).select(extracts.KEY).distinct()
        known = spark.read.schema(found.schema).parquet(states).join(arrived, extracts.KEY, "left_semi")
        alerts = extracts.risk_alerts(extracts.one_per_day(known))
        if target.exists():
            alerts = alerts.unionByName(target.read().join(arrived, extracts.KEY, "left_anti"))
        target.replace(alerts)

    return _start(rows.writeStream.foreachBatch(update), checkpoint, available_now)


# Reference SQL (DuckDB dialect): the reason each raw row gets on arrival.
QUARANTINE_SQL = """
SELECT Customer_ID,
       NULLIF(concat_ws(',', CASE WHEN Income IS NULL THEN 'null_income' END,
                             CASE WHEN Credit_Score IS NULL THEN 'null_credit_score' END), '') AS Reason
FROM bank_raw
"""
