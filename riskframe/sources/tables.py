"""Read the stored banking tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table (``bank_raw``, ``bank_extracts``, ``bank_customers``, ``accounts``, ``loans``,
    ``txn_summary`` or ``customer_status``) from ``data_dir``, schema declared."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_relations(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five relational tables, keyed by their stored names."""
    names = ["bank_customers", "accounts", "loans", "txn_summary", "customer_status"]
    return {n: read_table(spark, data_dir, n) for n in names}
