"""Stage-file jobs: write a customer table as text and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import output_dir
from riskframe.sources.files import read_customers, write_customers
from riskframe.sources.tables import read_table


def write_customer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract as comma-separated text (replacing the folder) and
    return the folder read back with the declared schema."""
    folder = output_dir(spark, "customer_file")
    write_customers(read_table(spark, data_dir, "bank_raw"), folder, fmt="csv")
    return read_customers(spark, folder, stage="raw")
