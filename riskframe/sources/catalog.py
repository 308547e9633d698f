"""The five relational banking tables as typed catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.schema import (
    ACCOUNTS_SCHEMA,
    CUSTOMERS_SCHEMA,
    LOANS_SCHEMA,
    STATUS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

RELATION_SCHEMAS: dict[str, StructType] = {
    "Customers": CUSTOMERS_SCHEMA,
    "Accounts": ACCOUNTS_SCHEMA,
    "Loans": LOANS_SCHEMA,
    "Transactions": TRANSACTIONS_SCHEMA,
    "Customer_Status": STATUS_SCHEMA,
}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and five typed parquet tables below ``location`` if missing.

    Returns the qualified table names.  Existing tables are left as they are.
    """
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in RELATION_SCHEMAS.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) "
            f"USING parquet LOCATION '{root}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names


def load_table(df: DataFrame, table: str) -> None:
    """Replace the rows of ``table`` with ``df``, matching columns by name."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=True)
