"""Customer stage files as comma-separated text.

Stages are ``raw`` (22 columns), ``cleaned`` (27) and ``segmented`` (28).
Files follow RFC 4180: a header row, fields holding a comma or a quote are
quoted, quotes inside are doubled, an empty unquoted field is null.  Text is
written and read exactly, leading and trailing spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.schema import CLEANED_SCHEMA, RAW_SCHEMA, SEGMENTED_SCHEMA

STAGE_SCHEMAS: dict[str, StructType] = {
    "raw": RAW_SCHEMA,
    "cleaned": CLEANED_SCHEMA,
    "segmented": SEGMENTED_SCHEMA,
}

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quoted values may hold line breaks; only "\n" ends a row.
    "multiLine": "true",
    "lineSep": "\n",
}


ROWS_PER_FILE = 500_000
_NULL_MARKER = "\u0000"


def read_customers(
    spark: SparkSession, path: str, stage: str = "raw", fmt: str = "csv"
) -> DataFrame:
    """Read a stage file or folder with its declared schema.

    Never infers types.  A missing path is an error, the header must name the
    declared columns in order, and a value that does not fit its column type
    fails the read.  A score written ``650.0`` is read as the double 650.0 and
    the card type ``None`` stays the string ``None``.  ``fmt="parquet"``
    reads a stage written as parquet, with the same declared schema.
    """
    schema = STAGE_SCHEMAS[stage]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    return (
        spark.read.options(**_TEXT_OPTIONS)
        # Unquoted empty fields come back as this marker and so as null; a
        # quoted empty field ("") stays an empty string.
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def write_customers(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a customer table to ``path``, replacing what was there.

    ``csv`` writes text with one header row and no index column; ``parquet``
    keeps the types natively.  Missing folders are created.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # A file with line breaks inside values is read by one task, so files stay small.
        writer.options(**_TEXT_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
