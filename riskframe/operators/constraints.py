"""Primary- and foreign-key checks of the relational banking tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pk_checks(name: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("pk_null"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1)), F.lit(0)).alias(
            "pk_duplicate"
        ),
    )
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("pk_null").alias("Check"), F.col("pk_null").alias("Violations")),
                F.struct(
                    F.lit("pk_duplicate").alias("Check"), F.col("pk_duplicate").alias("Violations")
                ),
            )
        ).alias("e")
    ).select(F.lit(name).alias("Table_Name"), "e.Check", F.col("e.Violations").cast("long").alias("Violations"))


def _fk_check(name: str, child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    # Child rows are counted per key first, so a key held by many rows is one
    # row in the anti-join.
    per_key = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_key.join(
        parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()), fk, "left_anti"
    )
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("Violations")).select(
        F.lit(name).alias("Table_Name"), F.lit("fk_missing").alias("Check"), "Violations"
    )


def check_constraints(
    tables: dict[str, DataFrame],
    keys: dict[str, str],
    parent: str,
    foreign_key: str = "Customer_ID",
) -> DataFrame:
    """One row per table and check: ``pk_null``, ``pk_duplicate``, ``fk_missing``.

    ``tables`` maps a table name to its rows, ``keys`` a table name to its
    primary key, and ``parent`` names the table the foreign keys point to.
    A null foreign key is legal and not counted; zero counts are reported.
    """
    parts = []
    for name, df in tables.items():
        parts.append(_pk_checks(name, df, keys[name]))
        if name != parent:
            parts.append(_fk_check(name, df, tables[parent], foreign_key, keys[parent]))
    return reduce(DataFrame.unionByName, parts)
