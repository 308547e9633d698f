"""Helpers shared by the corpus operators: table reads, staged tables and row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import run_dir

#: Rows that one task ranks when rows are numbered.
ROWS_PER_BUCKET = 100_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


#: Rows that go to a Python worker at once. Texts can be long, and a batch is held several times over on its way.
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to BATCH_ROWS; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


class Stage:
    """Tables written once to the shared folder and read several times.

    Every executor can read them again, so a lost executor costs no recomputation. `close` removes
    the tables that this object wrote; tables that a lazy result still reads are kept by `keep`.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.paths = spark, name, []
        bound_batches(spark)

    def write(self, df: DataFrame, keep: bool = False, compression: str = "zstd") -> DataFrame:
        path = run_dir(self.spark, self.name)
        df.write.option("compression", compression).parquet(path)
        if not keep:
            self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in self.paths:
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(conf).delete(at, True)
        self.paths = []


def numbered(rows: DataFrame, key: str, order: Sequence[str], out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each group from 0 without gaps, the same way on every run.

    Rows are dealt into buckets by a hash of `key`, each bucket is ranked by `order`, and the sizes of
    the buckets before it are added. So a group of any size is spread over many tasks, and no task
    sees more than a bucket. Group values must not be null.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_size"))
        .select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        bucketed.withColumn("_rank", F.row_number().over(within))
        .join(starts, [*groups, "_bucket"])
        .withColumn(out, F.col("_start") + F.col("_rank") - 1)
        .drop("_bucket", "_start", "_rank")
    )
