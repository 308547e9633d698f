"""Reproducible global shuffle of a corpus into shards of equal row counts.

Rows are numbered 0 to n - 1 and the number is permuted by a Feistel network, so a row's shard and
its slot in the shard follow from its number alone: nothing is sorted by a random key, and a reader
can compute where any row went. The network works on pairs (left, right) with left < a, right < b
and a * b a little over n. Numbers that land beyond n go through the network again (cycle walking)
until they fall inside, which keeps the mapping a permutation of 0 to n - 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import numbered, table

SHARDS = 16
SEED = 20_240_625
ROUNDS = 6


def _sides(n: int) -> tuple[int, int]:
    """Sides of the network's rectangle; fewer than sqrt(n) + 1 of its numbers lie beyond n."""
    left = max(1, math.isqrt(n))
    return left, max(1, -(-n // left))


def feistel(number: Column, n: int, seed: int = SEED) -> Column:
    """One pass of the network: a permutation of the numbers below the rectangle's area."""
    a, b = _sides(n)

    def turn(state: Column, k: Column) -> Column:
        left = F.pmod(state["left"] + F.pmod(F.xxhash64(state["right"], k, F.lit(seed)), F.lit(a)), F.lit(a))
        return F.struct(left.alias("left"), F.pmod(state["right"] + F.pmod(F.xxhash64(left, k, F.lit(~seed)), F.lit(b)), F.lit(b)).alias("right"))

    start = F.struct(F.call_function("div", number, F.lit(b)).alias("left"), F.pmod(number, F.lit(b)).cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: s["left"] * F.lit(b) + s["right"])


def longest_walk(spark: SparkSession, n: int, seed: int = SEED) -> int:
    """How many passes the number with the longest walk needs.

    Follows all numbers beyond n at once until those left never come back below n; such numbers
    cannot be reached from below n either.
    """
    a, b = _sides(n)
    beyond, passes, left = spark.range(n, a * b).select(F.col("id").alias("v")), 1, a * b - n
    while left:
        beyond = beyond.select(feistel(F.col("v"), n, seed).alias("v")).filter(F.col("v") >= n)
        passes, before, left = passes + 1, left, beyond.count()
        if left == before:
            break
    return passes


def permuted(number: Column, n: int, passes: int, seed: int = SEED) -> Column:
    """The shuffled position of row `number` among n rows."""
    again = F.aggregate(
        F.sequence(F.lit(1), F.lit(passes)), feistel(number, n, seed),
        lambda v, _: F.when(v < n, v).otherwise(feistel(v, n, seed)),
    )
    return again


def shuffled_shards(rows: DataFrame, key: str, ties: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal rows into shards in a random order that depends only on the keys, `shards` and `seed`.

    Adds `position` (the row's place in the shuffled corpus), `shard` (position modulo shards) and
    `slot` (its place in the shard, from 0 without gaps); a shard holds at most one row more than
    another. `ties` orders rows whose key is equal or null; rows equal in those columns too are
    interchangeable. An empty table gives an empty result. Columns of these three names are replaced.
    """
    rows = rows.drop("position", "shard", "slot")
    n = rows.count()
    passes = longest_walk(rows.sparkSession, n, seed) if n else 1
    placed = numbered(rows, key, [key, *ties], "_number").withColumn("position", permuted(F.col("_number"), max(n, 1), passes, seed))
    return placed.drop("_number").withColumns({
        "shard": F.pmod("position", F.lit(shards)).cast("int"),
        "slot": F.call_function("div", F.col("position"), F.lit(shards)),
    })


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards whose row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law, shard, slot, grown_shard
    (null: under this law one more shard moves rows everywhere) and position. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(rows, "doc_id", ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "position")
