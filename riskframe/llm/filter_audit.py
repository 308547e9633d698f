"""What each quality filter removes under every order of the filters.

A document fails some set of filters, and in a given order the first of these removes it. Orders are
ranked lexicographically, so all orders that start with the same filters are neighbours: a set of failures
is removed at one step over a few intervals of ranks. Counts are added where an interval starts and taken
away where it ends, and running sums over the ranks give every step of every order at once. The cost
depends on the number of different failure sets, not on documents times orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, table

LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITAL_PERCENT = 200, 50, 2
SIGNS = "[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures() -> dict[str, Column]:
    """Filters on a text alone: few words, few different words, many capitals, table or markup signs."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SIGNS),
    }


def removal_intervals(mask: int, filters: int) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, end rank) intervals of orders in which documents that fail the filters in `mask` go at that step."""
    def after(rest: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        size = math.factorial(len(rest) - 1) if rest else 0
        for place, one in enumerate(rest):
            first = start + place * size
            if mask >> one & 1:
                yield filters - len(rest), first, first + size
            else:
                yield from after(rest[:place] + rest[place + 1 :], first)

    return after(list(range(filters)), 0)


def audit_part(masks: np.ndarray, counts: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Totals of every step of every order, from the rows of counts (documents, good, toxic) of each failure set."""
    filters, ranks = len(names), math.factorial(len(names))
    ends = np.zeros((filters, ranks + 1, counts.shape[1]), np.int64)
    for mask, row in zip(masks.tolist(), counts, strict=True):
        for step, first, end in removal_intervals(mask, filters):
            ends[step, first] += row
            ends[step, end] -= row
    lost = ends.cumsum(1)[:, :ranks].transpose(1, 0, 2)  # rank, step, count
    order = np.array(list(permutations(range(filters))))
    removed = lost[:, :, 0]
    failing = np.array([counts[masks >> f & 1 == 1, 0].sum() for f in range(filters)])
    alone = np.array([counts[masks == 1 << f, 0].sum() for f in range(filters)])
    over_all = np.array([removed[order == f].sum() for f in range(filters)])
    columns = [counts[:, 0].sum() - removed.cumsum(1), removed, failing[order] - removed, alone[order], lost[:, :, 1], lost[:, :, 2], over_all[order]]
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(names[f] for f in row) for row in order], filters), "step": np.tile(np.arange(1, filters + 1), ranks),
        **{name: values.ravel() for name, values in zip(COUNTS, columns, strict=True)}})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Count what five filters keep and remove, for every order of the filters and each value of `part`.

    docs has doc_id, text and `part`; a null text is empty and a null part an empty string. Filters A to D are
    `text_failures`; E removes texts that a smaller doc_id has too, so of equal rows with the least doc_id
    all stay, and a row without doc_id always stays. labels has doc_id, quality and toxic (1 or 0); a
    document is good or toxic if any of its labels says so. Returns part, filter_order, step and the counts
    in COUNTS: documents kept after the step, removed by it, failing its filter but removed before, failing
    this filter only, good and toxic ones removed, and the filter's removals summed over all orders. Every
    row of docs counts for itself. An empty table gives no rows.
    """
    stage = Stage(docs.sparkSession, "filter_audit")
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failures = text_failures()
    names = [*failures, "E"]
    mask = sum(((fails.cast("int") * (1 << k)) for k, fails in enumerate(failures.values())), F.lit(0))
    rows = stage.write(texts.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), mask.alias("mask")))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeated = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(failures)).otherwise(0)
    # Joined by doc_id as well as text, so that a crowd of equal texts is spread over all tasks.
    judged = rows.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    counted = judged.groupBy("part", (F.col("mask") + repeated).alias("mask")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    counted = stage.write(counted, keep=True)
    stage.close()

    def audit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:  # at most one row for each set of failures
        found = audit_part(group["mask"].to_numpy(), group[["rows", "good", "toxic"]].to_numpy(), names)
        found.insert(0, "part", key[0])
        return found

    return counted.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over all documents, by source."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
