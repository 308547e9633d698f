"""Similarity join of documents on the Jaccard coefficient of their word shingles.

A grouped prefix join. All shingles have one global order, rare ones first. Two sets that are alike
enough must share a shingle among the first few of each (the prefix), so:

1. documents of equal sets count as one, and sets of equal size and equal prefix form one group;
2. groups that share a prefix shingle are candidates; sizes, counts of frequent shingles and counts by
   hash range rule most of them out;
3. the groups left are expanded to their members, whose whole sets are compared exactly.

Only components are wanted, so each group first meets the likeliest hub of its buckets. What is already
connected is not compared again, and a crowd of near copies costs about one comparison a member. Every
pair of unconnected candidates is still compared, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, table
from riskframe.llm.components import components
from riskframe.llm.words import WordHasher, mixed, shingle_sets, text_blocks

WIDTH = 3
PERCENT = 90
#: Shingles in at least this many texts come last in the order. The list only steers the order, so its
#: length is bounded and links do not depend on it.
FREQUENT, MOST_FREQUENT = 32, 500_000
#: Shingles that a task counts before it reports those it met several times.
COUNTED_AT_ONCE = 3_000_000
BINS = 1024


def _sets(batch: pa.RecordBatch, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    for _, _, data, ends in text_blocks(batch.column("text")):
        yield from shingle_sets(*hasher(data, ends), width)


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set; two of n different sets agree with a probability of about n*n / 2**65."""
    return int(mixed(mixed(shingles + np.uint64(1)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ascending, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def report() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for shingles in _sets(batch, width, hasher):
                held.append(shingles)
                size += len(shingles)
                if size > COUNTED_AT_ONCE:
                    yield report()
                    held, size = [], 0
        yield report()

    rows = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = rows.filter(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toArrow()
    shingles, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and number of its set, its frequent shingles and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (frequent, often) = WordHasher(), shared.value
        for batch in batches:
            nodes, sizes, common, prefixes = [], [], [], []
            for s in _sets(batch, width, hasher):
                n = np.zeros(len(s), np.int64)
                if len(frequent) and len(s):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    n = np.where(frequent[at] == s, often[at], 0)
                first = len(s) + 1 + (-percent * len(s) // 100)  # a partner shares at least ceil(percent * size / 100)
                prefix = s[np.argsort(n, kind="stable")[:first]] if len(s) else s
                nodes.append(_node(s))
                sizes.append(len(s))
                common.append(int((n > 0).sum()))
                prefixes.append(prefix.view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(common, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "node", "n", "common", "prefix"])

    return docs.mapInArrow(run, "doc_id long, node long, n long, common long, prefix array<long>")


def _may_link(percent: int) -> Column:
    """Whether the sizes, and in a frequent shingle's bucket the frequent shingles, allow a link of x and y.

    A prefix that reaches into the frequent shingles holds all of the set's rare ones. So a pair in such a
    bucket that shares a rare shingle also meets in that one's bucket, and here only frequent ones count.
    """
    n, m = F.col("x.n"), F.col("y.n")
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sizes & (~F.col("x.often") | ((100 + percent) * F.least("x.common", "y.common") >= percent * (n + m)))


def _counts_by_range(shingles: np.ndarray) -> bytes:
    """How many of a set's hashes lie in each of BINS equal ranges, at most 255."""
    return np.minimum(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, stage: Stage, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are alike enough.

    Counts by hash range rule out most pairs first: two sets differ in at least as many shingles as their counts do.
    """
    def lookup(pairs: DataFrame, make: Callable[[np.ndarray], bytes]) -> DataFrame:
        """(node, n, data) of the nodes in the pairs, made anew from their documents' texts."""
        needed = stage.write(nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("doc_id"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                for at in range(0, len(batch), 500):
                    sets = list(_sets(batch.slice(at, 500), width, hasher))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(map(_node, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(map(make, sets), pa.binary())], ["node", "n", "data"])

        return stage.write(docs.join(needed, "doc_id", "left_semi").select("text").mapInArrow(run, "node long, n long, data binary").dropDuplicates(["node"]))

    def kept(pairs: DataFrame, data: DataFrame, test: Callable[[int, int, pa.Buffer, pa.Buffer], bool]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = zip(batch["n"].to_pylist(), batch["m"].to_pylist(), batch["x"], batch["y"], strict=True)
                yield batch.select(["a", "b"]).filter(pa.array([bool(test(n, m, x.as_buffer(), y.as_buffer())) for n, m, x, y in sides], pa.bool_()))

        first = pairs.select("a", "b").join(data.select(F.col("node").alias("a"), "n", F.col("data").alias("x")), "a")
        both = first.join(data.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("data").alias("y")), "b")
        return both.select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")

    def may(n: int, m: int, x: pa.Buffer, y: pa.Buffer) -> bool:
        apart = np.abs(np.frombuffer(x, np.uint8).astype(np.int16) - np.frombuffer(y, np.uint8)).sum()
        return apart <= n + m + 2 * (-percent * (n + m) // (100 + percent))

    def alike(n: int, m: int, x: pa.Buffer, y: pa.Buffer) -> bool:
        both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        return 100 * both >= percent * (n + m - both)

    pairs = stage.write(pairs)
    close = stage.write(kept(pairs, lookup(pairs, _counts_by_range), may))
    return kept(close, lookup(close, np.ndarray.tobytes), alike)


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by 100 * |shared shingles| >= percent * |all shingles of both|.

    docs has doc_id and text; other columns are ignored. Returns doc_id, n_shingles and component_id, the
    least doc_id that links lead to. A null or blank text has no shingles and is its own component;
    one of fewer than `width` words is one shingle. Equal texts are always linked.
    """
    stage = Stage(docs.sparkSession, "similarity")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    profiles = stage.write(_profiles(docs, width, percent), keep=True)
    nodes = stage.write(profiles.filter("n > 0").dropDuplicates(["node"]).withColumn("group", F.xxhash64("n", "prefix")))
    groups = nodes.groupBy("group").agg(F.min_by(F.struct("n", "prefix"), "node").alias("g"), F.max("common").alias("common"), F.min("node").alias("leader"))
    frequent = F.expr("n - common < size(prefix)")
    rows = groups.select("group", "leader", "common", "g.n", "g.prefix").select(
        "group", "leader", "common", "n", F.posexplode("prefix").alias("place", "shingle"), frequent.alias("_reaches"))
    rows = rows.select("shingle", "group", "leader", "n", "common", (F.col("_reaches") & (F.col("place") >= F.col("n") - F.col("common"))).alias("often"))
    first = F.min(F.struct(F.expr("n - common").alias("own"), "leader", "n", "common"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("met"), first.alias("hub")).filter("met > 1").drop("met")
    buckets = stage.write(rows.join(shared, "shingle"))  # a join, so that a very common shingle can be split over tasks
    hubs = (
        buckets.select(F.struct("n", "common", "often").alias("x"), F.col("hub").alias("y"), "leader").filter("leader != y.leader").filter(_may_link(percent))
        .groupBy("leader", F.col("y.leader").alias("hub")).count().groupBy("leader").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    inside = nodes.join(groups.select("group", "leader"), "group").filter("node != leader")
    pairs = hubs.select(F.col("leader").alias("a"), F.col("hub").alias("b")).unionByName(inside.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    links = stage.write(_verified(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), nodes, docs, stage, width, percent))

    found = components(links, stage)
    members = stage.write(nodes.select("node", "group").join(found, "node", "left").select("node", "group", F.coalesce("root", "node").alias("root")))
    spread = members.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    sides = buckets.join(spread, "group").select("shingle", "group", "n", "common", "often", "low", "high")
    apart = ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low")))
    open_groups = (
        sides.alias("x").join(sides.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group")) & apart & _may_link(percent))
        .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct()
        .unionByName(spread.filter("low != high").select(F.col("group").alias("g"), F.col("group").alias("h"))))
    expanded = (
        open_groups.join(members.select(F.col("group").alias("g"), F.col("node").alias("a"), F.col("root").alias("root_a")), "g")
        .join(members.select(F.col("group").alias("h"), F.col("node").alias("b"), F.col("root").alias("root_b")), "h")
        .filter("root_a != root_b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    more = _verified(expanded, nodes, docs, stage, width, percent)
    roots = stage.write(components(links.unionByName(more), stage), keep=True)
    stage.close()

    placed = profiles.select("doc_id", "node", F.col("n").alias("n_shingles")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = placed.groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(firsts, "root").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles agree by at least nine tenths."""
    return similar_documents(table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies: that with the least doc_id, of several such rows the first.

    Near copies share at least four fifths of their five-word shingles. Rows count each for itself, so doc_id may
    repeat or be null; a null one comes last. Documents without text stay. All columns pass through.
    """
    rows = Stage(spark, "near_copies").write(docs.withColumn("_row", F.monotonically_increasing_id()), keep=True)
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    placed = rows.select("_row", "doc_id").join(found.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    return rows.join(placed.groupBy("component_id").agg(first.alias("_row")), "_row", "left_semi").select(*docs.columns)
