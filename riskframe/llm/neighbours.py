"""Nearest neighbours by a forest of random-projection trees.

Each tree splits unit vectors level by level at the median of a random projection. A search keeps one
priority queue for all trees and always opens the branch likeliest to hold a neighbour: of vectors at cosine c from a query that projects to p, the projections
are normally distributed around c p with variance 1 - c^2. It stops once a neighbour as far as the last one
found so far would be missed with at most the stated probability, so it opens a few leaves where vectors
lie in clusters and most leaves where they point everywhere. All vectors of the opened leaves are
ranked by cosine in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import keyed_uniform
from riskframe.llm.common import Stage, table

TREES = 4
#: Different vectors in a leaf, and the most vectors whose projections place the splits (at least 8 a leaf).
LEAF_ROWS, SAMPLE = 256, 50_000
#: Chance of missing a neighbour as far as the last one found so far, after each widening of the search.
#: The first, rough one finds most of a query's neighbours, so that the last passes on few other vectors.
MISSED = (0.7, 0.05)
#: Vectors and queries of a leaf that are compared at once; larger leaves are dealt into blocks.
BLOCK_ROWS = 2_000


@dataclass
class Forest:
    """Split points of every tree for unit vectors of one length; node 1 is the root, 2 i and 2 i + 1 are the children of i."""

    width: int
    splits: np.ndarray

    @property
    def depth(self) -> int:
        return self.splits.shape[1].bit_length() - 1

    def projections(self, unit: np.ndarray) -> np.ndarray:
        """(vector, tree, level) along directions that depend on the length and the place alone."""
        trees = len(self.splits)
        directions = np.random.default_rng([7, self.width]).standard_normal((30, trees, self.width))[: self.depth]
        return np.einsum("nw,dtw->ntd", unit, directions, optimize=True)

    def leaves(self, places: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        node = np.ones(places.shape[:2], np.int64)
        for level in range(self.depth):
            node = 2 * node + (places[:, :, level] > self.splits[np.arange(len(self.splits)), node])
        return node

    def search(self, place: np.ndarray, cosine: float, missed: float) -> list[tuple[int, int]]:
        """Leaves (tree, node) to open for a query, until a vector at `cosine` would hardly be missed."""
        spread = math.sqrt(2 * (1 - cosine * cosine))
        queue, found, uncovered = [(-1.0, tree, 1) for tree in range(len(self.splits))], [], [1.0] * len(self.splits)
        while queue and math.prod(uncovered) > missed:
            chance, tree, node = heappop(queue)
            if node >> self.depth:
                found.append((tree, node))
                uncovered[tree] = max(0.0, uncovered[tree] + chance)
                continue
            above = 0.5 * math.erfc((self.splits[tree, node] - cosine * place[tree, node.bit_length() - 1]) / spread)
            heappush(queue, (chance * above, tree, 2 * node + 1))
            heappush(queue, (chance * (1 - above), tree, 2 * node))
        return found


def grown(width: int, unit: np.ndarray, rows: float, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> Forest:
    """A forest for about `rows` vectors, with splits at the medians of the sampled ones."""
    depth = max(0, min(int(math.log2(max(1.0, rows / leaf_rows))), int(math.log2(max(1.0, len(unit) / 8)))))
    forest = Forest(width, np.zeros((trees, 1 << depth)))
    places = forest.projections(unit)
    for tree in range(trees):
        groups = {1: np.arange(len(unit))}
        for level in range(depth):
            below = {}
            for node, at in groups.items():
                values = places[at, tree, level]
                forest.splits[tree, node] = np.median(values) if len(at) else 0.0
                above = values > forest.splits[tree, node]
                below |= {2 * node: at[~above], 2 * node + 1: at[above]}
            groups = below
    return forest


def _units(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), float).reshape(len(vectors), -1)


def _sound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with a digest each; null and zero vectors and ones with null or non-finite components are left out."""
    for batch in batches:
        ids, out = [], []
        for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if i is None or not v or None in v:
                continue
            x = np.array(v, float) + 0.0
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x = x / largest
                ids.append(i)
                out.append((x / np.sqrt((x * x).sum())).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([hashlib.blake2b(v, digest_size=16).digest() for v in out], pa.binary()),
             pa.array([len(v) // 8 for v in out], pa.int64()), pa.array(out, pa.binary())], ["vec_id", "digest", "width", "unit"])


def fit_forests(nodes: DataFrame, sample: int = SAMPLE) -> dict[int, Forest]:
    """A forest for each length of vector, from at most about `sample` of the vectors (node, width, unit)."""
    rows = nodes.count()
    drawn = nodes.filter(keyed_uniform(0, "forest", "node") < min(1.0, sample / max(1, rows))).select("width", "unit").toArrow()
    widths = drawn["width"].to_numpy()
    units = drawn["unit"]
    return {
        int(w): grown(int(w), _units(units.take(pa.array(np.flatnonzero(widths == w)))), rows * float((widths == w).mean()))
        for w in np.unique(widths)}


def _opened(queries: DataFrame, forests: dict[int, Forest], missed: float | None) -> DataFrame:
    """The queries with the leaves to open next: those that hold them, or with `missed` those that a search opens besides.

    `cosine` is the least that can still count, and `opened` has all leaves up to now.
    """
    shared = queries.sparkSession.sparkContext.broadcast(forests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            leaves: list[list[int]] = [[]] * len(batch)
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                forest = shared.value.get(width) or Forest(width, np.zeros((1, 1)))
                places = forest.projections(_units(batch.column("unit").take(pa.array(at))))
                own = forest.leaves(places) if missed is None else None
                for k, row in enumerate(at.tolist()):
                    if own is not None:
                        found = enumerate(own[k].tolist())
                    else:
                        cosine = batch.column("cosine")[row].as_py() or 0.0
                        found = forest.search(places[k], min(max(cosine, -0.999999), 0.999999), missed)
                    opened = set(batch.column("opened")[row].as_py())
                    leaves[row] = [code for code in ((width << 38) + (tree << 32) + node for tree, node in found) if code not in opened]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("unit"), pa.array(leaves, pa.list_(pa.int64()))], ["node", "unit", "leaves"])

    return queries.select("node", "width", "unit", "cosine", "opened").mapInArrow(run, "node long, unit binary, leaves array<long>")


def _ranked(count: int):
    """The `count` nearest of a block's vectors for each of its queries, as far as they are near enough to count."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            x, ids, asked = _units(vectors["unit"]), vectors["node"].to_numpy(), queries["node"].to_numpy()
            enough = queries["cosine"].fill_null(-2.0).to_numpy()
            for at in range(0, len(asked), 500):
                cosine = _units(queries["unit"].slice(at, 500)) @ x.T
                least = enough[at : at + 500]
                if count < len(x):
                    least = np.maximum(least, np.partition(cosine, -count, 1)[:, -count])
                q, v = np.nonzero(cosine >= least[:, None])
                order = np.lexsort((ids[v], -cosine[q, v], q))
                q, v = q[order], v[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < count
                found.append((asked[at + q[first]], ids[v[first]], cosine[q[first], v[first]]))
        parts = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(("query", "node", "score"), map(np.concatenate, parts), strict=True)))

    return run


def _compared(index: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """(query, node, score) of the nearest vectors in every opened leaf."""
    blocks = f"cast(ceil(count / {BLOCK_ROWS}) as int)"
    sizes = (
        index.groupBy("leaf").count().select("leaf", F.expr(blocks).alias("rows"))
        .join(visits.groupBy("leaf").count().select("leaf", F.expr(blocks).alias("queries")), "leaf"))
    part, every = F.pmod(F.xxhash64("node"), F.col("own")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("other") - 1))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        sized = side.join(sizes.select("leaf", F.col(own).alias("own"), F.col(other).alias("other")), "leaf")
        return sized.withColumn(own, part).withColumn(other, every).drop("own", "other")

    keys = ["leaf", "rows", "queries"]
    return dealt(index, "rows", "queries").groupBy(*keys).cogroup(dealt(visits, "queries", "rows").groupBy(*keys)).applyInArrow(
        _ranked(count), "query long, node long, score double")


def nearest_vectors(vectors: DataFrame, asked: Column, count: int = 5, missed: Sequence[float] = MISSED) -> DataFrame:
    """The `count` nearest other rows, by cosine, of every row for which `asked` holds.

    vectors has vec_id and embedding; other columns serve `asked` alone. Returns query_id, rank (from 1),
    vec_id and score; equal scores go by vec_id, and a table of fewer rows gives all of them. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do rows without vec_id. Only
    vectors of equal length are compared. Equal vectors are searched once, and since only the first few
    of them can be in an answer, no more are compared. An empty table gives an empty result.
    """
    stage, most = Stage(vectors.sparkSession, "neighbours"), count + 1  # a query finds itself too
    rows = stage.write(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        _sound, "vec_id long, digest binary, width long, unit binary"))
    turn = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    nodes = stage.write(
        rows.withColumn("turn", turn).filter(F.col("turn") <= most).groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("width").alias("width"), F.first("unit").alias("unit")))
    queries = stage.write(
        vectors.filter(asked).select("vec_id").join(rows.select("vec_id", "digest"), "vec_id").join(nodes.select("digest", "node"), "digest")
        .select("node", F.col("vec_id").alias("query_id")), keep=True)
    forests = fit_forests(nodes)
    start = nodes.select("node", "width", "unit", F.lit(None).cast("double").alias("cosine"), F.expr("cast(array() as array<long>)").alias("opened"))
    index = stage.write(_opened(start, forests, None).select("node", "unit", F.explode("leaves").alias("leaf")))
    searched, best = stage.write(start.join(queries.select("node").distinct(), "node", "left_semi")), None
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    for chance in (None, *missed):
        plan = stage.write(_opened(searched, forests, chance))
        near = _compared(index, plan.join(searched.select("node", "cosine"), "node").select("node", "unit", "cosine", F.explode("leaves").alias("leaf")), most)
        near = near if best is None else near.unionByName(best)
        near = near.groupBy("query", "node").agg(F.max("score").alias("score"))
        best = stage.write(near.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= most).drop("turn"))
        last = best.groupBy(F.col("query").alias("node")).agg(F.count("*").alias("found"), F.min("score").alias("cosine")).filter(F.col("found") == most)
        searched = searched.drop("cosine").join(last.select("node", "cosine"), "node", "left").join(plan.select("node", "leaves"), "node").withColumn(
            "opened", F.concat("opened", "leaves")).drop("leaves")
    found = best.join(nodes.select("node", "ids"), "node").select("query", F.explode("ids").alias("vec_id"), "score")
    found = stage.write(
        found.withColumn("turn", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("turn") <= most)
        .groupBy(F.col("query").alias("node")).agg(F.sort_array(F.collect_list(F.struct("turn", "vec_id", "score"))).alias("found")), keep=True)
    stage.close()
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, count)
    return queries.join(found, "node").select("query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", "f.score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
