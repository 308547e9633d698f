"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight dimensions at random, several times, and each projection is decoded
to the nearest point of the lattice E8, the densest packing there. Vectors also enter the cells
of the lattice points next nearest to them, so close vectors on two sides of a border still meet. All
vectors that meet are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, table
from riskframe.llm.components import components
from riskframe.llm.words import mixed

COSINE = 0.93
TABLES = 12
#: Cells of a vector in each table: its own and those of the next nearest lattice points.
CELLS = 3
#: Length of a unit vector's projection, in units in which lattice points are at least sqrt(2) apart.
SCALE = 2.5
#: Vectors of one cell that one task compares with each other or with as many others.
BLOCK_ROWS = 2_000
#: Rows of a block's comparison, and close pairs, that are in work at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 250, 20_000

#: The 240 shortest vectors of E8: the steps from a lattice point to its neighbours.
STEPS = np.array(
    [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [list(v) for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2 != 0)
    off = (x - near)[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Decode points (row each) to the nearest E8 lattice points."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """Cell numbers (vector, table, cell) of unit vectors, their own cell first. Vectors of other lengths have other cells."""
    out = np.zeros((len(unit), tables, cells), np.uint64)
    for t in range(tables):
        draw = np.random.default_rng([t, unit.shape[1]])
        x = unit @ draw.standard_normal((unit.shape[1], 8)) * (scale / np.sqrt(8)) + draw.random(8)
        own = nearest_lattice_points(x)
        nearest = np.argsort(-((x - own) @ STEPS.T), axis=1, kind="stable")[:, : cells - 1]
        points = np.concatenate([own[:, None], own[:, None] + STEPS[nearest]], axis=1)
        code = mixed(np.full(points.shape[:2], (unit.shape[1] << 8) + t + 1, np.uint64))
        for k in range(8):
            code = mixed(code * np.uint64(31) + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
        out[:, t] = code
    return out


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of distinct vectors; zero vectors and ones with null or non-finite components are left out."""
    for batch in batches:
        rows = [(n, v) for n, v in zip(batch.column("node").to_pylist(), batch.column("vector").to_pylist(), strict=True) if v and None not in v]
        for width in {len(v) for _, v in rows}:
            nodes = np.array([n for n, v in rows if len(v) == width])
            x = np.array([v for _, v in rows if len(v) == width], float)
            x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
            length = np.linalg.norm(x, axis=1)
            sound = np.isfinite(length) & (length > 0)
            x, nodes = x[sound] / length[sound, None], nodes[sound]
            cells = lattice_cells(x) if len(x) else np.zeros((0, 1), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([v.tobytes() for v in x], pa.binary()), pa.array([c.tobytes() for c in cells], pa.binary()),
                 pa.array([c.ravel().view(np.int64).tolist() for c in cells], pa.list_(pa.int64()))], ["node", "unit", "codes", "cells"])


def _linked(cell: int, left: np.ndarray, right: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Of close pairs that meet in `cell`, those that meet nowhere before it, so that each counts once."""
    a, b = codes[left], codes[right]
    table = (a == np.uint64(cell)).any(2).argmax(1)
    first = np.ones(len(left), bool)
    for t in range(codes.shape[1]):
        same = a[:, t, :, None] == b[:, t, None, :]
        first &= ~((t < table) & same.any((1, 2)))
        least = np.where(same, a[:, t, :, None], np.uint64((1 << 64) - 1)).min((1, 2))
        first &= (t != table) | (least == np.uint64(cell))
    return first


def _compared(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            x = np.frombuffer(b"".join(rows["unit"].to_pylist()), float).reshape(len(rows), -1)
            codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint64).reshape(len(rows), TABLES, CELLS)
            node, copies, part = (rows[c].to_numpy() for c in ("node", "copies", "part"))
            low, high, cell = (rows[c][0].as_py() for c in ("low", "high", "cell"))
            pairs = []
            for at in range(0, len(x), ROWS_AT_ONCE):
                near = x[at : at + ROWS_AT_ONCE] @ x.T >= cosine
                near &= (part[at : at + ROWS_AT_ONCE, None] == low) & (part[None] == high)  # each pair of parts has a block of its own
                pairs.append(np.stack(np.nonzero(np.triu(near, at + 1) if low == high else near)).astype(np.int32) + np.array([[at], [0]], np.int32))
            left, right = np.concatenate(pairs, 1)
            first = np.concatenate([np.zeros(0, bool), *(
                _linked(cell % (1 << 64), left[k : k + PAIRS_AT_ONCE], right[k : k + PAIRS_AT_ONCE], codes) for k in range(0, len(left), PAIRS_AT_ONCE))])
            links = np.bincount(left, copies[right] * first, len(rows)) + np.bincount(right, copies[left] * first, len(rows))
            root, before = node.copy(), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, left, root[right])
                np.minimum.at(root, right, root[left])
            met = np.union1d(left, right).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(node[met]), pa.array(root[met]), pa.array(links[met].astype(np.int64))], ["a", "b", "links"])

        held = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            now = pa.concat_tables([held, now]) if held is not None else now
            keys = np.stack([now[c].to_numpy() for c in ("label", "cell", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if stop - start > 1:
                    yield block(now.slice(start, stop - start))
            held = now.slice(cuts[-1])
        if held is not None and len(held) > 1:
            yield block(held)

    return run


def near_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`.

    vectors has vec_id, embedding and label; other columns are ignored. Returns vec_id, n_links (other
    vectors linked directly), component_id (the least vec_id that links lead to) and kept (whether that is
    the vector itself). A vector that is null, zero or has null or non-finite components, or whose
    label is null, has no links. Equal vectors are compared once and count as often as they occur.
    Vectors of different lengths are never alike.
    """
    stage = Stage(vectors.sparkSession, "embeddings")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    groups = stage.write(rows.filter("label is not null and vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    hashed = stage.write(groups.select("node", "vector").mapInArrow(_hashed, "node long, unit binary, codes binary, cells array<long>"))
    known = groups.select("node", F.col("label").cast("long").alias("label"), "copies").join(hashed.select("node"), "node")
    met = known.join(hashed.select("node", F.explode("cells").alias("cell")), "node")
    crowds = met.groupBy("label", "cell").agg(F.count("*").alias("rows")).filter("rows > 1")
    parts = F.expr(f"cast(ceil(rows / {BLOCK_ROWS}) as int)")
    dealt = (
        met.join(crowds, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("label", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "copies")
        .join(hashed.select("node", "unit", "codes"), "node"))
    keys = ["label", "cell", "low", "high"]
    found = stage.write(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compared(cosine), "a long, b long, links long"))
    roots = components(found.select("a", "b"), stage)
    links = stage.write(
        groups.select("node", "label", "vector", "copies").join(hashed.select("node"), "node")
        .join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")), keep=True)
    stage.close()
    return rows.join(links, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_embeddings(table(spark, data_dir, "embeddings"))
