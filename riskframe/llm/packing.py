"""Packing of tokenised documents into training windows by non-negative least squares.

Window-long stretches of long documents fill windows of their own. The remaining lengths are counted
in units of 64 tokens. Every way to fill a window with at most six such lengths is a column of a
matrix, and non-negative least squares finds how often to repeat each so that together they use up
the histogram. The rounded repeats are dealt to documents by their rank among those of equal length, so
the plan has a few hundred numbers however large the corpus is. What exceeds a window, and documents
that no column uses, are packed greedily in blocks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, numbered, table
from riskframe.llm.tokens import encoder, tokenizer_file

WINDOW = 4096
UNIT = 64
DEPTH = 6
END_ID = 2
#: Left-over stretches that one task packs greedily.
BLOCK_ROWS = 20_000
PIECE = "row_id long, start long, length long, sequence_id long, offset long"


def combinations(units: int, depth: int) -> np.ndarray:
    """All multisets of at most `depth` lengths that add up to `units`, as counts per length (row each)."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(min(left, parts[-1] if parts else left), 0, -1):
                if part * (depth - len(parts)) < left:
                    break
                extend([*parts, part], left - part)

    extend([], units)
    out = np.zeros((len(found), units + 1))
    for row, parts in enumerate(found):
        np.add.at(out[row], parts, 1)
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, limit: int = 400) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(limit):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if used.all() or slope.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while True:
            at = np.flatnonzero(used)
            best = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (best > 0).all():
                x[:], x[at] = 0, best
                break
            low = best <= 0
            step = min(1.0, (x[at][low] / np.maximum(x[at][low] - best[low], 1e-12)).min())
            x[at] += step * (best - x[at])
            used[at[low & (x[at] <= 1e-9)]] = False
            x[~used] = 0
    return x


def deal(histogram: np.ndarray, units: int, depth: int = DEPTH) -> tuple[list[tuple[int, int, int, int]], int]:
    """Which ranks of each length go to which windows.

    histogram: documents by length in units. Returns rows (length, first rank, end rank, first window)
    and the number of windows.
    """
    ways, left = combinations(units, depth), histogram.astype(np.int64).copy()
    left[0] = 0
    repeats = non_negative_least_squares(ways.T[1:], histogram[1:].astype(float)) if left.any() else np.zeros(len(ways))
    rows, windows, taken = [], 0, np.zeros(len(left), np.int64)
    for way in np.argsort(-repeats, kind="stable"):
        parts = np.flatnonzero(ways[way])
        n = min(int(repeats[way] + 0.5), *(int(left[p] // ways[way][p]) for p in parts))
        if n <= 0:
            continue
        for part in parts.tolist():
            for _ in range(int(ways[way][part])):
                rows.append((part, int(taken[part]), int(taken[part]) + n, windows))
                taken[part] += n
                left[part] -= n
        windows += n
    return rows, windows


def fill(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pack stretches greedily: the longest that still fits comes next, and the shortest is cut to fill up.

    Returns (index, start, length, sequence, offset). The last, partly filled window is cut into
    sequences whose lengths are powers of two, which need no padding.
    """
    waiting = sorted((n, i, 0) for i, n in enumerate(lengths) if n)
    total, out, sequence, room = sum(lengths), [], 0, window
    sizes = [window] * (total // window) + [1 << k for k in reversed(range((total % window).bit_length())) if total % window >> k & 1]
    for sequence, size in enumerate(sizes):
        room = size
        while room:
            at = bisect_right(waiting, (room, len(lengths), 0)) - 1
            n, i, start = waiting.pop(max(at, 0))
            used = min(n, room)
            out.append((i, start, used, sequence, size - room))
            room -= used
            if n > used:
                rest = (n - used, i, start + used)
                waiting.insert(bisect_right(waiting, rest), rest)
    return out


def _tokenised(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, two bytes each where the vocabulary allows."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        kind = np.uint16 if tool.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.append(np.frombuffer(x, np.uint32), np.uint32(end_id)).astype(kind) for x in tool.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, doc_tokens long, ids binary").withColumn("row_id", F.monotonically_increasing_id())


def _planned(stage: Stage, sizes: DataFrame, window: int) -> DataFrame:
    """Place every token of the documents (row_id, doc_tokens): one row per piece."""
    spark = stage.spark
    whole = sizes.select("row_id", F.explode(F.sequence(F.lit(0), F.expr(f"doc_tokens div {window}"))).alias("turn"), "doc_tokens").select(
        "row_id", (F.col("turn") * window).alias("start"), F.least(F.lit(window), F.col("doc_tokens") - F.col("turn") * window).alias("length")).filter("length > 0")
    items = stage.write(whole.withColumn("units", F.expr(f"cast(length div {UNIT} as int)")))
    full = stage.write(numbered(items.filter(F.col("length") == window), "row_id", ["row_id", "start"], "sequence_id"))
    rest = items.filter(F.col("length") < window)
    histogram = np.zeros(window // UNIT + 1, np.int64)
    for row in rest.groupBy("units").count().collect():
        histogram[row["units"]] = row["count"]
    rows, windows = deal(histogram, window // UNIT)
    plan = F.broadcast(spark.createDataFrame(rows, "units int, first long, end long, window long"))  # at most a few hundred rows
    ranked = numbered(rest, "row_id", ["row_id", "start"], "rank", ["units"]).alias("r")
    dealt = ranked.join(plan.alias("p"), (F.col("r.units") == F.col("p.units")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")), "left").select(
        "row_id", "start", "length", (F.col("window") + F.col("rank") - F.col("first")).alias("sequence_id"))
    dealt = stage.write(dealt)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = stage.write(
        dealt.filter("sequence_id is not null").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn("fits", F.greatest(F.lit(0), F.least(F.col("length"), F.lit(window) - F.col("offset")))))
    over = placed.filter("fits < length").select("row_id", (F.col("start") + F.col("fits")).alias("start"), (F.col("length") - F.col("fits")).alias("length"))
    left = dealt.filter("sequence_id is null").select("row_id", "start", "length").unionByName(over)
    blocks = left.count() // BLOCK_ROWS + 1
    full_windows, first_free = full.count(), 0
    first_free = windows + full_windows

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["row_id", "start"], ignore_index=True)
        found = np.array(fill(block["length"].tolist(), window), np.int64).reshape(-1, 5)
        at = found[:, 0]
        return pd.DataFrame({
            "row_id": block["row_id"].to_numpy()[at], "start": block["start"].to_numpy()[at] + found[:, 1], "length": found[:, 2],
            "sequence_id": first_free + int(key[0]) + blocks * found[:, 3], "offset": found[:, 4]})

    greedy = left.groupBy(F.pmod(F.xxhash64("row_id", "start"), F.lit(blocks)).alias("block")).applyInPandas(pack, PIECE)
    return (
        placed.filter("fits > 0").select("row_id", "start", F.col("fits").alias("length"), "sequence_id", "offset")
        .unionByName(full.select("row_id", "start", "length", (F.col("sequence_id") + windows).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
        .unionByName(greedy))


def pack_texts(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and pack them into windows.

    docs has doc_id and text; a null text is empty and leaves only its end id; repeated rows are packed
    each for itself. Returns a row per piece: doc_id, doc_tokens, start (in the document), length,
    sequence_id, offset (in the sequence) and ids (little-endian 32-bit numbers). Every id is in
    exactly one piece. An empty table gives no pieces.
    """
    stage = Stage(docs.sparkSession, "packing")
    tokens = stage.write(_tokenised(docs, definition, end_id), keep=True)
    pieces = stage.write(_planned(stage, tokens.select("row_id", "doc_tokens"), window), keep=True)
    stage.close()
    by_row = pieces.groupBy("row_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500).to_pylist()
                out = [
                    {k: r[k] for k in ("doc_id", "doc_tokens")} | p | {"ids": np.frombuffer(r["ids"], kind)[p["start"] : p["start"] + p["length"]].astype(np.uint32).tobytes()}
                    for r in rows for kind in [np.uint16 if len(r["ids"]) == 2 * r["doc_tokens"] else np.uint32] for p in r["pieces"]]
                yield pa.RecordBatch.from_pylist(out, pa.schema([(n, pa.int64()) for n in ("doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")] + [("ids", pa.binary())]))

    return tokens.join(by_row, "row_id").select("doc_id", "doc_tokens", "ids", "pieces").mapInArrow(
        cut, "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary")


def pack_corpus(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Pieces of packed documents with the CRC-32 of their ids in place of the ids."""
    return pack_texts(docs, tokenizer_file(tokenizer, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_corpus(table(spark, data_dir, "documents"))
