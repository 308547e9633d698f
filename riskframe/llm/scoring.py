"""Scores texts with a log-bilinear neural language model trained with noise-contrastive estimation.

The model predicts a word from the vectors of the words before it, in two choices. The network chooses
among the most frequent words and, for all others, classes by word ending. Within a class, a tree of
decisions chooses the word, and each word adds weights of its own to it. So the vocabulary is that of the
corpus, and all probabilities after one context sum to 1, with the share kept for unseen words.

All tasks train the network at once, each on every position of its texts, and the weights are averaged
after each pass. The trees are fitted where the positions of a group of words meet, so no task holds the
whole vocabulary. Words before a position have vectors of their own if they are frequent, in a number
that grows with the square root of the vocabulary; the others share those of their classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, fold, table
from riskframe.llm.word_trees import logistic, word_log_probabilities
from riskframe.llm.words import WordHasher, text_blocks

FOLDS, HELD_OUT = 7, 2
#: Outputs of the network: the end of a text, at least so many of the most frequent words, and classes of other words.
WORDS, CLASSES = 255, 256
#: Words with context vectors of their own, per square root of the number of different words.
KNOWN_PER_ROOT = 8
#: Training positions of a group of words that meet in one task; a more frequent word has an output of its own.
GROUP_TOKENS = 250_000
CONTEXT, WIDTH = 4, 24
#: Word counts that every task holds; rarer words are looked up by a join.
COUNTS_HELD = 400_000
PASSES, NOISE, BATCH, RATE = 2, 64, 4096, 0.05
WEIGHTS_AVERAGED_AT_ONCE = 20_000
#: Positions normalised at once; their logits fit a core's cache.
SCORED_AT_ONCE = 512
#: Sums of exponentials up to this one stay within single precision.
LARGEST_EXPONENT = 80
END = 0
TOKENS_COUNTED_AT_ONCE = 4_000_000


def _tokens(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, each token's hash (0 ends a text), its class, and each text's end."""
    for first, _, data, ends in text_blocks(column):
        words, starts, stops = hasher.spans(data, ends)
        per_text = np.diff(np.searchsorted(starts, ends), prepend=0)
        at = np.arange(len(words)) + np.repeat(np.arange(len(ends)), per_text)
        tokens, classes = np.zeros(len(words) + len(ends), np.uint64), np.zeros(len(words) + len(ends), np.int64)
        tokens[at] = words
        last, before = data[stops - 1].astype(np.int64) | 32, data[np.maximum(stops - 2, starts)].astype(np.int64) | 32
        classes[at] = (last * 37 + before * 101) % CLASSES
        yield first, tokens, classes, np.cumsum(per_text + 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, class, n): how often each word hash, and the end (0), occurs in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def report() -> pa.RecordBatch:
            tokens = np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in held)])
            classes = np.concatenate([np.zeros(0, np.int64), *(c for _, c in held)])
            words, at, n = np.unique(tokens, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(classes[at]), pa.array(n.astype(np.int64))], ["word", "class", "n"])

        for batch in batches:
            for _, tokens, classes, _ in _tokens(batch.column("text"), hasher):
                held.append((tokens, classes))
                size += len(tokens)
                if size > TOKENS_COUNTED_AT_ONCE:
                    yield report()
                    held, size = [], 0
        yield report()

    return texts.select("text").mapInArrow(count, "word long, class long, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Counts of the frequent words, the words with outputs or context vectors of their own, class totals and the weights."""

    words: np.ndarray
    counts: np.ndarray
    top: np.ndarray
    known: np.ndarray
    tokens: int
    distinct: int
    class_sizes: np.ndarray
    share: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, words: np.ndarray, counts: np.ndarray, kinds: np.ndarray, tokens: int, distinct: int, classes: list) -> LanguageModel:
        """kinds: the words' classes; classes: (class, tokens, words) of the whole corpus, the frequent words included."""
        order = np.argsort(-counts, kind="stable")
        order = order[words[order] != END]
        top = np.sort(order[: max(WORDS, int((counts[order] > GROUP_TOKENS).sum()))])  # in the order of the words
        known = np.sort(order[: max(WORDS, int(KNOWN_PER_ROOT * distinct**0.5))])
        sizes = np.ones(CLASSES)
        for k, n, v in classes:
            sizes[k] += n + v
        np.subtract.at(sizes, kinds[top], counts[top] + 1.0)  # these words are never drawn through their class
        share = np.concatenate([[1.0 + counts[words == END].sum()], 1.0 + counts[top], sizes])
        share /= share.sum()
        n_context, n_output = 1 + len(known) + CLASSES, len(share)
        weights = np.random.default_rng(0).normal(0, 0.1, n_context * WIDTH + n_output * (WIDTH + 1) + CONTEXT * WIDTH).astype(np.float32)
        model = cls(words, counts, words[top], words[known], tokens, distinct, sizes, share, weights)
        model.parts(weights)[1][:, -1] = np.log(share)
        return model

    def parts(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context vectors, output vectors with their biases, and the positions' scales, as views of the weights."""
        a = (1 + len(self.known) + CLASSES) * WIDTH
        b = a + len(self.share) * (WIDTH + 1)
        return w[:a].reshape(-1, WIDTH), w[a:b].reshape(-1, WIDTH + 1), w[b:].reshape(CONTEXT, WIDTH)

    @staticmethod
    def numbers(own: np.ndarray, tokens: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Each token's number: 0 for the end, then the words in `own`, then the classes of all others."""
        number = 1 + len(own) + classes
        if len(own):
            at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
            number = np.where(own[at] == tokens, 1 + at, number)
        return np.where(tokens == END, 0, number)

    def held_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's count, or -1 where it has to be looked up."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], -1)

    def contexts(self, tokens: np.ndarray, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of the words before each position; what lies before its text counts as an end."""
        numbers = self.numbers(self.known, tokens, classes)
        place = np.arange(len(tokens)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
        steps = np.arange(1, CONTEXT + 1)
        return np.where(place[:, None] >= steps, numbers[np.maximum(np.arange(len(tokens))[:, None] - steps, 0)], 0)

    @property
    def context_type(self) -> type:
        return np.uint16 if 1 + len(self.known) + CLASSES <= 1 << 16 else np.uint32

    @cached_property
    def scaled(self) -> np.ndarray:
        """For each place before a position, the scaled context vectors; the last column is 1 once, for the bias."""
        context, _, scale = self.parts(self.weights)
        out = np.zeros((CONTEXT, len(context), WIDTH + 1), np.float32)
        out[:, :, :-1] = context * scale[:, None]
        out[0, :, -1] = 1
        return out

    def queries(self, contexts: np.ndarray) -> np.ndarray:
        query = self.scaled[0].take(contexts[:, 0], 0)
        for k in range(1, CONTEXT):
            query += self.scaled[k].take(contexts[:, k], 0)
        return query

    def log_probabilities(self, units: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each position's unit, normalised over all units."""
        outputs = self.parts(self.weights)[1]
        by_output, ones, out = np.ascontiguousarray(outputs.T), np.ones(len(outputs), np.float32), np.empty(len(units))
        longest = np.linalg.norm(outputs, axis=1).max()
        room = np.empty((SCORED_AT_ONCE, len(outputs)), np.float32)
        for at in range(0, len(units), SCORED_AT_ONCE):
            some = slice(at, at + SCORED_AT_ONCE)
            query = self.queries(contexts[some])
            logits = np.matmul(query, by_output, out=room[: len(query)])
            own = (query * outputs.take(units[some], 0)).sum(1)
            if np.linalg.norm(query, axis=1).max() * longest > LARGEST_EXPONENT:
                most = logits.max(1)
                logits -= most[:, None]
                own -= most
            out[some] = own - np.log(np.exp(logits, out=logits) @ ones)
        return out


def _step(weights: np.ndarray, slopes: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """Move the rows of weights that have gradients (a line per column of the weights), each number by its own rate."""
    met = np.zeros(len(weights), bool)
    met[rows] = True
    at = np.flatnonzero(met)
    slot = np.empty(len(weights), np.int64)
    slot[at] = np.arange(len(at))
    slots = slot.take(rows)
    step = (np.stack([np.bincount(slots, column, len(at)) for column in gradients], 1) / BATCH**0.5).astype(np.float32)
    moved = slopes.take(at, 0) + step * step
    slopes[at] = moved
    weights[at] -= RATE * step / np.sqrt(moved + 1e-6)


def learn(model: LanguageModel, weights: np.ndarray, slopes: np.ndarray, units: np.ndarray, contexts: np.ndarray, rng: np.random.Generator) -> None:
    """Noise-contrastive steps in place: tell each position's unit from units drawn by their share."""
    (context, output, scale), (s_context, s_output, s_scale) = model.parts(weights), model.parts(slopes)
    log_noise, upto = np.log(NOISE * model.share).astype(np.float32), np.cumsum(model.share)
    for at in range(0, len(units), BATCH):
        u, c = units[at : at + BATCH], contexts[at : at + BATCH]
        noise = np.minimum(np.searchsorted(upto, rng.random(NOISE)), len(upto) - 1)
        seen, own, drawn = context.take(c, 0), output.take(u, 0), output.take(noise, 0)
        q = np.ones((len(u), WIDTH + 1), np.float32)
        q[:, :-1] = np.einsum("ikj,kj->ij", seen, scale)
        true = logistic(np.einsum("ij,ij->i", q, own) - log_noise[u]) - 1
        false = logistic(q @ drawn.T - log_noise[noise])
        g_q = (true[:, None] * own + false @ drawn)[:, :-1]
        g_scale = np.einsum("ij,ikj->kj", g_q, seen)
        _step(output, s_output, np.concatenate([u, noise]), np.concatenate([true * q.T, (false.T @ q).T], 1))
        _step(context, s_context, c.T.ravel(), (scale.T[:, :, None] * g_q.T[:, None]).reshape(WIDTH, -1))
        _step(scale, s_scale, np.arange(CONTEXT), g_scale.T)


def train_language_model(texts: DataFrame, counts: DataFrame) -> tuple[LanguageModel, int]:
    """Fit the network to all positions of all texts. Returns the model and the level up to which counts have to be looked up."""
    level = F.floor(4 * F.log2("n")).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, held = 1 << 30, 0
    for row in levels:
        held += row["words"]
        if held > COUNTS_HELD:
            break
        least = row["level"]
    frequent = counts.filter((level >= least) | (F.col("word") == END)).select("word", "n", "class").toArrow()
    words, n, kinds = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), frequent["class"].to_numpy()
    order = np.argsort(words)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    classes = [tuple(r) for r in counts.filter(F.col("word") != END).groupBy("class").agg(F.sum("n"), F.count("*")).collect()]
    model = LanguageModel.start(words[order], n[order], kinds[order], totals[0], totals[1], classes)
    for turn in range(PASSES):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            model, hasher, rng = shared.value, WordHasher(), np.random.default_rng(turn)
            weights, slopes, learned = model.weights.copy(), np.zeros_like(model.weights), 0
            for batch in batches:
                for _, tokens, kinds, ends in _tokens(batch.column("text"), hasher):
                    mixed = rng.permutation(len(tokens))
                    learn(model, weights, slopes, model.numbers(model.top, tokens, kinds).take(mixed), model.contexts(tokens, kinds, ends).take(mixed, 0), rng)
                    learned += len(tokens)
            if learned:
                cuts = range(0, len(weights), WEIGHTS_AVERAGED_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cuts, pa.int64()), pa.array([learned] * len(cuts), pa.int64()), pa.array([weights[k : k + WEIGHTS_AVERAGED_AT_ONCE].tobytes() for k in cuts], pa.binary())],
                    ["at", "learned", "weights"])

        def average(part: pa.Table) -> pa.Table:
            learned = part["learned"].to_numpy().astype(float)
            total = sum(n * np.frombuffer(w.as_buffer(), np.float32) for n, w in zip(learned, part["weights"], strict=True))
            return pa.table({"at": part["at"][:1], "weights": pa.array([(total / learned.sum()).astype(np.float32).tobytes()], pa.binary())})

        found = texts.select("text").mapInArrow(run, "at long, learned long, weights binary").groupBy("at").applyInArrow(average, "at long, weights binary")
        for row in found.collect():
            part = np.frombuffer(row["weights"], np.float32)
            model.weights[row["at"] : row["at"] + len(part)] = part
    return model, least


def _dealt(model: LanguageModel, tokens: np.ndarray, kinds: np.ndarray, contexts: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Positions by class and group of words: the group, how many there are, and their words, contexts and texts."""
    groups = np.ceil(model.class_sizes / GROUP_TOKENS).astype(np.int64)
    part = kinds + CLASSES * ((tokens >> np.uint64(20)).astype(np.int64) % groups[kinds])
    order = np.argsort(part, kind="stable")
    part, tokens, texts = part[order], tokens[order], texts[order].astype(np.uint32)
    contexts = contexts[order].astype(model.context_type)
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        raw = tokens[a:b].tobytes() + contexts[a:b].T.tobytes() + texts[a:b].tobytes()
        yield int(part[a]), b - a, pa.Codec("zstd").compress(raw, asbytes=True)


def _group_scores(model: LanguageModel, part: pa.Table) -> pa.Table:
    """(row, score) of one group of words: the log10-probabilities of its words within their class, summed by text."""
    words, contexts, rows = [np.zeros(0, np.uint64)], [np.zeros((0, CONTEXT), np.int64)], [np.zeros(0, np.int64)]
    kind = np.dtype(model.context_type)
    for first, n, data in zip(*(part[c].to_pylist() for c in ("row", "n", "data")), strict=True):
        raw = pa.Codec("zstd").decompress(data, n * (12 + CONTEXT * kind.itemsize), asbytes=True)
        words.append(np.frombuffer(raw, np.uint64, n))
        contexts.append(np.frombuffer(raw, kind, n * CONTEXT, 8 * n).reshape(CONTEXT, n).T)
        rows.append(4 * first + np.frombuffer(raw, np.uint32, n, n * (8 + CONTEXT * kind.itemsize)).astype(np.int64))
    words, contexts, rows = map(np.concatenate, (words, contexts, rows))
    query, learned, scored = model.queries(contexts)[:, :-1], rows & 1 > 0, rows & 2 > 0
    found, distinct = word_log_probabilities(words[learned], query[learned], words[scored], query[scored])
    size = model.class_sizes[part["part"][0].as_py() % CLASSES]
    found = np.where(np.isnan(found), 0, found + np.log(max(learned.sum() + distinct, 1))) - np.log(size)
    texts, at = np.unique(rows[scored] >> 2, return_inverse=True)
    return pa.table({"row": texts, "score": np.bincount(at, found, len(texts)) / np.log(10)})


def score_with(model: LanguageModel, least: int, counts: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Scores of the rows of texts (doc_id, text, learned, scored) that are `scored`; the `learned` ones teach the choice within classes."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher, row = shared.value, WordHasher(), TaskContext.get().partitionId() << 36
        for batch in batches:
            flags = batch.column("learned").to_numpy(False) + 2 * batch.column("scored").to_numpy(False).astype(np.int64)
            for first, tokens, kinds, ends in _tokens(batch.column("text"), hasher):
                count, units, contexts = model.held_counts(tokens), model.numbers(model.top, tokens, kinds), model.contexts(tokens, kinds, ends)
                starts, lengths = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
                here = flags[first : first + len(ends)]
                base = np.add.reduceat(np.log10(np.maximum(count, 0) + 1.0), starts) - lengths * np.log10(model.tokens + model.distinct + 1)
                asked, score = np.repeat(here > 1, lengths), np.zeros(len(tokens))
                score[asked] = model.log_probabilities(units[asked], contexts[asked]) / np.log(10)
                rare = np.flatnonzero(count < 0)
                cuts = np.searchsorted(rare, np.append(starts, ends[-1])).astype(np.int32)
                within = np.flatnonzero(units > len(model.top))
                parts = list(_dealt(model, tokens[within], kinds[within], contexts[within], np.repeat(4 * np.arange(len(ends)) + here, lengths)[within]))
                documents = pa.table({
                    "row": row + np.arange(len(ends)), "doc_id": batch.column("doc_id").slice(first, len(ends)), "scored": here > 1, "n_tokens": lengths,
                    "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "base_score": base, "score": np.add.reduceat(score, starts),
                    "rare": pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[rare].view(np.int64)))})
                dealt = pa.table({"row": pa.array([row] * len(parts), pa.int64()), **{c: pa.array([p[k] for p in parts], t) for k, (c, t) in enumerate((("part", pa.int64()), ("n", pa.int64()), ("data", pa.binary())))}})
                for found in (documents, dealt):
                    yield from pa.concat_tables([schema.empty_table(), found], promote_options="default").select(schema.names).to_batches()
                row += len(ends)

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("scored", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64()), ("rare", pa.list_(pa.int64())), ("part", pa.int64()), ("n", pa.int64()), ("data", pa.binary())])
    found = stage.write(texts.select(F.col("doc_id").cast("long"), "text", "learned", "scored").mapInArrow(
        run, "row long, doc_id long, scored boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, part long, n long, data binary"), keep=True)
    scored = found.filter("scored").drop("part", "n", "data")
    chosen = (
        found.filter("part is not null").select("part", "row", "n", "data").groupBy("part").applyInArrow(lambda part: _group_scores(shared.value, part), "row long, score double")
        .groupBy("row").agg(F.sum("score").alias("within")))
    uncommon = counts.filter(F.floor(4 * F.log2("n")) < least).select("word", "n")
    looked_up = (
        scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count().join(uncommon, "word")
        .groupBy("row").agg(F.sum("count").alias("more"), F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("gain")))
    return scored.join(looked_up, "row", "left").join(chosen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("within", F.lit(0.0))).alias("score"))


def _scored(texts: DataFrame) -> DataFrame:
    stage, training = Stage(texts.sparkSession, "scoring"), texts.filter("learned")
    counts = stage.write(word_counts(training), keep=True)
    return score_with(*train_language_model(training, counts), counts, texts, stage)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score whole texts with a model of the training texts.

    docs has doc_id and text; a null text is empty and has only its end. Returns doc_id, n_tokens, n_known
    (tokens that the training texts hold), train_tokens, base_score (log10 by smoothed word counts) and
    score (log10 by the model). Repeated rows are scored each for itself. Without training texts
    every word is unknown.
    """
    return _scored(docs.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("scored")).unionByName(
        training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learned"), F.lit(False).alias("scored"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six folds in seven; held_out marks the seventh."""
    learned = F.coalesce(fold("doc_id", FOLDS) != HELD_OUT, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", learned.alias("learned"), F.lit(True).alias("scored"))
    return _scored(docs).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
