"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character n-grams. The weights are trained with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves most of them at zero,
and the probabilities are then calibrated with one temperature fitted on texts held back from training.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import fold, table

FOLDS = 5
#: Hashed n-gram features, and code points counted at once (longer texts are counted in pieces).
FEATURES = 1 << 14
PIECE = 1 << 18
#: At most this many labelled texts are collected to fit the weights and the temperature.
SAMPLE = 2_000
UNKNOWN = "und"
#: Below this probability a corpus filter has no language to go by.
LEAST_SCORE = 0.4

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """Which code points are letters."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a whole text, or None when it has no letter.

    The text is lower-cased and everything that is not a letter counts as a space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, np.uint32(32))
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), PIECE):
        part, rolled = codes[at : at + PIECE + 2], np.uint32(0)
        for n in range(3):
            grams = part[n : n + PIECE]
            rolled = (rolled[: len(grams)] if n else rolled) * np.uint32(0x01000193) + grams + np.uint32(n + 1)
            counts += np.bincount((rolled * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (feature, language) and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / max(np.linalg.norm(x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        p = softmax(self.vector(counts) @ self.weights / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 8, rate: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (feature, class) of per-coordinate FTRL-proximal steps over the rows, one at a time."""
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            at = np.flatnonzero(x[i])
            v, w = x[i, at], weights(z[at], n[at])
            error = softmax(v @ w)
            error[y[i]] -= 1
            g = v[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(z, n)


def fit(counts: Iterable[np.ndarray], labels: list[str], frequencies: np.ndarray, documents: int) -> LanguageModel:
    """Train on rows of n-gram counts; every fifth row only sets the temperature."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, np.log((1 + documents) / (1 + frequencies)) + 1, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    y = np.array([languages.index(v) for v in labels])
    x = np.empty((len(y), FEATURES), np.float32)
    for row, found in zip(x, counts, strict=True):
        row[:] = model.vector(found)
    back = np.arange(len(y)) % 5 == 4
    model.weights = follow_the_leader(x[~back], y[~back], len(languages))
    if back.any():  # the squared logarithm keeps a few easy texts from driving the temperature to 0
        raw = x[back] @ model.weights
        grid = np.geomspace(0.05, 5, 60)
        model.temperature = float(min(grid, key=lambda t: -np.log(softmax(raw / t)[np.arange(back.sum()), y[back]] + 1e-12).sum() + np.log(t) ** 2))
    return model


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's texts: how many there are (index -1) and how many hold each feature."""
    held, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            if (counts := ngram_counts(text.as_py())) is not None:
                held, texts = held + (counts > 0), texts + 1
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(held[at], texts))], ["feature", "texts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(ngram_counts(t.as_py()), lang.as_py()) for t, lang in zip(batch.column("text"), batch.column("lang"), strict=True)]
        rows = [r for r in rows if r[0] is not None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([zlib.compress(np.minimum(c, 65535).astype(np.uint16).tobytes(), 1) for c, _ in rows], pa.binary()), pa.array([lang for _, lang in rows], pa.string())],
            ["counts", "lang"])


def train_language_model(labelled: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Fit a model to rows of (key, text, lang).

    Document frequencies cover every row. The weights are fitted on at most `sample` rows, the first
    by a hash of the key. Rows without a language or a letter are not used; without any such row the
    model answers `und` for every text.
    """
    known = labelled.select(key, "text", "lang").filter("lang is not null and text is not null")
    seen = known.select("text").mapInArrow(_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    frequencies = np.zeros(FEATURES + 1)
    for row in seen:
        frequencies[row["feature"]] = row["texts"]
    chosen = [r[key] for r in known.select(key).orderBy(F.xxhash64(key), key).limit(sample).collect()]
    rows = known.filter(F.col(key).isin(chosen)).select("text", "lang").mapInArrow(_counted, "counts binary, lang string").limit(2 * sample).collect() if chosen else []
    rows = sorted((r["lang"], bytes(r["counts"])) for r in rows)
    mixed = np.random.default_rng(1).permutation(len(rows))
    counts = (np.frombuffer(zlib.decompress(rows[i][1]), np.uint16) for i in mixed)  # one at a time: the driver holds only the vectors
    return fit(counts, [rows[i][0] for i in mixed], frequencies[:-1], int(frequencies[-1]))


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function giving (lang, score) of each whole text; `und`, 0 for null or letterless ones."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())], ["lang", "score"])

    return predict


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, having learned from four folds in five.

    Returns doc_id, held_out, lang_pred and score (the calibrated probability of that language), one row
    per row of the table.
    """
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(fold("doc_id", FOLDS) != 0))
    return docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), language_of(model)(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language the model can tell.

    Learns from the given documents' own `lang`. Texts without a letter, and texts whose best language
    is less likely than LEAST_SCORE, are dropped. Where no language could be learned, as from documents without
    any `lang`, every text with a letter stays. All columns pass through unchanged.
    """
    model = train_language_model(docs.filter(fold("doc_id", FOLDS) != 0))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_of(model)(F.col("text"))
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= LEAST_SCORE))
