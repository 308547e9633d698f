"""Toxicity by a weighted finite-state grammar of hostile clauses.

A text is read as clauses of symbols: insults, threats, targets, negations and words of reported speech.
Three small transducers are composed into one machine that rewrites every insult or threat by how it
is meant: denied ("not an idiot"), quoted ("he said ... idiot"), aimed ("you idiot") or plain. The
score weighs these readings of whole clauses; a word alone decides nothing.

Labelled texts teach two things: which further words serve as insults, and what each reading weighs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import bound_batches, fold, table
from riskframe.llm.words import WordHasher, text_blocks

FOLDS = 5
#: At most this many labelled texts teach the grammar its weights and words.
SAMPLE = 10_000
#: The summed word weights of a reading count up to here, so that no text is toxic for its length alone.
MOST_WEIGHT = 3
#: A learned word follows this many different words in toxic texts, so that copies of one text count once; a stem twice as many.
LEAST_NEIGHBOURS = 4
#: Letters of the stems that are learned beside whole words; a stem is written with a star.
STEMS = (4, 5, 6)
REJECTED_FROM = 0.5

#: Starting lexicon of each symbol: English, German, French and Spanish.
LEXICON = {
    "insult": """idiot idiots moron morons stupid dumb imbecile fool loser losers pathetic worthless trash scum
        garbage clown disgusting filthy vermin pig bastard bitch asshole bullshit fuck fucking shit retard
        trottel dummkopf arschloch abschaum hurensohn depp scheisse connard connasse abruti salaud salope
        ordure merde pendejo estupido estúpido imbécil cabron cabrón puta mierda basura""",
    "threat": """kill killed murder stab strangle slaughter hang shoot rape töten umbringen erschlagen tuer
        égorger matar asesinar""",
    "target": """you your yours yourself he she they them him her du dich dir dein ihr euch sie tu toi ton vous
        votre ils elles tú te usted ustedes vosotros ellos ellas""",
    "negation": """not no never nobody don doesn didn isn aren wasn won nicht kein keine nie pas jamais aucun
        nunca tampoco ningún""",
    "report": """said says say called calls wrote claimed claims quoted reported told sagte schrieb nannte dit
        écrit appelé dijo escribió llamó""",
}
#: Readings of a clause, with the weights that hold until labels say otherwise, and the bias.
READINGS = {
    "plain insult": 2.5, "aimed insult": 3.0, "quoted insult": 1.0, "denied insult": 0.5,
    "plain threat": 0.3, "aimed threat": 2.5, "quoted threat": 0.3, "denied threat": 0.0,
}
BIAS = -3.0

_WORD_ENDS = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".;!?\n"))
#: Signs beyond ASCII that end a clause, and all others that are not letters.
_WIDE_CLAUSE_ENDS = "[\u2026\u203c\u2047-\u2049\u2028\u2029\u0085\u037e\u061b\u061f\u06d4\u0964\u0965\u3002\uff01\uff0e\uff1b\uff1f\uff61]"
_WIDE_SIGNS = r"[^\p{L}\x00-\x7f]+"


def plain_signs(texts: pa.Array) -> pa.Array:
    """Lower-case texts in which every sign beyond ASCII that is not a letter is a full stop or a space."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()))
    return pc.replace_substring_regex(pc.replace_substring_regex(lower, _WIDE_CLAUSE_ENDS, "."), _WIDE_SIGNS, " ")


@dataclass
class Transducer:
    """A machine from symbols to symbols. Where it has no move it stays put and copies the symbol."""

    moves: dict[tuple[int | tuple, str], tuple[int | tuple, str]] = field(default_factory=dict)
    start: int | tuple = 0

    def step(self, state: int | tuple, symbol: str) -> tuple[int | tuple, str]:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, after: Transducer, alphabet: Iterable[str]) -> Transducer:
        """The composition: what this machine writes is what `after` reads."""
        alphabet, start = list(alphabet), (self.start, after.start)
        moves, open_states, seen = {}, [start], {start}
        while open_states:
            state = open_states.pop()
            for symbol in alphabet:
                left, between = self.step(state[0], symbol)
                right, written = after.step(state[1], between)
                moves[state, symbol] = (left, right), written
                if (left, right) not in seen:
                    seen.add((left, right))
                    open_states.append((left, right))
        return Transducer(moves, start)

    def read(self, symbols: Iterable[str]) -> Iterator[str]:
        state = self.start
        for symbol in symbols:
            state, written = self.step(state, symbol)
            yield written


HOSTILE = ("insult", "threat")
#: After a negation, or after a word of reporting, the clause's hostile words are denied or quoted.
DENYING = Transducer({(0, "negation"): (1, "negation"), **{(1, h): (0, f"denied {h}") for h in HOSTILE}})
QUOTING = Transducer({(0, "report"): (1, "report"), **{(1, h): (1, f"quoted {h}") for h in HOSTILE}})
#: A target before a hostile word aims it; one after a plain hostile word (state 2 or 3) aims it late.
AIMING = Transducer({
    (0, "target"): (1, "target"), **{(1, h): (1, f"aimed {h}") for h in HOSTILE},
    **{(0, h): (2 + k, f"plain {h}") for k, h in enumerate(HOSTILE)},
    **{(2 + k, "target"): (1, f"aimed {h}") for k, h in enumerate(HOSTILE)},
    **{(2 + k, h): (2 + j, f"plain {h}") for k in range(2) for j, h in enumerate(HOSTILE)},
})
GRAMMAR = DENYING.then(QUOTING, LEXICON).then(AIMING, LEXICON)


@dataclass
class ToxicityModel:
    """Word weights of the lexicon and the weight of each reading."""

    lexicon: dict[str, tuple[str, float]]
    weights: np.ndarray = field(default_factory=lambda: np.array([*READINGS.values(), BIAS]))

    def __post_init__(self) -> None:
        hasher = WordHasher(_WORD_ENDS)
        entries = []
        for word, (symbol, weight) in self.lexicon.items():
            raw = np.frombuffer(word.rstrip("*").encode(), np.uint8)
            entries.append((int(hasher(raw, np.array([len(raw)]))[0][0]), symbol, weight, len(raw) * word.endswith("*")))
        entries.sort()
        self._hashes = np.array([e[0] for e in entries], np.uint64)
        self._entries = entries
        self._stems = np.array([e[3] for e in entries])  # bytes of a stem, 0 for a whole word
        self._hostile = np.array([e[1] in HOSTILE for e in entries])

    def readings(self, texts: pa.Array) -> np.ndarray:
        """For each whole text, the summed word weights of each reading (at most MOST_WEIGHT) and a constant."""
        out = np.zeros((len(texts), len(READINGS) + 1))
        out[:, -1] = 1
        column = {name: k for k, name in enumerate(READINGS)}
        hasher = WordHasher(_WORD_ENDS)
        for first, _, data, ends in text_blocks(plain_signs(texts)):
            words, starts, stops = hasher.spans(data, ends)
            if not len(words):
                continue
            entry = np.full(len(words), -1)
            for length in np.unique(self._stems)[::-1]:  # the whole word has the last say, before it the longest stem
                open_ = np.flatnonzero((entry < 0) & (stops - starts > length)) if length else np.arange(len(words))
                hashes = hasher.hashes(starts[open_], starts[open_] + length) if length else words
                at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
                hit = (self._hashes[at] == hashes) & (self._stems[at] == length)
                entry[open_[hit]] = at[hit]
            known = np.flatnonzero(entry >= 0)
            at, starts = entry[known], starts[known]
            text = np.searchsorted(ends, starts, side="right")
            clause = np.searchsorted(np.flatnonzero(_CLAUSE_ENDS[data]), starts) + text  # a new text starts a new clause
            hostile = np.unique(clause[self._hostile[at]])
            clauses: dict[tuple[int, int], list] = defaultdict(list)
            for k in np.flatnonzero(np.isin(clause, hostile)).tolist():
                clauses[int(text[k]), int(clause[k])].append(self._entries[at[k]])
            for (row, _), entries in clauses.items():
                weight = 0.0
                for (_, symbol, own, _), reading in zip(entries, GRAMMAR.read(e[1] for e in entries), strict=True):
                    weight = own if symbol in HOSTILE else weight
                    if reading in column:
                        out[first + row, column[reading]] += weight
        out[:, :-1] = np.minimum(out[:, :-1], MOST_WEIGHT)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.readings(texts) @ self.weights, -30, 30)))


def fitted(x: np.ndarray, y: np.ndarray, prior: np.ndarray, pull: float = 1.0, steps: int = 100) -> np.ndarray:
    """Logistic regression by Newton steps, pulled towards the prior weights; no weight moves by more than 1 a step, as whole steps can diverge."""
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), gradient)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return w


def learned_lexicon(labelled: DataFrame) -> dict[str, tuple[str, float]]:
    """The starting lexicon with weights from the labels, and further words and stems that mark toxic texts.

    A word's evidence is in how many different words it follows in toxic and in other texts.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = (
        labelled.select("toxic", words.alias("word")).withColumn("before", F.concat(F.array(F.lit("")), "word"))
        .select("toxic", F.explode(F.arrays_zip("word", "before")).alias("pair"))
        .filter("pair.word is not null")
        .select("toxic", "pair.before", F.explode(F.array_distinct(F.array(
            "pair.word", *(F.when(F.length("pair.word") > n, F.concat(F.substring("pair.word", 1, n), F.lit("*"))) for n in STEMS)))).alias("word"))
        .filter("word is not null")
    )
    evidence = pairs.distinct().groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
    totals = evidence.agg(F.sum("toxic"), F.sum("other")).first()
    toxic, other = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    given = {w: symbol for symbol, words_ in LEXICON.items() for w in words_.split()}
    ratio = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    marked = evidence.withColumn("ratio", ratio)
    found = marked.filter((F.col("toxic") >= F.when(F.col("word").endswith("*"), 2 * LEAST_NEIGHBOURS).otherwise(LEAST_NEIGHBOURS)) & (F.col("ratio") >= 3)).collect()  # as many as the sample shows
    seen = {r["word"]: r for r in marked.filter(F.col("word").isin([w for w, s in given.items() if s in HOSTILE])).collect()}
    lexicon = {r["word"]: ("insult", min(1.5, r["ratio"] / 4)) for r in found if r["word"] not in given}
    for word, symbol in given.items():
        r = seen.get(word)
        lexicon[word] = symbol, float(np.clip((np.log((r["toxic"] + 1) / toxic) - np.log((r["other"] + 0.5) / other)) / 4, 0.1, 1.5)) if r else 1.0
    return lexicon


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of docs (doc_id, text) whose labels (doc_id, toxic) are given.

    At most `sample` labels are used, the first by a hash of doc_id. Without labels of both kinds the
    starting weights stay.
    """
    some = labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample).collect()
    spark = docs.sparkSession
    chosen = F.broadcast(spark.createDataFrame([(r["doc_id"], r["toxic"]) for r in some], "doc_id long, toxic int"))
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("text", "toxic")
    model = ToxicityModel(learned_lexicon(labelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.readings(batch.column("text")).tolist(), pa.list_(pa.float64())), batch.column("toxic")], ["x", "toxic"])

    rows = labelled.mapInArrow(features, "x array<double>, toxic int").groupBy("x", "toxic").count().collect()
    if len({r["toxic"] for r in rows}) == 2:
        x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])
        n = np.array([r["count"] for r in rows])
        model.weights = fitted(np.repeat(x, n, 0), np.repeat(y, n), model.weights)
    return model


def toxicity_of(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function giving each whole text's toxicity from 0 to 1; null and empty texts get the least."""
    bound_batches(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(fold("doc_id", FOLDS) != 0)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from the labels of four folds in five.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5), one row per row of the table.
    """
    docs = table(spark, data_dir, "documents")
    score = toxicity_of(train_toxicity_model(docs, training_labels(spark, data_dir)))
    return docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score as toxic; all columns of the others pass through unchanged."""
    score = toxicity_of(train_toxicity_model(docs, training_labels(spark, data_dir)))
    return docs.filter(score(F.col("text")) < REJECTED_FROM)
