"""Operators that learn, judged on held-out rows, and whole results against plain computations."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import embeddings, fingerprints, language, packing, sharding, tokens, toxicity

from ..conftest import data_root


WORDS = [a + b + c for a in "bacodefi" for b in "lamenor" for c in "tu"]


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def test_toxic_documents_are_found_on_held_out_labels(spark, mid):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{mid}/labels.parquet").collect()}
    rows = toxicity.score_toxicity(spark, mid).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    judged = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    toxic, clean = ([p for t, p in judged if t == kind] for kind in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic) > 0 and sum(clean) <= 0.05 * len(clean)


def test_toxicity_learns_words_from_labels(spark):
    # made up: "zork" is an insult that only the labels know, "plim" a harmless word in the same places
    texts = [f"you are a {'zork' if i % 2 else 'plim'} {a} and {'zork' if i % 2 else 'plim'} {b}" for i, (a, b) in enumerate(zip(WORDS, WORDS[::-1], strict=True))]
    texts += [f"{w} zork" if i % 2 else f"{w} plim" for i, w in enumerate(WORDS)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    unkind, kind = model.score(pa.array(["you are a zork", "you are a plim"]))
    assert "zork" in model.lexicon and "plim" not in model.lexicon and unkind > 0.5 > kind


def test_languages_of_held_out_documents(spark, mid):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid}/documents.parquet").select("doc_id", "lang").collect()}
    judged = [(known[r["doc_id"]], r["lang_pred"]) for r in language.identify_languages(spark, mid).collect() if r["held_out"] and r["lang_pred"] != "und" and known[r["doc_id"]]]
    assert len(judged) > 100 and sum(a == b for a, b in judged) >= 0.98 * len(judged)


def test_encoded_and_decoded_digests(spark, mid):
    tool = tokens.Encoder(tokens.tokenizer_file("byte_bpe_50k.json")).tokenizer
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{mid}/documents.parquet").collect()}
    found = tokens.encode_documents(spark, mid).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = tool.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = tool.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_edited_texts_and_likeness(spark, mid):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{mid}/documents.parquet").collect()}
    order = sorted(texts)
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(spark, mid).collect()}
    assert sorted(found) == order

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    errors = []
    for one, after in zip(order, [*order[1:], order[0]], strict=True):
        text, quarter = texts[one], len(texts[one]) // 4
        edited = text[: len(text) - quarter] + texts[after][:quarter]
        assert found[one]["n_chars"] == len(text) and found[one]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        errors.append(found[one]["near_edited"] - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.mean(np.abs(errors)) < 0.1


def test_sketches_merge_and_show_containment(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words), " ".join(words[:300]), " ".join([*words[2996:], *(f"v{i}" for i in range(900))])]
    both = f"{texts[0]} x {texts[2]}"
    made = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, both])], "id int, text string").select("id", fingerprints.sketch(F.col("text")).alias("kept")).collect()
    row = spark.createDataFrame([tuple(r["kept"] for r in sorted(made))], "a array<long>, b array<long>, c array<long>, both array<long>").checkpoint()
    a, b, c = map(F.col, "abc")
    joined = row.withColumn("joined", fingerprints.merged(a, c)).checkpoint()
    found = joined.select(
        fingerprints.containment(b, a), fingerprints.containment(a, b), fingerprints.containment(c, a), fingerprints.likeness(F.col("joined"), F.col("both"))).first()
    assert found[0] == 1 and found[1] < 0.3 and found[2] < 0.1 and found[3] > 0.9


def test_a_place_follows_from_the_row_number_alone(spark):
    n, seed = 1000, 5
    passes = sharding.longest_walk(spark, n, seed)
    alone = {i: spark.range(i, i + 1).select(sharding.permuted(F.col("id"), n, passes, seed)).first()[0] for i in (0, 17, 999)}
    everything = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, passes, seed)).collect()]
    assert sorted(everything) == list(range(n)) and all(everything[i] == place for i, place in alone.items())


def test_a_crowd_of_close_vectors_has_exact_link_counts(spark):
    # made up: different vectors around one centre, most pairs close enough to link
    rng = np.random.default_rng(6)
    x = rng.standard_normal(12) * 2 + 0.45 * rng.standard_normal((1200, 12))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_embeddings(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    exact = (unit @ unit.T >= embeddings.COSINE).sum(1) - 1
    mine = np.array([found[i] for i in range(len(x))])
    assert exact.mean() > 100 and (mine <= exact).all() and mine.sum() >= 0.998 * exact.sum()


def test_sequences_are_full_or_a_power_of_two_long(spark, mid):
    sizes = [r[1] for r in packing.pack_documents(spark, mid).groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert all(n == packing.WINDOW or n & (n - 1) == 0 for n in sizes) and sizes.count(packing.WINDOW) > 0.9 * len(sizes)


def test_the_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, mid, tmp_path):
    rows = spark.read.parquet(f"{mid}/documents.parquet")
    text = rows.filter("length(text) > 500 and lang = 'en'").orderBy("doc_id").first()["text"]
    # made up: a hostile document, a text without letters and two copies
    added = [(10**9, "You idiot, you pathetic worthless loser. You are a stupid moron."), (10**9 + 1, "12 34 !!"), (10**9 + 2, text), (10**9 + 3, text + " end")]
    extra = spark.createDataFrame([(i, t, None, None, None) for i, t in added], rows.schema)
    rows.unionByName(extra).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{mid}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r[0] for r in pieces.select("doc_id").distinct().collect()}
    assert not kept & {i for i, _ in added} and len(kept) > 0.6 * rows.count()
    assert pieces.filter(F.octet_length("ids") != 4 * F.col("length")).count() == 0
