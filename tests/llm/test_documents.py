"""Text operators on small made-up rows: nulls, blanks, repeated rows, ties, long texts, extra columns."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from riskframe.llm import fingerprints, language, packing, scoring, sharding, similarity, tokens, toxicity

WORDS = [a + b for a in "bacodefigu" for b in "lamenor"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, score double"


def rows():
    """Made up: plain texts, exact and near copies, a null, blanks and one long text."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    texts += [texts[0], texts[0], " ".join([*near, "end"]), None, "", "  \n", "one", "one", "x " * 20_000]
    return [(i, t, "en", None, None, 1, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_brute_force(docs, none):
    sets = {}
    for i, text, *_ in rows():
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert similarity.similar_documents(none).count() == 0


def test_packing_places_every_token_once(docs, none):
    definition = tokens.tokenizer_file("word_bpe_49k.json")
    direct = tokens.Encoder(definition).tokenizer
    pieces = packing.pack_texts(docs, definition).toPandas().sort_values(["doc_id", "start"])
    for i, text, *_ in rows():
        own = pieces[pieces.doc_id == i]
        ids = np.frombuffer(b"".join(own.ids), np.uint32).tolist()
        assert ids == [*direct.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    ordered = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert ordered.length.sum().max() <= packing.WINDOW
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in ordered)
    assert packing.pack_texts(none, definition).count() == 0


def test_least_squares_is_non_negative_and_exact_where_it_can_be():
    a = np.array([[2.0, 0, 1], [0, 2, 1]])
    x = packing.non_negative_least_squares(a, np.array([4.0, 6.0]))
    assert (x >= 0).all() and np.allclose(a @ x, [4, 6])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_direct_encoding(name):
    tool, rng = tokens.Encoder(tokens.tokenizer_file(name)), random.Random(2)
    odd = ["", "a   b", "x\n\n\ny ", "a　 b<|endoftext|>c", "é" * 3000, "don't. STOP's, 3.14"]
    odd += ["".join(rng.choice("ab  \n\t.,'s<|endoftext|>é1") for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    for text, ids in zip(odd, tool.encode(odd), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == tool.tokenizer.encode(text, add_special_tokens=False).ids


def test_rare_characters_and_long_runs_encode_as_before():
    # made up: characters up to U+3FFFF beside a letter, a digit and a sign, and runs without any boundary
    tool = tokens.Encoder(tokens.tokenizer_file("byte_bpe_50k.json"))
    signs = [chr(c) for c in range(0, 0x40000, 13) if not 0xD800 <= c < 0xE000]
    odd = ["".join(f"a{c}a1{c}1!{c}! {c}{c}" for c in signs[k : k + 500]) for k in range(0, len(signs), 500)]
    odd += [" " * 1_200_000 + "x", "\n" * 150_000, "ab" * 40_000]
    for text, ids in zip(odd, tool.encode(odd), strict=True):
        assert ids == np.array(tool.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


def test_only_plain_byte_level_tokenizers_have_ranks():
    plain = tokens.tokenizer_file("byte_bpe_50k.json")
    assert tokens.ranked_encoding(plain) and tokens.ranked_encoding(tokens.tokenizer_file("word_bpe_49k.json")) is None
    assert tokens.ranked_encoding(plain.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true')) is None


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decoding_equals_the_tokenizers_own(name):
    # made up: special tokens, accents, emoji and control characters; some ids are cut off inside a character
    tool, rng = tokens.Encoder(tokens.tokenizer_file(name)), random.Random(3)
    odd = ["", "a   b", "<|endoftext|>x <|endoftext|>", "\0\x1c\x7f\xad\xa0", "é😀漢字 naïve\r\n"]
    odd += ["".join(rng.choice("ab \n\t.,é😀漢ж\xad") for _ in range(200)) for _ in range(40)]
    for ids in tool.encode(odd):
        for part in (ids, ids[4:], ids[:-4], ids[8:-8]):
            assert tool.decode(part) == tool.tokenizer.decode(np.frombuffer(part, np.uint32).tolist(), skip_special_tokens=False)


def test_shards_are_a_permutation(docs, none):
    found = sharding.shuffled_shards(docs, "doc_id", ["text"], shards=4).toPandas()
    assert sorted(found.position) == list(range(len(rows())))
    sizes = found.groupby("shard").slot.agg(["count", "max"])
    assert (sizes["max"] == sizes["count"] - 1).all() and sizes["count"].max() - sizes["count"].min() <= 1
    assert sharding.shuffled_shards(none, "doc_id", ["text"]).count() == 0


def test_sketches_estimate_similarity(docs):
    from pyspark.sql import functions as F

    kept = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.sketch(F.coalesce("text", F.lit("")))).collect()}
    assert kept[0] == kept[12] and kept[15] == kept[16] and kept[0] != kept[1]


def test_language_of_unlettered_texts(spark):
    # made up: two alphabets stand for two languages
    train = [(i, ("abc bca " if i % 2 else "xyz zyx ") * 9, "aa" if i % 2 else "xx") for i in range(40)]
    model = language.train_language_model(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("cab cab bca", "zyx xyz", None, "", "12 !?")] == ["aa", "xx", "und", "und", "und"]
    nothing = language.train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict("abc") == ("und", 0.0)


def test_grammar_reads_clauses():
    def read(text):
        return list(toxicity.GRAMMAR.read(text.split()))[-1]

    assert read("target insult") == "aimed insult" and read("insult target") == "aimed insult"
    assert read("negation insult") == "denied insult" and read("report threat") == "quoted threat"


def test_toxicity_with_and_without_labels(spark, docs):
    # made up: insults that the grammar should tell from their denial
    texts = pa.array(["you idiot, you pathetic loser", "a fine day", None, "", "he is not an idiot"])
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    score = model.score(texts)
    assert score[0] >= 0.5 > score[1:].max() and ((0 <= score) & (score <= 1)).all()


def test_language_model_base_is_exact(docs, none):
    found = scoring.score_texts(docs, docs).toPandas().set_index("doc_id")
    words = {i: [*(t or "").split(), None] for i, t, *_ in rows()}
    everything = [w for ws in words.values() for w in ws]
    total, kinds = len(everything), len(set(everything))
    for i in (0, 15, 18):
        expected = sum(np.log10((everything.count(w) + 1) / (total + kinds + 1)) for w in words[i])
        assert found.base_score[i] == pytest.approx(expected) and found.n_tokens[i] == found.n_known[i] == len(words[i])
    assert (found.score < 0).all() and (found.train_tokens == total).all()
    assert scoring.score_texts(none, none).count() == 0


def test_pipeline_ends_with_token_ids(spark, docs):
    direct = tokens.Encoder(tokens.tokenizer_file("word_bpe_49k.json")).tokenizer
    found = corpus_pipeline.pack(spark, docs.filter("doc_id = 3"), "").toPandas().sort_values("start")
    ids = np.frombuffer(b"".join(found.ids), np.uint32).tolist()
    assert ids == [*direct.encode(rows()[3][1], add_special_tokens=False).ids, packing.END_ID]


def test_unlabelled_documents_with_letters_stay(spark):
    texts = spark.createDataFrame([(i, t, None) for i, t in enumerate(["abc", "été", "12 !?", "", None] * 4)], "doc_id long, text string, lang string")
    assert [r["text"] for r in language.keep_known_languages(spark, texts, "").orderBy("doc_id").collect()] == ["abc", "été"] * 4


def test_one_row_of_each_group_of_copies_stays(spark):
    # made up: a row delivered twice, copies without a doc_id, and a doc_id that two different texts share
    a, b, c, d = (" ".join(WORDS[k : k + 9]) for k in (0, 9, 18, 27))
    given = [(1, a), (1, a), (None, b), (None, b), (2, c), (5, c), (5, d), (7, None), (7, None)]
    found = similarity.keep_one_of_each(spark, spark.createDataFrame(given, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, a), (None, b), (2, c), (5, d), (7, None), (7, None)], key=str)


def test_insults_beside_typographic_signs_and_in_capitals():
    # made up: insults after curly quotes, before an ellipsis, between no-break spaces, and with accented or Cyrillic capitals
    model = toxicity.ToxicityModel({**{w: (s, 1.0) for s, words in toxicity.LEXICON.items() for w in words.split()}, "дурак": ("insult", 1.0)})
    pairs = [("you \u201cidiot\u201d", 'you "idiot"'), ("you idiot\u2026 fine", "you idiot. fine"), ("you\u00a0idiot\u00a0there", "you idiot there"),
             ("t\u00fa IMB\u00c9CIL", "t\u00fa imb\u00e9cil"), ("you \u0414\u0423\u0420\u0410\u041a", "you \u0434\u0443\u0440\u0430\u043a"), ("not\u2026 idiot", "not. idiot")]
    odd, plain = (model.readings(pa.array(side)) for side in zip(*pairs, strict=True))
    assert (odd == plain).all() and (plain[:, :-1].sum(1) > 0).all()


def test_infrequent_words_depend_on_their_context(spark):
    # made up: 300 more frequent words, and two equally frequent ones of equal ending that follow different words
    texts = [" ".join(f"{a}{b}" for a in WORDS[:30] for b in "bcdfghjklm")] * 80 + ["left", "right"] * 40 + ["left moving", "right walking"] * 60
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(["left moving", "left walking", "right walking", "right moving"])), "doc_id long, text string")
    score = scoring.score_texts(asked, training).toPandas().set_index("doc_id").score
    assert score[0] > score[1] + 0.3 and score[2] > score[3] + 0.3


def test_probabilities_of_all_words_after_one_context_sum_to_one(spark, docs):
    from pyspark.sql import functions as F

    from riskframe.llm.common import Stage

    known = sorted({w for _, t, *_ in rows() for w in (t or "").split()} | {f"rare{i}" for i in range(400)})
    training = docs.select("text").unionByName(spark.createDataFrame([(" ".join(known),)], "text string"))  # more words than have outputs of their own
    counts = scoring.word_counts(training)
    model, least = scoring.train_language_model(training, counts)
    assert len(model.top) == scoring.WORDS < len(known) == len(model.words) - 1
    asked = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string").withColumn("scored", F.lit(True)).withColumn("learned", F.lit(False))
    texts = asked.unionByName(training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(False).alias("scored"), F.lit(True).alias("learned")))
    found = scoring.score_with(model, least, counts, texts, Stage(spark, "scoring")).toPandas().set_index("doc_id").score.sort_index()

    _, tokens_, kinds, ends = next(scoring._tokens(pa.array(known), scoring.WordHasher()))
    after = model.log_probabilities(np.zeros(len(known), int), model.contexts(tokens_, kinds, ends)[1::2])  # the end after each word
    start = np.zeros((len(model.share), scoring.CONTEXT), int)
    units = np.exp(model.log_probabilities(np.arange(len(model.share)), start))
    unseen = (units[1 + len(model.top) :] / model.class_sizes).sum()
    assert np.exp(found.to_numpy() * np.log(10) - after).sum() + units[0] + unseen == pytest.approx(1, abs=1e-4)
