"""Filter audit, infilling and nearest neighbours against plain computations on small made-up rows."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import filter_audit, infilling, neighbours

DOCS = "doc_id long, text string, source string, score double"
LABELS = "doc_id long, quality int, toxic int, text string"


def audited_rows():
    """Made up: texts that fail different sets of filters, copies, a null, an empty text and a row delivered twice."""
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(230)]
    texts = [" ".join(plain), "short text", " ".join(plain[:90] * 4), " ".join(plain).upper(), " ".join(plain) + " | a", "SHORT $", None, ""]
    rows = [(i, texts[rng.randrange(len(texts))], rng.choice(["a", "b", None]), 0.5) for i in range(60)]
    return [*rows, rows[3], (None, texts[0], "a", 0.5)]


def test_audit_equals_applying_every_order(spark):
    rows = audited_rows()
    labels = [(i, i % 2, int(i % 7 == 0), "x") for i in range(0, 50)] + [(4, 1, 1, "x"), (None, 1, 1, "x")]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    least = {}
    for i, text, *_ in rows:
        least[text or ""] = min(least.get(text or "", math.inf), math.inf if i is None else i)
    failing = []
    for i, text, source, _ in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(filter_audit.SIGNS, text)), "E": i is not None and least[text] < i}
        mine = [label for label in labels if label[0] == i is not None]
        failing.append((source or "", {k for k, v in tests.items() if v}, any(m[1] == 1 for m in mine), any(m[2] == 1 for m in mine)))
    expected = {}
    for part in ("", "a", "b"):
        for order in itertools.permutations("ABCDE"):
            left = [r for r in failing if r[0] == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in everything) - len(gone), sum(r[1] == {name} for r in everything), sum(r[2] for r in gone), sum(r[3] for r in gone)]
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:9] for r in found} == expected
    totals = {}
    for (part, order, step), counts in expected.items():
        totals[part, order[step - 1]] = totals.get((part, order[step - 1]), 0) + counts[1]
    assert all(r["shapley"] == totals[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


def test_audit_of_nothing_is_empty(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("mask", range(1, 32))
def test_intervals_cover_every_order_once(mask):
    covered = sorted(r for _, first, end in filter_audit.removal_intervals(mask, 5) for r in range(first, end))
    assert covered == list(range(120))


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(1).integers(1, 9, 5000)
    lanes = infilling.SkipList(widths)
    assert [lanes.place(r) for r in range(5001)] == [0, *widths.cumsum().tolist()]
    assert infilling.SkipList(widths[:0]).place(0) == 0


def test_infilled_texts_can_be_restored(spark):
    # made up: blanks, letters of several bytes, marks in the text, near marks, a long text, repeated and null ids
    texts = ["one two  three\n", "  é\tßß 漢字 <P <S M>", "holds <M> already", "", None, " \n ", "word " * 30_000, "<", "<P<S<M"]
    rows = [(i, texts[i % len(texts)], "x", 0.5) for i in range(200)] + [(3, "repeated", "x", 0.5)] * 2 + [(None, "no id", "x", 0.5)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, DOCS), rearranged=90)
    found = made.withColumn("restored", infilling.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r["doc_id"]), r["restored"]) for r in found) == sorted((str(r[0]), r[1] or "") for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        units = [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", r["restored"])]
        assert r["n"] == len(units)
        if r["form"] == "plain":
            assert r["output"] == r["restored"] and r["prefix_chars"] is None
        else:
            assert {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= {0, *units}
            start, stop = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
            assert r["output"].endswith("<M>" + r["restored"][start:stop])
    assert infilling.fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, score double"


def exact_neighbours(rows, asked, count):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows}
    return {q: sorted((-float(unit[q] @ unit[i]), i) for i in unit if i != q)[:count] for q in asked}


def test_neighbours_reach_the_recall_promised(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.5 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(3000)]
    found = neighbours.nearest_vectors(spark.createDataFrame([(*r, 0.5) for r in rows], VECTORS), F.col("vec_id") % 20 == 0).collect()
    exact, hits = exact_neighbours(rows, range(0, 3000, 20), 5), 0
    mine = {q: [] for q in exact}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        mine[r["query_id"]].append((-r["score"], r["vec_id"]))
    for q, expected in exact.items():
        assert len(mine[q]) == 5 and mine[q] == sorted(mine[q])
        hits += len({i for _, i in mine[q]} & {i for _, i in expected})
    assert hits >= 0.9 * 5 * len(exact)


def test_neighbours_with_copies_and_unsound_vectors(spark):
    # made up: eight copies of one vector, and vectors that take no part
    copies = [(i, [3.0, 4.0]) for i in range(8)]
    sound = [*copies, (8, [4.0, 3.0]), (9, [-3.0, -4.0])]
    odd = [(10, None), (11, [0.0, 0.0]), (12, [math.nan, 1.0]), (13, [None, 1.0]), (14, []), (15, [1.0, 2.0, 3.0]), (None, [3.0, 4.0])]
    frame = spark.createDataFrame([(*r, 0.5) for r in [*sound, *odd]], VECTORS)
    found = neighbours.nearest_vectors(frame, F.lit(True)).collect()
    mine = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        mine.setdefault(r["query_id"], []).append(r["vec_id"])
    assert mine == {q: [i for _, i in sorted((round(s, 9), i) for s, i in e)] for q, e in exact_neighbours(sound, range(10), 5).items()}
    few = neighbours.nearest_vectors(frame.filter("vec_id in (0, 8, 9)"), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in sorted(few, key=lambda r: r["rank"])] == [8, 9]
    assert neighbours.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_large_leaves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(4).tolist()) for i in range(120)]
    found = neighbours.nearest_vectors(spark.createDataFrame([(*r, 0.5) for r in rows], VECTORS.replace("float", "double")), F.lit(True)).collect()
    exact = exact_neighbours(rows, range(120), 5)
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(q, i) for q, e in exact.items() for _, i in e}
