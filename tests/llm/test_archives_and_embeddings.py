"""Archive conversion and embedding links on small made-up rows."""

import math

import numpy as np
import pytest

from riskframe.llm import archives, embeddings


def test_both_arc_versions_convert(spark, tmp_path):
    # made up: one archive of each version, holding the same payload twice
    for version, fields in archives.HEADER_FIELDS.items():
        about = f"{version} 0 test\nfields\n"
        with open(tmp_path / f"v{version}.arc", "wb") as f:
            for url, block in (("filedesc://x", about.encode()), ("http://a/", b"HTTP/1.1 200 OK\r\nX-Record-Number: %s\r\n\r\nsame\r\n\r\n" % version.encode())):
                values = {"url": url, "date": "20200102030405", "length": str(len(block))}
                names = fields
                f.write(" ".join(values.get(n, "-") for n in names).encode() + b"\n" + block + b"\n")
    found = {r["number"]: r for r in archives.converted_captures(spark, str(tmp_path / "*.arc"), str(tmp_path / "warc")).collect()}
    assert [found[n]["record_type"] for n in (1, 2)] == ["revisit", "response"]
    assert found[1]["refers_to"] == 2 and found[1]["payload_bytes"] == 8
    assert archives.iso_date("20200102030405") == "2020-01-02T03:04:05Z"


def test_embedding_links(spark):
    near = [1.0, 0.1] + [0.0] * 6
    vectors = [
        (0, [1.0] + [0.0] * 7, 1), (1, near, 1), (2, near, 1), (3, near, 2), (4, near, None), (5, None, 1), (6, [0.0] * 8, 1),
        (7, [math.nan] * 8, 1), (8, [None] * 8, 1), (9, [0.0, 1.0] + [0.0] * 6, 1)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_embeddings(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), **{i: (0, i) for i in range(3, 10)}}
    assert embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_of_different_lengths_are_never_alike(spark):
    # made up: pairs of equal direction in each of three lengths, all of one label
    rng = np.random.default_rng(3)
    vectors = [(2 * i + k, (x * (1 + k)).tolist(), 1) for i, x in enumerate(rng.standard_normal(2 + i % 3) for i in range(60)) for k in range(2)]
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_embeddings(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in vectors]
    assert found == {i: sum(len(x) == len(y) and x @ y >= embeddings.COSINE for y in unit) - 1 for i, x in enumerate(unit)}


@pytest.mark.parametrize("point", [[0.1] * 8, [0.6] * 8, [1.2, 0.9] + [0.0] * 6])
def test_lattice_points_are_nearest(point):
    x = np.array([point])
    own = embeddings.nearest_lattice_points(x)
    others = own + embeddings.STEPS
    assert ((x - own) ** 2).sum() <= ((x - others) ** 2).sum(1).min() + 1e-9
