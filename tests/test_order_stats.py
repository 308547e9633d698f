"""Exact ranks and quantiles agree with a brute-force computation."""

from __future__ import annotations

import bisect
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import order_stats
from riskframe.operators.order_stats import exact_quantiles, percent_rank_column


def _interp(values, p):
    v = sorted(values)
    n = len(v)
    h = (n - 1) * p + 1
    lo = int(np.floor(h))
    hi = min(lo + 1, n)
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


@pytest.fixture(scope="module")
def sample(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "b", None, "c"]) if i % 10 else "hot"
        v = rng.choice([None, float(rng.randint(0, 50)), rng.random() * 1000.0])
        rows.append((i, g, v))
    rows.append((3000, "only_null", None))
    return spark.createDataFrame(rows, "id long, g string, v double")


@pytest.mark.parametrize("per_bucket", [10**9, 97, 5])
def test_grouped_quantiles_match_brute_force(spark, sample, per_bucket):
    probs = [0.01, 0.25, 0.5, 0.99]
    got = {
        r["g"]: r
        for r in exact_quantiles(sample, "v", probs, by=["g"], rows_per_bucket=per_bucket).collect()
    }
    rows = sample.collect()
    groups = {r["g"] for r in rows}
    for g in groups:
        known = [r["v"] for r in rows if r["g"] == g and r["v"] is not None]
        if not known:
            assert g not in got
            continue
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(_interp(known, p), rel=1e-12, abs=1e-12)
        assert got[g]["_count"] == len(known)


@pytest.mark.parametrize("per_bucket", [10**9, 50])
def test_percent_rank_matches_window(spark, sample, per_bucket):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ours = percent_rank_column(sample, "v", rows_per_bucket=per_bucket)
    ref = sample.withColumn("ref", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    joined = ours.join(ref.select("id", "ref"), "id")
    bad = joined.filter(F.abs(F.col("_percent_rank") - F.col("ref")) > 1e-12).count()
    assert bad == 0
    assert joined.count() == sample.count()


def test_quantiles_do_not_depend_on_the_bucket_size(spark, sample):
    found = [
        {tuple(r) for r in exact_quantiles(sample, "v", [0.01, 0.5, 0.99], by=["g"], rows_per_bucket=size).collect()}
        for size in (10**9, 200, 7)
    ]
    assert found[0] == found[1] == found[2]


@pytest.mark.parametrize("per_bucket", [10**9, 1])
def test_quantiles_of_small_example(spark, per_bucket):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "v double")
    row = exact_quantiles(df, "v", [0.01, 0.99], rows_per_bucket=per_bucket).collect()[0]
    assert row["q0"] == pytest.approx(1.04)
    assert row["q1"] == pytest.approx(96.16)


def test_quantiles_of_large_columns_rank_few_values(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=20_000), np.full(5_000, 0.25), rng.integers(0, 3, 5_000), [np.inf, -np.inf]])
    rows = spark.createDataFrame([(float(v), float(-v)) for v in x] + [(None, None)] * 900, "v double, w double")
    ranked, rank_values = [], order_stats.rank_values
    monkeypatch.setattr(order_stats, "ROWS_TO_BRACKET", 5_000, raising=False)
    monkeypatch.setattr(order_stats, "rank_values", lambda df, *a, **k: ranked.append(df.distinct().count()) or rank_values(df, *a, **k))
    found = order_stats.quantile_values(rows, {"v": [0.01, 0.5, 0.52, 0.99], "w": [0.3]})
    assert found["v"] == pytest.approx([_interp(x, p) for p in (0.01, 0.5, 0.52, 0.99)], rel=1e-12)
    assert found["w"] == pytest.approx([_interp(-x, 0.3)], rel=1e-12)
    assert ranked[0] < 1_000


def test_ranges_of_many_edges_match_a_direct_search(spark):
    edges = [-math.inf, *(i / 8 for i in range(-2000, 2000)), math.inf]
    values = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.125, 0.1, -250.0, -251.0, 249.875, 1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = order_stats.with_ranges(rows, {"v": edges}).collect()
    expected = [None if v is None else len(edges) if math.isnan(v) else bisect.bisect_right(edges, v) for v in values]
    # SQL places NaN above every edge, infinity included.
    assert [r["_range_v"] for r in found] == expected


def test_many_quantiles_of_a_large_column_are_exact(spark):
    n, probs = 300_000, [i / 64 for i in range(1, 64)]
    u = F.xxhash64("id") / F.lit(2.0**63)
    rows = spark.range(n).select(F.when(F.col("id") % 3 == 0, 0.25).otherwise(u).alias("v"), (u * u * u).alias("w"))
    found = order_stats.quantile_values(rows, {"v": probs, "w": probs})
    for column, values in rows.toPandas().items():
        assert found[column] == pytest.approx(np.quantile(values, probs), rel=1e-12, abs=1e-15)
