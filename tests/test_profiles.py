"""Profiles without reference SQL, checked against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning, profiling


def _density(values, grid, cut):
    v = np.array(values, float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    x = np.linspace(v.min() - cut * h, v.max() + cut * h, grid)
    z = (x[:, None] - v[None, :]) / h
    return x, np.exp(-0.5 * z * z).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))


def test_kernel_density_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.choice([rng.randint(0, 9), rng.gauss(50, 10)]))) for g in (0, 1) for _ in range(300)]
    rows += [(2, 5.0), (2, 5.0), (3, 1.0)]  # constant and single-value groups give no rows
    rows += [(1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = profiling.kernel_density(df, "v", by="g", grid=50, cut=3.0).collect()
    assert {r["g"] for r in got} == {0, 1}
    for g in (0, 1):
        xs, dens = _density([v for k, v in rows if k == g and v is not None], 50, 3.0)
        mine = sorted((r["Point"], r["x"], r["Density"]) for r in got if r["g"] == g)
        assert [p for p, _, _ in mine] == list(range(1, 51))
        assert np.allclose([x for _, x, _ in mine], xs, rtol=1e-12, atol=1e-9)
        assert np.allclose([d for _, _, d in mine], dens, rtol=1e-9, atol=1e-15)
        step = xs[1] - xs[0]
        assert sum(d for _, _, d in mine) * step == pytest.approx(1.0, abs=0.02)


def test_approximate_caps_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.expovariate(1 / 15000.0) for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(f"c{i}", v, v) for i, v in enumerate(values)],
                               "Customer_ID string, Account_Balance double, Avg_Monthly_Spend double")
    out = cleaning.approx_winsorize(df, ["Account_Balance", "Avg_Monthly_Spend"])
    known = sorted(v for v in values if v is not None)
    n = len(known)
    lo, hi = out.agg(F.min("Account_Balance"), F.max("Account_Balance")).first()
    for cap, p in ((lo, 0.01), (hi, 0.99)):
        rank = sum(1 for v in known if v <= cap)
        assert abs(rank - ((n - 1) * p + 1)) <= 0.001 * n + 1
    assert out.filter(F.col("Account_Balance").isNull()).count() == 50


def test_approximate_group_median_within_rank_error(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.uniform(20000, 250000) if rng.random() > 0.02 else None)
            for _ in range(15000)]
    df = spark.createDataFrame(rows, "Occupation string, Income double")
    got = {r["Occupation"]: r for r in cleaning.approx_group_median(df).collect()}
    for g in ("a", "b", None):
        known = sorted(v for k, v in rows if k == g and v is not None)
        r = got[g]
        assert r["Rows"] == sum(1 for k, _ in rows if k == g) and r["Known"] == len(known)
        rank = known.index(r["Median_Income"]) + 1
        assert abs(rank - (len(known) + 1) / 2) <= max(1, 0.001 * len(known)) + 1


def test_correlations_pair_rows_by_their_known_values(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(1e6, 1.0, (400, 4)) + rng.normal(size=(400, 1))
    values[rng.random((400, 4)) < 0.3] = np.nan
    values[:, 3] = np.where(np.isnan(values[:, 0]), values[:, 3], 7.0)  # constant wherever a is known
    df = spark.createDataFrame(values.tolist(), "a double, b double, c double, d double").repartition(3)
    found = {(r["Column_X"], r["Column_Y"]): r["Correlation"] for r in profiling.correlation_matrix(df).collect()}
    assert len(found) == 16 and found["a", "d"] is None and found["d", "a"] is None and found["d", "d"] == 1.0
    for i, j in ((0, 1), (0, 2), (1, 2), (1, 3), (2, 3)):
        pair = values[~np.isnan(values[:, [i, j]]).any(axis=1)][:, [i, j]]
        x, y = "abcd"[i], "abcd"[j]
        assert found[x, y] == found[y, x] == pytest.approx(np.corrcoef(pair.T)[0, 1], rel=1e-9)
    empty = profiling.correlation_matrix(df.limit(0)).collect()
    assert len(empty) == 16 and all(r["Correlation"] is None for r in empty)
