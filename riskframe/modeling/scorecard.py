"""A default model kept as plain numbers, so that it can score any table of loans.

Fitting yields the medians that stand in for missing values, the scaling and the weights.  Scoring is then
one column expression: no second look at the training rows and no model object on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.features import debt_to_income
from riskframe.functions.numeric import sigmoid
from riskframe.operators.modelprep import scaling
from riskframe.operators.order_stats import quantile_values
from riskframe.schema import DEFAULT_FEATURES

RATIO = "Debt_to_Income_Ratio"
INPUTS = [c for c in DEFAULT_FEATURES if c != RATIO]


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic default model.

    ``constant`` is the probability of every loan when the training labels all agreed; it is null, and so
    is every probability, after training without rows.
    """

    medians: dict[str, float]
    scales: dict[str, tuple[float, float]]
    weights: dict[str, float] | None
    intercept: float = 0.0
    constant: float | None = None

    def filled(self, loans: DataFrame) -> DataFrame:
        """``loans`` with missing inputs at the training median (0 without one) and the ratio that follows from them."""
        known = loans.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])) for c in INPUTS})
        return known.withColumn(RATIO, debt_to_income())

    def probability(self) -> Column:
        """Probability of default of a row with all features present."""
        if self.weights is None:
            return F.lit(self.constant).cast("double")
        z = F.lit(self.intercept)
        for c, weight in self.weights.items():
            mean, deviation = self.scales[c]
            z = z + F.lit(weight) * ((F.col(c) - F.lit(mean)) / F.lit(deviation))
        return sigmoid(z)

    def score(self, loans: DataFrame) -> DataFrame:
        """``loans`` with its inputs filled and a Default_Probability."""
        return self.filled(loans).withColumn("Default_Probability", self.probability())


def _polished(rows: DataFrame, start: np.ndarray, steps: int = 3) -> np.ndarray:
    """Newton steps on 0.5 |w|^2 + sum of log-loss from a point near its optimum; each is one aggregate over the rows."""
    size, w = len(start), start
    x = [F.lit(1.0), *(F.col(f"_x{i}") for i in range(size - 1))]
    penalty = np.diag([0.0] + [1.0] * (size - 1))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(steps):
        p = sigmoid(sum((F.lit(float(w[i])) * x[i] for i in range(1, size)), F.lit(float(w[0]))))
        held = rows.withColumn("_p", p)
        left, curve = F.col("_p") - F.col("_label"), F.col("_p") * (1 - F.col("_p"))
        sums = held.agg(*[F.sum(left * x[i]) for i in range(size)], *[F.sum(curve * x[i] * x[j]) for i, j in pairs]).first()
        hessian = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[size:], strict=True):
            hessian[i, j] = hessian[j, i] = value
        w = w - np.linalg.solve(hessian + penalty, np.array(sums[:size]) + penalty @ w)
    return w


def fit_scorecard(rows: DataFrame, label: str, keep_ratio: bool = False) -> Scorecard:
    """Fit the L2 logistic regression (C = 1) of ``label`` on the standardized default features of all ``rows``.

    Missing inputs take the median of the known values.  The debt-to-income ratio is computed from the filled
    inputs, or kept as it stands with ``keep_ratio``.  A feature that is constant has no weight.
    """
    medians = {c: v or 0.0 for c, (v,) in quantile_values(rows, {c: [0.5] for c in INPUTS}).items()}
    card = Scorecard(medians, {}, None)
    held = card.filled(rows) if not keep_ratio else rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in INPUTS})
    scales = scaling(held, DEFAULT_FEATURES)
    ready = held.select(
        F.col(label).cast("double").alias("_label"),
        *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"_x{i}") for i, (c, (m, s)) in enumerate(scales.items())]).persist()
    try:
        classes = {r["_label"]: r["count"] for r in ready.groupBy("_label").count().collect()}
        if len(classes) < 2:
            return Scorecard(medians, scales, None, constant=next(iter(classes), None))
        names = [f"_x{i}" for i in range(len(DEFAULT_FEATURES))]
        vectors = VectorAssembler(inputCols=names, outputCol="_features").transform(ready)
        model = LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=1.0 / sum(classes.values()), standardization=False, maxIter=1000, tol=1e-9).fit(vectors)
        w = _polished(ready, np.array([model.intercept, *model.coefficients]))
    finally:
        ready.unpersist()
    return Scorecard(medians, scales, dict(zip(DEFAULT_FEATURES, map(float, w[1:]), strict=True)), float(w[0]))
