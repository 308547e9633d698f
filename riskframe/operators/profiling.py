"""Distribution profiles: histogram, kernel density, grids, correlations, box stats.

Each profile is a small result computed by distributed aggregation: value
counts are combined map-side first, so a column with few distinct values
(ages, scores, counts) costs a few rows per partition whatever the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.order_stats import (
    WHOLE_TABLE,
    exact_quantiles,
    join_null_safe,
)
from riskframe.session import cut_lineage

# Boxes of the density, in bandwidths, and the moments kept of each: an error below 1e-10 of the
# density up to ten bandwidths from the nearest value, where it has fallen to 1e-22 of its height.
BOX_WIDTH = 0.25
BOX_MOMENTS = 15


def histogram(df: DataFrame, col: str = "Age", bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed on the right.

    All ``bins`` bins are returned, empty ones with Count 0.  When every value
    is equal the range becomes value +- 0.5.  Bin edges are
    ``lo + b (hi - lo) / bins`` and membership is decided against them.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo0, hi0 = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    span = hi - lo

    def edge(b):
        return lo + b.cast("double") * span / F.lit(float(bins))

    guess = F.floor((F.col("x") - lo) * F.lit(float(bins)) / span)
    fixed = (
        F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1)
        .when(F.col("x") >= edge(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        vals.withColumn("_g", guess)
        .withColumn("Bin", F.least(F.greatest(fixed + 1, F.lit(1)), F.lit(bins)).cast("int"))
        .groupBy("Bin")
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("Bin"))
    out = grid.join(counts, "Bin", "left").select(
        "Bin",
        edge(F.col("Bin") - 1).alias("Bin_Start"),
        edge(F.col("Bin")).alias("Bin_End"),
        F.coalesce(F.col("Count"), F.lit(0)).cast("long").alias("Count"),
    )
    return out.orderBy("Bin")


def kernel_density(
    df: DataFrame,
    col: str,
    by: str | None = None,
    grid: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid, per group.

    Bandwidth ``h = s n^(-1/5)`` with s the sample standard deviation; the
    grid runs from ``min - cut h`` to ``max + cut h``.  Groups with fewer
    than two values or no spread give no rows.

    Only a few numbers per quarter bandwidth meet the grid, not the values (a fast Gauss transform).
    With z the distance of a grid point from the middle of such a box and u that of a value, both in
    bandwidths, ``exp(-(z - u)^2 / 2) = exp(-z^2 / 2) sum_p z^p / p! (u^p exp(-u^2 / 2))``.  The last factor
    summed over the values of a box is its moment p, which map-side partial sums collect.

    Columns: the group, ``Point`` (1..grid), ``x`` and ``Density``, plus
    ``_n`` (values in the group).
    """
    keys = [by] if by else [WHOLE_TABLE]
    vals = df.select(*([by] if by else []), F.col(col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    if not by:
        vals = vals.withColumn(WHOLE_TABLE, F.lit(0))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h)
    stats = stats.withColumn("_lo", F.col("_min") - F.lit(float(cut)) * F.col("_h"))
    stats = stats.withColumn("_hi", F.col("_max") + F.lit(float(cut)) * F.col("_h"))
    stats = stats.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(grid - 1)))

    stats = cut_lineage(stats, "bandwidths")  # of known size, so that the values are not shuffled by group

    width = F.col("_h") * BOX_WIDTH
    placed = join_null_safe(vals, stats.select(*keys, "_h", "_min"), keys)
    placed = placed.withColumn("_box", F.floor((F.col("_v") - F.col("_min")) / width))
    placed = placed.select(*keys, "_box", ((F.col("_v") - F.col("_min")) / F.col("_h") - (F.col("_box") + 0.5) * BOX_WIDTH).alias("_u"))
    placed = placed.withColumn("_w", F.exp(F.lit(-0.5) * F.col("_u") * F.col("_u")))
    boxes = placed.groupBy(*keys, "_box").agg(
        *[F.sum(F.col("_w") * F.pow("_u", F.lit(float(p)))).alias(f"_m{p}") for p in range(BOX_MOMENTS)]
    )
    points = join_null_safe(boxes, stats.select(*keys, "_h", "_min", "_lo", "_step"), keys).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("_j")
    )
    middle = F.col("_min") + (F.col("_box") + 0.5) * width
    points = points.withColumn("_z", (F.col("_lo") + F.col("_j").cast("double") * F.col("_step") - middle) / F.col("_h"))
    z, series = F.col("_z"), F.lit(0.0)
    for p in reversed(range(BOX_MOMENTS)):
        series = series * z / F.lit(float(p + 1)) + F.col(f"_m{p}")
    sums = points.groupBy(*keys, "_j").agg(F.sum(F.exp(F.lit(-0.5) * z * z) * series).alias("_k"))
    out = join_null_safe(sums, stats.select(*keys, "_n", "_h", "_lo", "_hi", "_step"), keys)
    x = F.when(F.col("_j") == grid - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("_j").cast("double") * F.col("_step")
    )
    norm = F.col("_n").cast("double") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    out = out.select(
        *([by] if by else []),
        (F.col("_j") + 1).cast("int").alias("Point"),
        x.alias("x"),
        (F.col("_k") / norm).alias("Density"),
        "_n",
    )
    return out.orderBy(*([by] if by else []), "Point")


def score_rate_grid(
    df: DataFrame, score_step: int = 10, rate_step: float = 0.5
) -> DataFrame:
    """Borrowers per (score band, rate band) cell; bands are floors to the step."""
    borrowers = df.filter((F.col("Has_Loan") == 1) & F.col("Credit_Score").isNotNull())
    score_band = (F.floor(F.col("Credit_Score") / score_step) * score_step).cast("int")
    steps = F.floor(F.col("Interest_Rate").cast("decimal(12,2)") / F.lit(rate_step).cast("decimal(4,2)"))
    rate_band = steps.cast("double") * F.lit(float(rate_step))
    return (
        borrowers.groupBy(score_band.alias("Score_Band"), rate_band.alias("Rate_Band"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy("Score_Band", "Rate_Band")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows.

    All sums and products come from one matrix product that each task adds up over its rows: of the
    values (0 where null), of their squares, and of marks for the known ones.  Null, without an error, when
    fewer than two rows pair up or a column is constant on them; the diagonal is 1 where defined.  NaN counts
    as null.  An empty table gives every pair, all null.
    """
    if cols is None:
        from pyspark.sql.types import NumericType

        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = list(cols)
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(cols)])
    # Rows with the same columns missing share their extremes, which tell exactly whether a column is constant.
    known = F.array(*[F.col(c).isNotNull() for c in values.columns])
    patterns = values.groupBy(known.alias("known")).agg(
        F.array(*[F.min(c) for c in values.columns]).alias("low"), F.array(*[F.max(c) for c in values.columns]).alias("high")
    )
    pairs = patterns.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1))).alias("i"))
    pairs = pairs.select("*", F.explode(F.sequence(F.col("i"), F.lit(len(cols) - 1))).alias("j"))
    both = pairs.filter(F.col("known")[F.col("i")] & F.col("known")[F.col("j")])
    varying = both.groupBy("i", "j").agg(
        *[F.min(F.col("low")[F.col(c)]).alias(f"low_{c}") for c in "ij"],
        *[F.max(F.col("high")[F.col(c)]).alias(f"high_{c}") for c in "ij"],
    ).filter("low_i < high_i and low_j < high_j")
    defined = {(r["i"], r["j"]) for r in varying.collect()}  # at most one row per pair of columns

    found = {}
    if defined:
        # Sums of squares keep their digits when the values lie around zero.
        means = values.agg(*[F.avg(c) for c in values.columns]).first()
        centred = [F.coalesce(F.col(c) - F.lit(m), F.lit(0.0)) for c, m in zip(values.columns, means, strict=True)]
        known = [F.col(c).isNotNull().cast("double") for c in values.columns]
        vectors = values.select(array_to_vector(F.array(*centred, *[x * x for x in centred], *known)).alias("v"))
        product = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v")).computeGramianMatrix().toArray()
        k = len(cols)
        xy, x, xx, n = product[:k, :k], product[:k, 2 * k :], product[k : 2 * k, 2 * k :], product[2 * k :, 2 * k :]
        for i, j in defined:
            spread = (xx[i, j] - x[i, j] ** 2 / n[i, j]) * (xx[j, i] - x[j, i] ** 2 / n[i, j])
            together = xy[i, j] - x[i, j] * x[j, i] / n[i, j]
            found[i, j] = 1.0 if i == j else float(together / math.sqrt(spread)) if spread > 0 else None
    rows = [(x, y, found.get((min(i, j), max(i, j)))) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "Column_X string, Column_Y string, Correlation double")


def box_stats(
    df: DataFrame,
    col: str = "Transaction_Count",
    by: str = "Fraud_Flag",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the furthest values inside, outlier count."""
    vals = df.select(by, F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull())
    q = exact_quantiles(vals, col, [0.25, 0.5, 0.75], by=[by], rows_per_bucket=rows_per_bucket)
    q = q.select(by, F.col("q0").alias("Q1"), F.col("q1").alias("Median"), F.col("q2").alias("Q3"))
    q = q.withColumn("_iqr", F.col("Q3") - F.col("Q1"))
    q = q.withColumn("_lo", F.col("Q1") - 1.5 * F.col("_iqr")).withColumn(
        "_hi", F.col("Q3") + 1.5 * F.col("_iqr")
    )
    q = cut_lineage(q, "quartiles")  # of known size, so that the rows are not shuffled by a column of few values
    x = F.col(col)
    joined = join_null_safe(vals, q.select(by, "_lo", "_hi"), [by])
    fences = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("Lower_Whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("Upper_Whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("Outliers"),
    )
    out = join_null_safe(q.select(by, "Q1", "Median", "Q3"), fences, [by])
    return out.select(
        by, "Rows", "Q1", "Median", "Q3", "Lower_Whisker", "Upper_Whisker", "Outliers"
    ).orderBy(by)
