"""Exact ranks and quantiles without a single-partition sort.

An unpartitioned window (``percent_rank().over(Window.orderBy(v))``) or the
exact ``percentile`` aggregate gathers a whole table, or a whole group, into
one task.  Here the work is spread instead:

1. count rows per distinct (group, value) -- a map-side combined aggregate,
   so a value held by a third of all rows becomes a single row;
2. cut the value axis into buckets at boundaries read off a keyed sample of
   the distinct values, about twenty per bucket; buckets are shared by all
   groups, so a hot group is spread over all buckets;
3. take running counts inside each (group, bucket) with a window;
4. add the running totals of lower buckets, which come from a small table
   of one row per (group, bucket).

The ranks are exact whatever the boundaries are; the boundaries only
balance the work.  Exact quantiles then read the two neighbouring order
statistics at rank ``floor(h)`` and ``floor(h) + 1``.  Several columns are
ranked together as (column, value) rows, so the number of jobs does not grow
with the number of columns.

Quantiles of a whole column need the ranks of few values only.  On a large
table a quantile sketch first brackets each of them; the values between the
brackets are merged into one, which keeps every rank inside the brackets and
leaves little to shuffle and sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import keyed_uniform

# Constant group column standing for "the whole table".
WHOLE_TABLE = "_whole_table"

# Distinct values that one task ranks.
ROWS_PER_BUCKET = 2_000_000
# Sampled distinct values per bucket that place its boundaries.
SAMPLED_PER_BUCKET = 20
# Rows from which a column's quantiles are bracketed, the sketch's accuracy (ranks are off by at most
# one in so many rows) and the share of the rows on either side of a quantile that its bracket holds.
ROWS_TO_BRACKET, SKETCH_ACCURACY, BRACKET = 200_000, 10_000, 0.002


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where two nulls match; keeps the left key columns."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


@dataclass
class RankedValues:
    """Distinct (group, order key) rows with their exact position.

    ``ranked`` has the group and order columns plus ``_n`` (rows with that
    key), ``_below`` (rows of the same group with a smaller key; nulls
    sort first) and ``_count`` (rows of the group).  ``buckets`` has one row per (group, bucket) with ``_tot``
    and ``_offset`` and is small.
    """

    ranked: DataFrame
    buckets: DataFrame
    by: list[str]
    order: list[str]

    def group_sizes(self) -> DataFrame:
        """Rows per group, from the small bucket table."""
        return self.buckets.groupBy(*self.by).agg(F.sum("_tot").alias("_count"))


def _boundaries(df: DataFrame, column: str, rows_per_bucket: int, distinct: int | None = None) -> list[float]:
    """Values that cut the distinct values of ``column`` into buckets of roughly equal size.

    Each task of the sketch and of the sample keeps a fixed share of the distinct
    values, never the column.  A value is sampled by its hash, so a repeated
    value is no likelier to be drawn than a rare one.
    """
    value = F.col(column).cast("double")
    values = df.select(value.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    distinct = values.agg(different("v")).first()[0] if distinct is None else distinct
    buckets = math.ceil(distinct / max(1, rows_per_bucket))
    if buckets < 2:
        return []
    share = SAMPLED_PER_BUCKET * buckets / distinct
    drawn = values.filter(keyed_uniform(0, "boundaries", "v") < share).distinct().collect()
    found = sorted(r["v"] for r in drawn if math.isfinite(r["v"]))
    return sorted({found[i * len(found) // buckets] for i in range(1, buckets)}) if found else []


def rank_values(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    rows_per_bucket: int | None = None,
    distinct: int | None = None,
) -> RankedValues:
    """Exact ascending positions of the distinct ``order`` keys within ``by`` groups.

    ``distinct`` is about how many values the first key has, counted here if not given.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    order, by = list(order), list(by)
    if not by:
        df = df.withColumn(WHOLE_TABLE, F.lit(0))
        by = [WHOLE_TABLE]
    lead = order[0]
    counts = df.groupBy(*by, *order).agg(F.count(F.lit(1)).alias("_n"))
    bounds = _boundaries(df, lead, rows_per_bucket, distinct)
    if bounds:
        splits = [-math.inf, *bounds, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_lead", outputCol="_bucket", handleInvalid="keep"
        )
        counts = bucketizer.transform(counts.withColumn("_lead", F.col(lead).cast("double")))
        bucket = F.col("_bucket").cast("int")
        counts = counts.drop("_lead")
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_b", F.when(F.col(lead).isNull(), F.lit(-1)).otherwise(bucket))
    if "_bucket" in counts.columns:
        counts = counts.drop("_bucket")

    sort_keys = [F.col(c).asc_nulls_first() for c in order]
    within = Window.partitionBy(*by, "_b").orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("_below_in", F.sum("_n").over(within) - F.col("_n"))

    totals = counts.groupBy(*by, "_b").agg(F.sum("_n").alias("_tot"))
    lower = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_tot").over(lower), F.lit(0))).withColumn(
        "_count", F.sum("_tot").over(Window.partitionBy(*by))
    )

    keys = [*by, "_b"]
    ranked = join_null_safe(counts, totals.select(*keys, "_offset", "_count"), keys)
    ranked = ranked.withColumn("_below", F.col("_offset") + F.col("_below_in")).drop(
        "_offset", "_below_in"
    )
    return RankedValues(ranked=ranked, buckets=totals, by=by, order=order)


def different(column: str) -> Column:
    """Aggregate: about how many different values the column holds."""
    return F.approx_count_distinct(F.col(column).cast("double"), 0.02)


def _sketch(column: str, probs: Sequence[float]) -> Column:
    """Ends of the brackets around the quantiles ``probs``; null for few rows."""
    ends = [min(max(p + side * BRACKET, 0.0), 1.0) for p in sorted(set(probs)) for side in (-1, 1)]
    # NaN lies above infinity.
    value = F.nanvl(F.col(column).cast("double"), F.lit(math.inf))
    return F.when(F.count(column) >= ROWS_TO_BRACKET, F.percentile_approx(value, ends, SKETCH_ACCURACY))


def with_ranges(df: DataFrame, edges: dict[str, Sequence[float]]) -> DataFrame:
    """``df`` plus ``_range_<column>``: how many of the column's ``edges`` lie at or below the value.

    ``edges`` ascend without repeats.  They are searched by halves, so many of
    them cost a row little.  NaN lies above every edge; null stays null.
    """
    finite = {c: [e + 0.0 for e in found if math.isfinite(e)] for c, found in edges.items()}
    searched = [c for c in edges if finite[c]]
    if searched:
        # Adding 0 turns a negative zero, which the search would place below zero, into zero.
        df = Bucketizer(
            splitsArray=[[-math.inf, *finite[c], math.inf] for c in searched],
            inputCols=[f"_value_{c}" for c in searched],
            outputCols=[f"_bucket_{c}" for c in searched],
            handleInvalid="keep",
        ).transform(df.withColumns({f"_value_{c}": F.col(c).cast("double") + F.lit(0.0) for c in searched}))
    numbers = {}
    for c, found in edges.items():
        number = F.least(F.col(f"_bucket_{c}").cast("int"), F.lit(len(finite[c]))) if finite[c] else F.lit(0)
        for e in found:
            if not math.isfinite(e):
                number += (F.col(c).cast("double") >= F.lit(e)).cast("int")
        numbers[f"_range_{c}"] = F.when(F.col(c).isNotNull(), number)
    return df.withColumns(numbers).drop(*[f"_{kind}_{c}" for kind in ("value", "bucket") for c in searched])


def _merged_between(df: DataFrame, brackets: dict[str, Sequence[float]]) -> DataFrame:
    """Columns whose values between two brackets, or outside them, are merged into a bracket's end.

    ``brackets`` has the lower and upper end of each in turn.  The new values
    keep the order of the old ones and equal them inside the brackets, so the
    order statistics there stay the same.
    """
    edges: dict[str, list[float]] = {}
    ends: dict[str, list[float | None]] = {}
    for c, found in brackets.items():
        joined: list[list[float]] = []
        for low, high in sorted(zip(found[::2], found[1::2])):
            if joined and low <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], high)
            else:
                joined.append([low, high])
        edges[c], ends[c] = [], [joined[0][0]]
        for low, high in joined:
            if low < high:
                edges[c].append(low)
                ends[c].append(None)
            edges[c].append(high)
            # A bracket that reaches infinity stays open, as NaN may follow.
            ends[c].append(high if high < math.inf else None)
    merged = {
        c: F.coalesce(F.get(F.array(*[F.lit(e).cast("double") for e in ends[c]]), F.col(f"_range_{c}")), F.col(c).cast("double"))
        for c in brackets
    }
    return with_ranges(df, edges).withColumns(merged).select(*df.columns)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    rows_per_bucket: int | None = None,
    distinct: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of the non-null ``value`` per group.

    With the n known values sorted v0..v(n-1) and ``h = (n - 1) p``,
    ``q(p) = v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h])``.
    Returns one row per group that has a known value, with ``_count`` (known
    values) and one column ``q0, q1, ...`` per probability.  Ranks come from
    ``rank_values``, so a task holds a bucket of values, whatever the size of
    the table or of a group, and the bucket size does not change the result.
    """
    known = df.select(*by, value).filter(F.col(value).isNotNull())
    rv = rank_values(known, [value], by, rows_per_bucket=rows_per_bucket, distinct=distinct)
    last = F.col("_below") + F.col("_n")
    picked = [F.max("_count").alias("_count")]
    for i, p in enumerate(probs):
        low = F.floor((F.col("_count") - 1).cast("double") * F.lit(float(p))).cast("long") + 1
        high = F.least(low + 1, F.col("_count"))
        picked += [
            F.min(F.when(last >= k, F.col(value).cast("double"))).alias(f"_{side}{i}")
            for side, k in (("low", low), ("high", high))
        ]
    found = rv.ranked.groupBy(*rv.by).agg(*picked)
    quantiles = []
    for i, p in enumerate(probs):
        h = (F.col("_count") - 1).cast("double") * F.lit(float(p))
        step = (h - F.floor(h).cast("double")) * (F.col(f"_high{i}") - F.col(f"_low{i}"))
        quantiles.append((F.col(f"_low{i}") + step).alias(f"q{i}"))
    return found.select(*by, "_count", *quantiles)


def unpivoted(df: DataFrame, columns: Sequence[str], name: str = "_column", value: str = "_value") -> DataFrame:
    """One (column name, value as double) row per row of ``df`` and column."""
    cells = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")


def quantile_values(
    df: DataFrame,
    spec: dict[str, Sequence[float]],
    rows_per_bucket: int | None = None,
    distinct: dict[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Whole-table exact quantiles of several columns; null for a column without values.

    All columns are ranked in the same pass; of a column with many rows, only the values near its quantiles.
    ``distinct`` is about how many values each column has, counted here if not given.
    """
    if not spec:
        return {}
    probs = sorted({p for wanted in spec.values() for p in wanted})
    distinct = distinct or df.agg(*[different(c).alias(c) for c in spec]).first().asDict()
    ranked: int | None = sum(distinct[c] for c in spec)
    if ranked >= ROWS_TO_BRACKET:
        sketches = df.agg(*[_sketch(c, spec[c]).alias(c) for c in spec]).first()
        df, ranked = _merged_between(df.select(*spec), {c: sketches[c] for c in spec if sketches[c]}), None
    found = exact_quantiles(unpivoted(df, list(spec)), "_value", probs, ["_column"], rows_per_bucket, ranked).collect()
    rows = {r["_column"]: r for r in found}
    return {c: [rows[c][f"q{probs.index(p)}"] if c in rows else None for p in wanted] for c, wanted in spec.items()}


def quantile_columns(
    df: DataFrame,
    spec: dict[str, Sequence[float]],
    rows_per_bucket: int | None = None,
    distinct: dict[str, int] | None = None,
) -> dict[str, list[Column]]:
    """``quantile_values`` as constants, so that later passes over ``df`` hold plain numbers."""
    found = quantile_values(df, spec, rows_per_bucket, distinct)
    return {c: [F.lit(v).cast("double") for v in values] for c, values in found.items()}


def percent_rank_column(
    df: DataFrame, value: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """``df`` plus ``_percent_rank`` of ``value`` over the whole table.

    ``(r - 1) / (N - 1)`` with r one plus the rows holding a smaller value;
    nulls are smaller than every value; 0 when N = 1.
    """
    rv = rank_values(df.select(value), [value], rows_per_bucket=rows_per_bucket)
    total = rv.buckets.agg(F.sum("_tot")).scalar()
    ranks = rv.ranked.select(
        value,
        F.when(total > 1, F.col("_below").cast("double") / (total - 1).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("_percent_rank"),
    )
    return join_null_safe(df, ranks, [value])


def smallest_with_rank_above(
    df: DataFrame, value: str, num: int, den: int, rows_per_bucket: int | None = None
) -> Column:
    """Smallest non-null value whose percent rank exceeds ``num / den``, exactly.

    Percent rank is non-decreasing in the value, so a row's rank exceeds the
    cutoff exactly when its value is at least this one.  Compared in whole
    numbers: ``below * den > num * (N - 1)``.  A scalar-subquery column;
    null when no value qualifies.
    """
    rv = rank_values(df.select(value), [value], rows_per_bucket=rows_per_bucket)
    total = rv.buckets.agg(F.sum("_tot")).scalar()
    above = rv.ranked.filter(
        F.col(value).isNotNull()
        & (F.col("_below") * F.lit(den) > F.lit(num) * (total - F.lit(1)))
    )
    return above.agg(F.min(value)).scalar()
