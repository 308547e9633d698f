"""Daily spend series and trailing moving averages.

The daily series has one row per distinct date, so its size is bounded by
the calendar (a few hundred rows per year) whatever the size of the input.
The moving averages order that small series with a single window; the
aggregation that produces it is distributed and map-side combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from riskframe.functions.numeric import exact_sum


def daily_totals(
    df: DataFrame,
    date: str = "Last_Transaction_Date",
    value: str = "Avg_Monthly_Spend",
    out: str = "Avg_Monthly_Spend",
) -> DataFrame:
    """Sum of ``value`` per non-null ``date``; nulls ignored, 0 when all are null.

    Decimal inputs sum exactly as decimals; doubles sum in fixed point.
    """
    dtype = df.schema[value].dataType
    total = F.sum(value) if isinstance(dtype, DecimalType) else exact_sum(F.col(value))
    agg = df.filter(F.col(date).isNotNull()).groupBy(date).agg(total.alias(out))
    if isinstance(dtype, DecimalType):
        result_type = agg.schema[out].dataType
        filled = F.coalesce(F.col(out), F.lit(0).cast(result_type))
    else:
        filled = F.coalesce(F.col(out), F.lit(0.0))
    return agg.withColumn(out, filled)


def moving_average(
    series: DataFrame, value: str, order: str, n: int, out: str | None = None
) -> DataFrame:
    """Trailing mean of ``n`` rows (not days) in ``order``; null until ``n`` rows exist."""
    out = out or f"MA_{n}"
    w = Window.orderBy(order).rowsBetween(1 - n, 0)
    mean = F.avg(F.col(value).cast("double")).over(w)
    full = F.count(F.lit(1)).over(w) == n
    return series.withColumn(out, F.when(full, mean))


def revenue_trend(
    df: DataFrame,
    windows: Sequence[int] = (7, 30),
    last: int | None = None,
    date: str = "Last_Transaction_Date",
    value: str = "Avg_Monthly_Spend",
) -> DataFrame:
    """Daily totals with trailing ``n``-row means named ``<n>_Day_MA``.

    ``last`` keeps only the latest dates, ascending; the means still use the
    earlier rows of the whole series.
    """
    series = daily_totals(df, date, value, value)
    for n in windows:
        series = moving_average(series, value, date, n, f"{n}_Day_MA")
    if last is not None:
        series = series.orderBy(F.col(date).desc()).limit(last)
    return series.orderBy(date)
