"""Exact rounding and safe arithmetic on columns.

Ratios of counts or of cents are rounded half up on their exact value with
integer arithmetic, so the result never depends on floating-point order or
on how rows were partitioned.  Doubles that are already approximate are
rounded with ``floor(x * 10^p + 0.5) / 10^p``, which two engines evaluate
to the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHOLE = DecimalType(38, 0)


def half_up_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must hold whole numbers (counts, cents).  Null when
    ``den`` is null or 0.
    """
    scale = 10**places
    n0 = num.cast(_WHOLE)
    d0 = den.cast(_WHOLE)
    n = F.when(d0 < 0, -n0).otherwise(n0)
    d = F.abs(d0)
    a = F.abs(n) * F.lit(2 * scale).cast(_WHOLE) + d
    b = d * F.lit(2).cast(_WHOLE)
    quotient = ((a - F.pmod(a, b)) / b).cast(_WHOLE)
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def round_half_up(x: Column, places: int = 2) -> Column:
    """``floor(x * 10^p + 0.5) / 10^p`` on doubles; null stays null."""
    scale = float(10**places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def cents(x: Column) -> Column:
    """Whole cents of a two-decimal money value (double or decimal)."""
    return F.round(x.cast(DecimalType(38, 2)) * 100, 0).cast(_WHOLE)


def exact_sum(x: Column) -> Column:
    """Sum of doubles in fixed point, so partition order cannot change it."""
    return F.sum(x.cast(DecimalType(38, 12))).cast("double")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clip(x: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip to ``[lower, upper]``; null stays null (``least`` alone would not)."""
    lo = lower if isinstance(lower, Column) else F.lit(float(lower))
    hi = upper if isinstance(upper, Column) else F.lit(float(upper))
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def flag(cond: Column) -> Column:
    """1.0 when ``cond`` holds, else 0.0 (null counts as not holding)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
