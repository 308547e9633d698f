"""Keyed pseudo-random draws.

A draw is a function of (seed, purpose, key), not of row position, so it is
the same however the data is partitioned or ordered, and rows that share a
key agree.  The 64-bit hash is computed on the executors by the built-in
``xxhash64``; its top 53 bits give a double uniform on [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform [0, 1) value determined by the seed, the purpose and the keys."""
    h = keyed_hash(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def customer_number(customer_id: Column | str) -> Column:
    """The number after ``CUST_`` in a customer key, as bigint (null if absent)."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    digits = F.regexp_extract(c, r"^CUST_(\d+)$", 1)
    return F.when(digits != "", digits.cast("bigint"))
