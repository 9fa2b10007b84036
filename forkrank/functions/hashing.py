"""Portable hash buckets for reproducible splits.

``bucket(s)`` is the integer value of the first eight hex digits of
``md5(s)`` modulo 10,000.  It depends only on the string, so a row lands in
the same set whatever the partitioning, the run or the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def bucket(key: Column) -> Column:
    """Hash bucket in [0, 10000) of a string column."""
    prefix = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(BUCKETS)).cast("int")


def salted_bucket(salt: str, *parts: Column) -> Column:
    """``bucket(salt || p1 || ':' || p2 ...)``, the key used by every split."""
    pieces: list[Column] = [F.lit(salt)]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(part.cast("string"))
    return bucket(F.concat(*pieces))
