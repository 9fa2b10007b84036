"""Bit arrays of fixed size that tell tasks which keys may be in a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def bit_array(keys: DataFrame, key: Column) -> np.ndarray:
    """64 places a number; ``key`` is a well-mixed long, whose lowest bits are its place."""
    place = key.bitwiseAND(F.lit(BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most BITS / 64 rows
    bits = np.zeros(BITS >> 6, np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are not in the set, true for the others and a few more."""
    places = keys.astype(np.uint64, copy=False) & np.uint64(BITS - 1)
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
