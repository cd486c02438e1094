"""A small filter for hashes that repeat, so that rows without one are dropped before a shuffle.

The filter has a bit for every value of a hash's first bits.  Its size is fixed,
so it can be broadcast however many hashes enter.  It never misses a hash that
entered; the more entered, the more others pass, so an exact join has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^27 bits are 16 MB.
PLACE_BITS = 27


def presence_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit hashes."""
    place = F.shiftrightunsigned(column, 64 - PLACE_BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 AS int))")
    found = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = found.toArrow()  # at most one row for every 64 places
    bits = np.zeros(1 << PLACE_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have entered the filter."""
    places = hashes.view(np.uint64) >> np.uint64(64 - PLACE_BITS)
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
