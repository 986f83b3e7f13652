"""Fixed-size filters of numbers, small enough for every task at any table size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def filter_of(numbers: DataFrame) -> np.ndarray:
    """2**BITS bits, set for the low bits of each number in the one column of ``numbers``.

    The filter lets through all of them and, by chance, others: the more, the fuller it is.
    """
    bit = F.col(f"`{numbers.columns[0]}`").bitwiseAND(F.lit((1 << BITS) - 1))
    words = numbers.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toArrow()
    found = np.zeros(1 << (BITS - 5), np.uint32)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` the filter lets through."""
    bit = numbers & ((1 << BITS) - 1)
    return (bits[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1) > 0
