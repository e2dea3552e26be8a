"""Sieves of fixed size, which tell in a scan which rows a join could want.

A join of texts with a few keys would shuffle every text.  A sieve lets through all
rows with one of the keys and some others, so that few texts have to move.  With
far more keys than bits it lets everything through, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBERS = 1 << 16  # of 64 bits each


def constant(numbers: list[int]) -> Column:
    """An array of whole numbers that is the same for all rows."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def sieve(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a hash may be among ``hashes`` (one column): true for all of these and for some others."""
    place = lambda h: F.pmod(h, F.lit(_NUMBERS)).cast("int")
    bit = lambda h: F.shiftright(h, 32).bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("h")))
    found = dict(hashes.toDF("h").groupBy(place(F.col("h"))).agg(F.bit_or(one)).collect())
    bits = constant([found.get(i, 0) for i in range(_NUMBERS)])
    return lambda h: F.call_function("getbit", F.get(bits, place(h)), bit(h)) == 1
