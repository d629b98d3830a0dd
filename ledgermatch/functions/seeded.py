"""Seeded, layout-independent pseudo-random integers.

Spark's ``rand(seed)`` depends on how rows fall into partitions.  Here a
draw is a pure function of (seed, tag, n): the first eight hex digits of
md5("seed:tag:n") read as an integer, reduced modulo the range.  The same
seed and row number give the same value on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_draw(seed: int, tag: str, n: Column, modulus: int) -> Column:
    """Integer in [0, modulus) drawn for row ``n``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), n.cast("string")))
    return F.pmod(F.conv(digest.substr(1, 8), 16, 10).cast("bigint"), F.lit(modulus))
