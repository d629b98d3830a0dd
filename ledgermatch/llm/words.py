"""Words of a text and hashed runs of words, as native column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of digits, a-z and everything past ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; null and empty texts have none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))


def word_positions(table: DataFrame, sizes: list[int], first: int = 0) -> DataFrame:
    """One row per position and gram size of the array column ``words``.

    Adds ``pos`` (from ``first``) and ``gram``, the hash of the ``size`` words
    that start there, null where no such run exists.  With ``first=-1`` each
    row also gives one position that starts no gram, so that texts without any
    match keep a row.
    """
    rows = table.withColumn("pos", F.explode(F.sequence(F.lit(first), F.size("words") - 1))
                            if first < 0 else
                            F.explode(F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))))
    if len(sizes) == 1:
        rows = rows.withColumn("size", F.lit(sizes[0]))
    else:
        rows = rows.withColumn("size", F.explode(F.when(F.col("pos") >= 0, F.array(*map(F.lit, sizes)))
                                                 .otherwise(F.array(F.lit(sizes[0])))))
    inside = (F.col("pos") >= 0) & (F.col("pos") + F.col("size") <= F.size("words"))
    return rows.withColumn("gram", F.when(inside, F.xxhash64(F.slice("words", F.col("pos") + 1, F.col("size")))))
