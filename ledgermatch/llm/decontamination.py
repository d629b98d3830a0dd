"""Finds benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words (an item with
fewer words is one window).  A window is the set of its word shingles.  A
document holds a window only if it holds all of its shingles, so one shingle
per window is a sufficient prefix: the rarest one, counted over all documents.
Documents are joined on that shingle alone; the window must fit between the
text's ends around the match, and is then compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.words import word_positions, words_of
from ledgermatch.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows compared in one pass over the documents; bounds what is broadcast to about 60 MB.
BLOCK_ROWS = 200_000


def _blocks(table: DataFrame) -> list[DataFrame]:
    """``table`` in parts of about BLOCK_ROWS rows, split by gram."""
    n = max(1, math.ceil(table.count() / BLOCK_ROWS))
    return [table.filter(F.pmod("gram", F.lit(n)) == i) if n > 1 else table for i in range(n)]


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window_id, tokens) for every window of every item with words."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
            .withColumn("at", F.explode(F.sequence(F.lit(0), last)))
            .select("item_id", F.slice("words", F.col("at") + 1, window).alias("tokens"))
            .select("item_id", F.xxhash64("tokens").alias("window_id"), "tokens"))


def rarest_shingles(texts: DataFrame, windows: DataFrame, shingle: int) -> tuple[DataFrame, list[int]]:
    """The prefix of each window: its shingle found least often in ``texts``, with its offset."""
    tokens = windows.dropDuplicates(["window_id"]).select("window_id", F.col("tokens").alias("words"))
    size = F.least(F.size("words"), F.lit(shingle))
    grams = materialize(
        tokens.withColumn("size", size)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
        .withColumn("gram", F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("size"))))
        .withColumnRenamed("words", "tokens"), "window-shingles")
    sizes = sorted(r["size"] for r in grams.select("size").distinct().collect()) or [shingle]
    counts = None
    for block in _blocks(grams.select("gram").distinct()):
        part = (word_positions(texts.select("words"), sizes).select("gram")
                .join(F.broadcast(block), "gram").groupBy("gram").agg(F.count("*").alias("n")))
        counts = part if counts is None else counts.unionByName(part)
    order = F.struct(F.coalesce("n", F.lit(0)), "gram", "offset")
    rarest = (grams.join(counts, "gram", "left").groupBy("window_id")
              .agg(F.min_by(F.struct("gram", "offset", "tokens"), order).alias("p")))
    return materialize(rarest.select("window_id", "p.*"), "window-prefixes"), sizes


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                       shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the item windows it holds.

    Returns doc_id, n_words, n_hit (words inside any window found), item_ids
    (sorted) and contaminated.  Null and empty texts have no words and hold
    nothing; items without words are never found.  Repeated rows each get
    their own result row, and other columns of either table are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    owned = materialize(item_windows(items, window), "item-windows")
    prefixes, sizes = rarest_shingles(texts, owned, shingle)

    start = F.col("pos") - F.col("offset")
    length = F.size("tokens")
    holds = ((start >= 0) & (start + length <= F.size("words"))
             & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("tokens")))
    found = None
    for i, block in enumerate(_blocks(prefixes)):
        rows = word_positions(texts, sizes, first=0 if i else -1).join(F.broadcast(block), "gram", "left")
        part = (rows.filter((F.col("pos") == -1) | holds)
                .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "window_id",
                        start.alias("start"), (start + length).alias("end")))
        found = part if found is None else found.unionByName(part)
    found = materialize(found, "window-places")

    key = ["doc_id", "text_hash"]
    # Words under overlapping windows count once: each interval adds what lies past the furthest end so far.
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.when(F.col("window_id").isNotNull(), F.struct("start", "end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    per_document = found.groupBy(*key).agg(
        F.max("n_words").alias("n_words"), merged.alias("n_hit"),
        F.count_if(F.col("window_id").isNull()).cast("int").alias("copies"))
    held = (found.filter("window_id is not null").select(*key, "window_id").distinct()
            .join(owned.select("window_id", "item_id").distinct(), "window_id")
            .groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
            .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    joined = per_document.join(held, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    return (joined.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc_id", "n_words", "n_hit",
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    (F.col("n_hit") > 0).alias("contaminated")))
