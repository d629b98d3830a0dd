"""Groups near-duplicate documents with MinHash bands checked by odd sketches.

Every document becomes a set of word shingles.  MinHash samples of the set are
cut into bands, and documents that share a band are candidates.  The samples
are also folded into a parity bitmap, the odd sketch: two bitmaps differ in few
bits only if the sets are very alike, so a population count of their XOR
settles most candidates before any set is compared in full.

Groups of copies can be huge, so their pairs are never all listed.  Equal sets
are one node.  Each band bucket is first checked against its hub, the member
that collides most.  Only members that this leaves apart are compared further:
pairwise in small buckets, and in large ones by their rarest shingles, which
two sets above the threshold must share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.batches import per_text
from ledgermatch.session import materialize

SHINGLE_WORDS = 5
#: Two documents are linked if their sets share this percentage of their union, unless the caller names another.
THRESHOLD = 85

BAND_SAMPLES = 5
#: The bands may miss a pair at the threshold with this chance.
MISSED = 5e-7
#: The sketch folds so many samples into so many words of 64 bits.
SKETCH_SAMPLES, SKETCH_WORDS = 125, 4
#: Buckets up to this size are compared pairwise.
SMALL_BUCKET = 50
#: Hash slots that stand for the documents to read again; bounds what is broadcast for it.
SLOTS = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS_KNOWN = 150_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingler() -> Callable[[str], np.ndarray]:
    """A function from a text to the sorted hashes of its distinct shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    known = _WordHashes()

    def shingles(text: str) -> np.ndarray:
        if len(known) > _WORDS_KNOWN:
            known.clear()
        words = np.array([known[w] for w in text.encode().lower().split()], np.uint64)
        if not len(words):
            return words
        run = min(SHINGLE_WORDS, len(words))
        value = np.full(len(words) - run + 1, run, np.uint64)
        for i in range(run):
            value = _mixed(value * _MIX + words[i:len(words) - run + 1 + i])
        return np.unique(value)
    return shingles


def band_count(threshold: int) -> int:
    """How many bands it takes to miss a pair at ``threshold`` with a chance of MISSED at most."""
    return math.ceil(math.log(MISSED) / math.log1p(-(threshold / 100) ** BAND_SAMPLES))


def max_sketch_bits(threshold: int) -> int:
    """Most differing bits between the sketches of linked sets: 5 standard deviations past the mean at ``threshold``."""
    bits, share = 64 * SKETCH_WORDS, threshold / 100
    # Each sample that differs flips one bit in either sketch.
    flips = 2 * SKETCH_SAMPLES * (1 - share)
    even = math.exp(-2 * flips / bits)
    variance = (4 * even ** 2 * SKETCH_SAMPLES * share * (1 - share)
                + bits / 4 * (1 - even ** 2) - flips * even ** 2)
    return math.ceil(bits / 2 * (1 - even) + 5 * math.sqrt(variance))


def multipliers(bands: int) -> np.ndarray:
    """The odd factors whose products with the shingles give the samples."""
    count = max(bands * BAND_SAMPLES, SKETCH_SAMPLES)
    return (np.random.default_rng(5).integers(0, 1 << 63, count, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def summary(shingles: np.ndarray, bands: int, factors: np.ndarray) -> tuple:
    """Set size, two hashes of the whole set, keys of so many bands and odd sketch."""
    if not len(shingles):
        return 0, None, None, None, None
    samples = np.full(len(factors), ~np.uint64(0))
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        samples = np.minimum(samples, (part[None, :] * factors[:, None]).min(axis=1))
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
    for column in samples[:bands * BAND_SAMPLES].reshape(bands, BAND_SAMPLES).T:
        keys = _mixed(keys * _MIX + column)
    bit = _mixed(samples[:SKETCH_SAMPLES] + np.arange(SKETCH_SAMPLES, dtype=np.uint64) * _MIX) >> np.uint64(56)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
    whole = xxhash.xxh128_intdigest(shingles.tobytes())
    halves = np.array([whole >> 64, whole & (2 ** 64 - 1)], np.uint64).view(np.int64)
    return len(shingles), int(halves[0]), int(halves[1]), keys.view(np.int64), sketch


def _alike(a: str, b: str, threshold: int) -> Column:
    """Whether two sets can reach the threshold by their sizes and sketches."""
    sizes = ((100 * F.col(f"{a}.n") >= threshold * F.col(f"{b}.n"))
             & (100 * F.col(f"{b}.n") >= threshold * F.col(f"{a}.n")))
    bits = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)),
               F.lit(0))
    return sizes & (bits <= max_sketch_bits(threshold))


def rows_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id is in ``ids`` (doc_id).

    Most other rows are dropped by a slot of their id's hash before the join,
    so their texts are not shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    return (documents.select("*", slot).join(F.broadcast(ids.select(slot).distinct()), "slot", "left_semi")
            .join(ids, "doc_id", "left_semi").drop("slot"))


def verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    left, right = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= threshold * union).select("a", "b")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node reachable.

    Neighbours are moved to the smallest node in sight, in turn from both
    sides, until every component is a star around its smallest node.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        edges = materialize(small, "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
        seen = state


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of one task's sets fall into each hash slot; members of a group share most of theirs."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        np.add.at(counts, batch.column(0).flatten().to_numpy() % SLOTS, 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(counts[slots])], names=["slot", "count"])


def _rare_shingle_pairs(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs of ``nodes`` (node, root, rest, n, sketch) in different groups that share a shingle early enough.

    With shingles ordered by rarity, two sets over the threshold share one
    among the first ``n - ceil(t n) + 1`` of each; where it stands bounds how
    many they can share in all.
    """
    members = nodes.join(sets, "node")
    # Any fixed order is exact, so counts by hash slot will do: at most SLOTS of them, whatever the data.
    found = (members.select("shingles").mapInArrow(_slot_counts, "slot long, count long")
             .groupBy("slot").agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["count"]
    shared = nodes.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        def prefix(shingles: np.ndarray) -> np.ndarray:
            order = np.lexsort((shingles, shared.value[shingles % SLOTS]))
            return shingles[order][:len(shingles) * (100 - threshold) // 100 + 1]
        return sets.map(prefix)

    rows = (members.select("node", "root", "rest", "n", "sketch", rarest("shingles").alias("prefix"))
            .select("*", F.posexplode("prefix").alias("at", "shingle"))
            .withColumn("before", F.slice("prefix", 1, F.col("at"))).drop("prefix"))
    rows = materialize(rows, "rare-shingles")
    left, right = rows.filter("rest").alias("l"), rows.alias("r")
    most = F.least(F.col("l.n") - F.col("l.at"), F.col("r.n") - F.col("r.at"))
    reaches = (100 + threshold) * most >= threshold * (F.col("l.n") + F.col("r.n"))
    return left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.root") != F.col("r.root"))
                     & reaches & _alike("l", "r", threshold)
                     # A pair comes up once, at its first common shingle.
                     & ~F.arrays_overlap("l.before", "r.before")
                     ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def group_near_duplicates(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text).

    Documents are linked if their sets share ``threshold`` percent (1 to 99) of
    their union, and component_id is the smallest doc_id reachable over links.  ``kept``
    marks that document.  Null and empty texts have no shingles and are linked
    with nothing.  Rows repeated under one id are one document and share its
    result; a row without an id is a component of its own, with a null id,
    and kept.  Other columns are ignored.
    """
    bands = band_count(threshold)

    def summarise():
        shingles, factors = shingler(), multipliers(bands)
        return lambda text: summary(shingles(text), bands, factors)

    def full_sets():
        shingles = shingler()
        return lambda text: (shingles(text).view(np.int64),)

    found = materialize(per_text(
        documents, summarise, "n int, high long, low long, bands array<long>, sketch array<long>"), "shingle-sets")
    nodes = materialize(found.filter("n > 0 and doc_id is not null").groupBy("high", "low")
                        .agg(F.min("doc_id").alias("node"), F.any_value("n").alias("n"),
                             F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), "distinct-sets")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = materialize(banded.join(crowded, "band"), "band-members")
    hubs = (members.join(members.groupBy("node").agg(F.sum("size").alias("met")), "node")
            .groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("hub")))
    hubs = materialize(hubs, "hubs")
    again = rows_of(documents.select("doc_id", "text"), members.select(F.col("node").alias("doc_id")).distinct())
    sets = materialize(per_text(again, full_sets, "shingles array<long>")
                       .withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), "full-sets")

    sketches = nodes.select("node", "n", "sketch")
    to_hub = members.join(hubs, "band").filter("node != hub").select("node", "hub").distinct()
    pairs = (to_hub.join(sketches.alias("x"), "node")
             .join(sketches.withColumnRenamed("node", "hub").alias("y"), "hub").filter(_alike("x", "y", threshold))
             .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = materialize(verified(pairs, sets, threshold), "links")

    roots = connected(links)
    placed = (members.join(hubs, "band").join(roots, "node", "left")
              .join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
              .select("band", "size", "node", F.coalesce("root", "node").alias("root"),
                      F.coalesce("hub_root", "hub").alias("hub_root"))
              .withColumn("rest", F.col("root") != F.col("hub_root")))
    placed = materialize(placed, "placed")
    # Two members of a bucket that are still apart: one of them, at least, is apart from the hub.
    open_bands = placed.filter("rest").select("band").distinct()
    apart = materialize(placed.join(open_bands, "band", "left_semi").join(sketches, "node"), "apart")
    small = apart.filter(F.col("size") <= SMALL_BUCKET)
    near = small.filter("rest").alias("l").join(
        small.alias("r"), (F.col("l.band") == F.col("r.band")) & (F.col("l.root") != F.col("r.root")) & _alike("l", "r", threshold)
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    large = (apart.filter(F.col("size") > SMALL_BUCKET).groupBy("node")
             .agg(F.any_value("root").alias("root"), F.bool_or("rest").alias("rest"), F.any_value("n").alias("n"),
                  F.any_value("sketch").alias("sketch")))
    more = (near.unionByName(_rare_shingle_pairs(large, sets, threshold))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    roots = connected(links.unionByName(verified(more, sets, threshold)))

    classes = (nodes.join(roots, "node", "left")
               .select("high", "low", F.coalesce("root", "node").alias("component")))
    # Documents without words have no class and stay alone.
    return (found.join(classes, ["high", "low"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
