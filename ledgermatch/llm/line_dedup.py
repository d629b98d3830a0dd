"""Removes lines that other documents already hold, and can take documents back out.

The index keeps exact references: which documents hold which line.  Beside them
stand cuckoo filters, sharded by the line's hash, of the lines that two or more
documents hold.  Most lines of a corpus are held once, and the filter settles
those alone; only probable repeats are looked up in the exact counts.  A cuckoo
filter can forget an entry, so deleting documents brings back the lines that
only they repeated.  Adding or deleting documents counts only their own lines again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgermatch.llm.words import ascii_lower
from ledgermatch.session import materialize

MIN_LINE_CHARS = 10
#: References that one filter shard is meant for.
SHARD_LINES = 50_000
#: Lines referred to more often need no filter: they are known to repeat, and would crowd their shard.
HOT_LINES = 10_000

KEY = ["key", "check"]
FILTERS = "shard int, tables array<binary>"
SLOTS = 4
KICKS = 500


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four, each in one of two buckets; supports deletion."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(2, math.ceil(math.log2(max(n, 1) / SLOTS / 0.8)))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint and both buckets of each key."""
        bits = keys.astype(np.uint64)
        prints = np.maximum(bits >> np.uint64(48), np.uint64(1))
        first = (bits & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints.astype(np.uint16), first, self.other(first, prints)

    def other(self, bucket, prints):
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Adds ``keys``; returns those left over once the filter is full, none of them stored."""
        random = np.random.default_rng(len(keys))
        for n, (fingerprint, *buckets) in enumerate(zip(*self.places(keys))):
            moves = []
            bucket = next((b for b in buckets if not self.table[b].all()), buckets[0])
            while self.table[bucket].all() and len(moves) < KICKS:
                slot = int(random.integers(SLOTS))
                moves.append((bucket, slot, self.table[bucket, slot]))
                self.table[bucket, slot], fingerprint = fingerprint, self.table[bucket, slot]
                bucket = int(self.other(bucket, fingerprint))
            if self.table[bucket].all():
                for b, slot, old in reversed(moves):
                    self.table[b, slot] = old
                return keys[n:]
            self.table[bucket, int(np.argmin(self.table[bucket] != 0))] = fingerprint
        return keys[:0]

    def remove(self, key: np.ndarray) -> bool:
        """Forgets one entry of ``key`` (an array of one); False if it holds none."""
        prints, first, second = self.places(key)
        for bucket in (first[0], second[0]):
            slots = np.flatnonzero(self.table[bucket] == prints[0])
            if len(slots):
                self.table[bucket, slots[0]] = 0
                return True
        return False


class LineIndex(NamedTuple):
    """What is known about the lines of the documents added so far.

    references: (doc_id, text_hash, at, key, check), one row per comparable line, ``at`` its place in the text;
    repeated: (key, check, n_lines, first_doc), exact counts of the lines that two or more documents hold;
    filters: (shard, tables), cuckoo filters of the repeated lines; n_shards: how many shards there are;
    n_references: how many references there are.
    """

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    n_shards: int
    n_references: int


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_references(documents: DataFrame) -> DataFrame:
    """The references of ``documents`` (doc_id, text); rows without an id hold no lines."""
    line = ascii_lower(F.btrim(F.col("line"), F.lit(" \t\n\v\f\r")))
    return (documents.filter("doc_id is not null")
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
            .withColumn("line", line).filter(F.char_length("line") >= MIN_LINE_CHARS)
            .select("doc_id", "text_hash", "at", F.xxhash64("line").alias("key"),
                    F.xxhash64(F.lit(1), "line").alias("check")))


def _shard(n_shards: int) -> Column:
    return F.pmod(F.shiftright("key", 20), F.lit(n_shards)).cast("int")


def _update_filter(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard after its ``changes``: keys to forget (-1) and to add (1)."""
    tables = [CuckooFilter(np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy())
              for t in (old["tables"].iloc[0] if len(old) else [])]
    for key in changes["key"][changes["change"] < 0]:  # only where there is one table
        tables[0].remove(np.array([key]))
    left = changes["key"][changes["change"] > 0].to_numpy()
    for table in tables:
        left = table.add(left)
    while len(left):  # a full shard grows by another table, twice as large, so that it never has many
        tables.append(CuckooFilter.sized(max(len(left), int(1.6 * tables[-1].table.size) if tables else 0)))
        left = tables[-1].add(left)
    shard = (old if len(old) else changes)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "tables": [[t.table.tobytes() for t in tables]]})


def _repeated(references: DataFrame) -> DataFrame:
    """The exact counts of those lines that two or more documents hold."""
    return (references.groupBy(*KEY).agg(F.count("*").alias("n_lines"), F.min("doc_id").alias("first_doc"),
                                         F.max("doc_id").alias("last_doc"))
            .filter("first_doc < last_doc").drop("last_doc"))


def _changes(lines: DataFrame, by: int, n_shards: int) -> DataFrame:
    return lines.select("key", F.lit(by).alias("change"), _shard(n_shards).alias("shard"))


def _updated(filters: DataFrame, changes: DataFrame) -> DataFrame:
    return materialize(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_filter, FILTERS),
                       "line-filters")


def _new_filters(repeated: DataFrame, n_shards: int) -> DataFrame:
    return _updated(repeated.sparkSession.createDataFrame([], FILTERS), _changes(repeated, 1, n_shards))


def _recounted(index: LineIndex, references: DataFrame, n_references: int, changed: DataFrame) -> LineIndex:
    """``index`` over other ``references``, which differ in the lines of ``changed`` only: just those are counted again."""
    touched = materialize(changed.select(*KEY).distinct(), "touched-lines")
    counts = materialize(_repeated(references.join(touched, KEY, "left_semi")), "touched-counts")
    before = materialize(index.repeated.join(touched, KEY, "left_semi"), "earlier-counts")
    repeated = materialize(index.repeated.join(touched, KEY, "left_anti").unionByName(counts), "repeated-lines")
    needed = math.ceil(n_references / SHARD_LINES)
    if needed > index.n_shards:
        # Every key changes its shard, so the filters are made anew; twice the shards, at least, keep that rare.
        n_shards = max(needed, 2 * index.n_shards)
        return LineIndex(references, repeated, _new_filters(repeated, n_shards), n_shards, n_references)
    gone = materialize(_changes(before.join(counts, KEY, "left_anti"), -1, index.n_shards), "lines-to-forget")
    # With several tables, a key could take another line's entry out of the wrong one: such shards are made anew.
    anew = materialize(index.filters.filter(F.size("tables") > 1).select("shard").join(gone, "shard", "left_semi"),
                       "shards-to-remake")
    changes = (_changes(counts.join(before, KEY, "left_anti"), 1, index.n_shards).unionByName(gone)
               .join(anew, "shard", "left_anti").select("key", "change", "shard")
               .unionByName(_changes(repeated, 1, index.n_shards).join(anew, "shard", "left_semi")
                            .select("key", "change", "shard")))
    filters = _updated(index.filters.join(anew, "shard", "left_anti"), changes)
    return LineIndex(references, repeated, filters, index.n_shards, n_references)


def build_index(documents: DataFrame) -> LineIndex:
    """The index of ``documents`` alone."""
    references = materialize(line_references(documents), "line-references")
    n_references = references.count()
    n_shards = max(1, math.ceil(n_references / SHARD_LINES))
    repeated = materialize(_repeated(references), "repeated-lines")
    return LineIndex(references, repeated, _new_filters(repeated, n_shards), n_shards, n_references)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """``index`` with more documents; their ids must be new.

    Their references are stored beside the earlier ones, which stay in their files.
    """
    added = materialize(line_references(documents), "line-references")
    return _recounted(index, index.references.unionByName(added), index.n_references + added.count(), added)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """``index`` as if the documents in ``ids`` (doc_id) had never been added.

    Their references are skipped from now on; :func:`compact_index` takes them out of the files.
    """
    ids = materialize(ids.select("doc_id").distinct(), "removed-documents")
    gone = materialize(index.references.join(ids, "doc_id", "left_semi"), "removed-references")
    left = index.references.join(ids, "doc_id", "left_anti").select(index.references.columns)
    return _recounted(index, left, index.n_references - gone.count(), gone)


def compact_index(index: LineIndex) -> LineIndex:
    """``index`` with its references in one table again, worth its cost after many additions or removals."""
    return index._replace(references=materialize(index.references, "line-references"))


def probable_repeats(index: LineIndex, references: DataFrame | None = None) -> DataFrame:
    """Those of the index's references, or of ``references``, that the filters hold: all repeated lines and a few others."""
    references = index.references if references is None else references
    columns = references.columns

    def probe(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(len(lines), bool)
        for table in filters["tables"].iloc[0] if len(filters) and len(lines) else []:
            held |= CuckooFilter(np.frombuffer(table, np.uint16).reshape(-1, SLOTS)).contains(lines["key"].to_numpy())
        return lines.loc[held, columns]

    # Stored first, so that Spark knows how few they are and need not shuffle all references to tell them apart.
    hot = materialize(index.repeated.filter(F.col("n_lines") > HOT_LINES).select(*KEY), "frequent-lines")
    others = references.join(hot, KEY, "left_anti").select(columns).withColumn("shard", _shard(index.n_shards))
    return (others.groupBy("shard").cogroup(index.filters.groupBy("shard"))
            .applyInPandas(probe, references.schema)
            .unionByName(references.join(hot, KEY, "left_semi").select(columns)))


def drop_repeated_lines(documents: DataFrame, index: LineIndex, references: DataFrame | None = None) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) without the lines that an earlier document holds.

    Lines are compared without the white space around them and with A-Z in
    lower case; those under MIN_LINE_CHARS characters always stay.  A repeated
    line stays in the document with the smallest id, as often as it stands
    there.  Adds n_lines (before) and n_dropped.  A null text counts as one
    empty line and becomes empty.  Rows without an id keep all lines; rows
    repeated under one id do not count against each other.  All documents must
    be in the index.  To clean only a few of its documents, give their
    :func:`line_references` too: then no others are read.
    """
    dropped = (probable_repeats(index, references).join(index.repeated, KEY).filter("doc_id > first_doc")
               .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("drop")))
    added = StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    schema = StructType(documents.schema.fields + added.fields)
    text_at = documents.columns.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, drops = batch.column(0).flatten(), batch.column(1)
            texts, counts = [], []
            for text, drop in zip(columns[text_at], drops):
                lines, gone = (text.as_py() or "").split("\n"), set(drop.as_py() or ())
                counts.append((len(lines), len(gone)))
                texts.append("\n".join(line for at, line in enumerate(lines) if at not in gone) if gone
                             else text.as_py() or "")
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([c[i] for c in counts], pa.int64()) for i in range(2))], names=schema.names)

    # The lists of places are far smaller than the texts, so they are hashed and the texts need no sort.
    # Each row travels in one column, so that its names cannot clash with those of the join.
    here = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return (here.join(dropped.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
            .select("row", "drop").mapInArrow(rebuild, schema))
