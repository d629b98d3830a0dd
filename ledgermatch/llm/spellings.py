"""Groups spelling variants: words one edit apart, led by the most frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by a
distance of at most two.  The words are therefore points in a k-d tree over
length and letter counts, and each word looks for neighbours only in the leaves
whose box such a step can reach: among words of its own length one letter may
rise and one may fall, among those one letter longer one may rise.  Words that
meet in a leaf are then compared letter by letter.

The tree is grown from the words themselves, its top from a bounded sample and
each part below in a task of its own.  It only says where to look, so how well
it is balanced does not change the result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.words import ascii_lower
from ledgermatch.session import materialize

#: Runs of letters once A-Z are in lower case: a-z and the letters of Latin-1.
LETTER_RUN = r"[a-z\u00C0-\u00FF]+"
N_LETTERS = len(string.ascii_lowercase) + 64
#: The axis after the letters holds the word's length.
LENGTH = N_LETTERS
#: Most words in a leaf, unless they have the same letters.
LEAF_WORDS = 256
#: Words, about, whose part of the tree one task grows.
PART_WORDS = 50_000
#: Most words, about, from which the top of the tree is grown.
SAMPLE_WORDS = 100_000
FREE, SPENT = -1, -2


class Tree(NamedTuple):
    """Nodes by number, the root first: points with more than ``cut`` on ``axis`` are under ``high``; leaves have axis -1."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often it has each letter, and its length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + len(string.ascii_lowercase))
    places = np.repeat(np.arange(len(words)), lengths) * (N_LETTERS + 1) + letters
    counts = np.bincount(places, minlength=len(words) * (N_LETTERS + 1)).reshape(-1, N_LETTERS + 1)
    counts[:, LENGTH] = lengths
    return counts


def grow(points: np.ndarray, most: int) -> Tree:
    """A k-d tree whose leaves hold up to ``most`` of the points, or more equal ones; lengths are parted first."""
    nodes, waiting = [[-1, 0, 0, 0]], [(0, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= most:
            continue
        own = points[rows]
        cuts = np.minimum(np.median(own, axis=0).astype(np.int64), own.max(axis=0) - 1)
        above = (own > cuts).mean(axis=0)
        axis = LENGTH if above[LENGTH] < 1 else int(np.abs(above - 0.5).argmin())
        if above[axis] == 1:
            continue
        high = own[:, axis] > cuts[axis]
        nodes[node] = [axis, int(cuts[axis]), len(nodes), len(nodes) + 1]
        waiting += [(len(nodes), rows[~high]), (len(nodes) + 1, rows[high])]
        nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
    return Tree(*np.array(nodes, np.int32).T)


def leaves_near(tree: Tree, points: np.ndarray, rise: bool = False, fall: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``points``, leaf): the leaves a point can reach if one letter may rise and one may fall by one."""
    rows, node = np.arange(len(points)), np.zeros(len(points), np.int64)
    # The letter that has risen or fallen on the way, if any.
    up, down = np.full(len(points), FREE if rise else SPENT), np.full(len(points), FREE if fall else SPENT)
    found = []
    while len(rows):
        leaf = tree.axis[node] < 0
        found.append((rows[leaf], node[leaf]))
        rows, node, up, down = (x[~leaf] for x in (rows, node, up, down))
        axis, cut = tree.axis[node], tree.cut[node]
        count = points[rows, axis] + (up == axis) - (down == axis)
        high, letter = count > cut, axis != LENGTH
        rises = letter & (count == cut) & (up == FREE) & (down != axis)
        falls = letter & (count == cut + 1) & (down == FREE) & (up != axis)
        steps = ((slice(None), np.where(high, tree.high[node], tree.low[node]), up, down),
                 (rises, tree.high[node], axis, down), (falls, tree.low[node], up, axis))
        rows, node, up, down = (np.concatenate(parts) for parts in zip(
            *((rows[chosen], to[chosen], u[chosen], d[chosen]) for chosen, to, u, d in steps)))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (rows, node)


def _leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    rows, leaves = leaves_near(tree, points)
    return leaves[np.argsort(rows)]


def _grown(words: DataFrame) -> Tree:
    """The tree over all ``words``; what reaches the driver is the sample and one node for about every hundred words."""
    n_words = words.count()
    share = -(-n_words // SAMPLE_WORDS) or 1
    sample = [r["word"] for r in words.select("word").filter(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).collect()]
    parts = -(-n_words // PART_WORDS) or 1
    top = grow(letter_counts(sample), -(-len(sample) // parts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = letter_counts(batch.column(0).to_pylist())
            letters = np.array([xxhash.xxh64_intdigest(point.tobytes()) for point in points], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_leaf_of(top, points), pa.int32()), pa.array(letters.view(np.int64))],
                names=["word", "part", "letters"])

    def grow_part(rows: pd.DataFrame) -> pd.DataFrame:
        tree = grow(letter_counts(rows["word"].tolist()), LEAF_WORDS)
        return pd.DataFrame([[rows["part"].iloc[0], *(x.tolist() for x in tree)]],
                            columns=["part", *Tree._fields])

    # Words with the same letters are one point, however many they are.
    points = (words.select("word").mapInArrow(place, "word string, part int, letters long")
              .groupBy("part", "letters").agg(F.min("word").alias("word")))
    grown = points.groupBy("part").applyInPandas(
        grow_part, "part int, " + ", ".join(f"{name} array<int>" for name in Tree._fields)).toPandas()
    nodes = np.array(top).T
    for _, part in grown.sort_values("part").iterrows():
        more = np.array([part[name] for name in Tree._fields], np.int32).T
        # The part's root takes the place of the top's leaf; its other nodes follow at the end.
        more[more[:, 0] >= 0, 2:] += len(nodes) - 1
        nodes[part["part"]] = more[0]
        nodes = np.concatenate([nodes, more[1:]])
    return Tree(*np.ascontiguousarray(nodes.T))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by exactly one edit, each once: a, a_n, b, b_n."""
    tree = words.sparkSession.sparkContext.broadcast(_grown(words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                points = letter_counts(batch.column(0).to_pylist())
                odd = (points[:, :N_LETTERS] & 1).astype(np.uint8)
                odd[:, :N_LETTERS - 64] ^= odd[:, 64:]
                own = _leaf_of(tree.value, points)
                rows, leaves = leaves_near(tree.value, points, rise=True, fall=True)
                # Two words of one length meet once, in the later leaf.
                later = leaves >= own[rows]
                longer = points.copy()
                longer[:, LENGTH] += 1
                more_rows, more_leaves = leaves_near(tree.value, longer, rise=True)
                size = len(tree.value.axis)
                both = np.unique(np.concatenate([rows[later] * size + leaves[later], more_rows * size + more_leaves]))
                ends = np.searchsorted(both, np.arange(len(points) + 1) * size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.packbits(odd[:, :64], axis=1).view(np.int64)[:, 0]),
                     pa.array(own, pa.int32()), pa.ListArray.from_arrays(
                         pa.array(ends, pa.int32()), pa.array(both % size, pa.int32()))],
                    names=["word", "n", "odd", "leaf", "near"])

    placed = materialize(words.select("word", "n").mapInArrow(
        search, "word string, n long, odd long, leaf int, near array<int>"), "placed-words")
    left = placed.select("word", "n", "odd", F.col("leaf").alias("own"), F.explode("near").alias("leaf")).alias("l")
    right = placed.select("word", "n", "odd", "leaf").alias("r")
    longer = F.char_length("r.word") - F.char_length("l.word")
    later = (F.col("l.own") < F.col("r.leaf")) | ((F.col("l.own") == F.col("r.leaf")) & (F.col("l.word") < F.col("r.word")))
    once = (longer == 1) | ((longer == 0) & later)
    # An edit makes at most two letters change from an odd to an even count or back.
    alike = F.bit_count(F.col("l.odd").bitwiseXOR(F.col("r.odd"))) <= 2
    return (left.join(right, (F.col("l.leaf") == F.col("r.leaf")) & alike & once
                      & (F.levenshtein("l.word", "r.word", 1) == 1))
            .select(F.col("l.word").alias("a"), F.col("l.n").alias("a_n"), F.col("r.word").alias("b"),
                    F.col("r.n").alias("b_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends; each round doubles the steps taken."""
    hops = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hops = materialize(hops.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if hops.filter("moved").isEmpty():
            return hops.select("word", "root")


def words_in(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in ``documents`` (doc_id, text), with A-Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(LETTER_RUN), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def group_spellings(words: DataFrame, min_letters: int = 5, min_count: int = 3, lead: int = 2) -> DataFrame:
    """Which more frequent word each word is probably a variant of.

    ``words`` has a row for each occurrence of a ``word`` made of letters as
    :func:`words_in` gives them; nulls and other columns are ignored.  Words of
    ``min_letters`` or more that occur ``min_count`` times are compared.  One row each:
    word, form (the most frequent word one edit away, ties to the first in
    code-point order, if it is ``lead`` times as frequent, else null), root
    (where the forms lead in the end, the word itself without any), n, n_near
    (words one edit away) and form_n.  Without such words the result is empty.
    """
    counted = (words.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .filter(F.col("n") >= min_count))
    counted = materialize(counted, "counted-words")
    pairs = materialize(near_words(counted), "near-words")
    near = (pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("to"))
            .unionByName(pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("to")))
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min("to").alias("to")))
    leads = -F.col("to.less") >= lead * F.col("n")
    found = materialize(counted.join(near, "word", "left").select(
        "word", F.when(leads, F.col("to.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("to.less")).alias("form_n")), "spellings")
    return (found.join(_roots(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
