"""Groups near-duplicate embeddings through an inverted multi-index.

A codebook is trained for each half of the vectors, and each pair of a left
and a right centroid is a cell of a grid.  Every vector is stored in its own
cell.  To find its near-duplicates it visits other cells in the order in which
its two halves lie towards them (a multi-sequence traversal), as far as the
target recall asks.  Vectors that meet in a cell are compared exactly.

Equal vectors are one node however many they are, and a crowded cell is split
into blocks that are compared with each other in separate tasks.  A task
returns how many links each vector has and a tree over the linked ones, never
the pairs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgermatch.llm.near_dedup import connected
from ledgermatch.session import materialize

#: Vectors, about at most, from which the codebooks are trained and the traversal is calibrated.
SAMPLE_ROWS = 20_000
#: Partners at the similarity threshold, simulated to find out how far the traversal has to go.
PROBES = 4_000
RECALL = 0.999
#: The grid has about one cell for so many vectors, up to MOST_CENTROIDS squared.
CELL_ROWS, MOST_CENTROIDS = 500, 256
#: Vectors of a cell, and visitors to it, that one task compares.
BLOCK_ROWS = 8_000


class Grid(NamedTuple):
    """Centroids for both halves, and the greatest cost of a cell worth a visit."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float


def _train(points: np.ndarray, n_centroids: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means from distinct points; one that loses all its points stays where it was."""
    centroids = points[np.linspace(0, len(points) - 1, min(n_centroids, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return np.unique(centroids, axis=0)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squared lengths."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def _costs(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, and the squared distance to the border of every centroid's region."""
    distances = _distances(points, centroids)
    nearest = distances.argmin(axis=1)
    gaps = np.sqrt(np.maximum(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2), 1e-300))
    return nearest, ((distances - distances.min(axis=1)[:, None]) / (2 * gaps[nearest])) ** 2


def traverse(left: np.ndarray, right: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) by rising ``left[i] + right[j]``, up to ``reach``.

    The next cell is always beside one already visited, so only the border of
    the visited part of the grid is kept in order.
    """
    rows, columns = left.argsort(kind="stable"), right.argsort(kind="stable")
    border = [(left[rows[0]] + right[columns[0]], 0, 0)]
    while border:
        cost, i, j = heapq.heappop(border)
        if cost > reach:
            return
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(border, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(border, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))


def fit_grid(sample: np.ndarray, n_vectors: int, similarity: float) -> Grid:
    """Codebooks from a sample of unit vectors, and how far to go for RECALL of the partners at ``similarity``."""
    middle, random = sample.shape[1] // 2, np.random.default_rng(7)
    n_centroids = min(MOST_CENTROIDS, math.ceil(math.sqrt(n_vectors / CELL_ROWS)))
    halves = tuple(_train(part, n_centroids) for part in (sample[:, :middle], sample[:, middle:]))
    probes = sample[random.integers(0, len(sample), PROBES)]
    aside = random.normal(size=probes.shape)
    aside -= (aside * probes).sum(axis=1)[:, None] * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1)[:, None], 1e-300)
    partners = similarity * probes + math.sqrt(1 - similarity ** 2) * aside
    cost = np.zeros(PROBES)
    for part, centroids in zip((slice(None, middle), slice(middle, None)), halves):
        nearest = _distances(partners[:, part], centroids).argmin(axis=1)
        cost += _costs(probes[:, part], centroids)[1][np.arange(PROBES), nearest]
    return Grid(halves, float(np.quantile(cost, RECALL)))


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; ``root`` leads each position to the first of its group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] < root).any():
            root[:] = root[root]


def _finite(vector: Column) -> Column:
    """Whether a vector has components that are all finite, and one that is not zero."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & F.exists(vector, lambda c: c != 0),
                      F.lit(False))


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of an array column at length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, initial=1e-300)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _linked(members: pa.Table, visitors: pa.Table, similarity: float) -> pa.Table:
    """How many vectors each one is linked with, and one linked node that leads to the rest of its group here."""
    rows, names = 1_000, ("node", "copies", "place")
    m, v = ({name: side[name].to_numpy() for name in names} for side in (members, visitors))
    nodes = np.concatenate([m["node"], v["node"]])
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    if len(members) and len(visitors):
        own, other = (_unit(side["vector"].combine_chunks()) for side in (members, visitors))
        for i in range(0, len(own), rows):
            for j in range(0, len(other), rows):
                near = own[i:i + rows] @ other[j:j + rows].T >= similarity
                # Vectors of one block meet in both orders and themselves.
                near &= ((m["place"][i:i + rows, None] != v["place"][None, j:j + rows])
                         | (m["node"][i:i + rows, None] < v["node"][None, j:j + rows]))
                a, b = np.nonzero(near)
                np.add.at(links, a + i, v["copies"][b + j])
                np.add.at(links, len(own) + b + j, m["copies"][a + i])
                merge(root, a + i, len(own) + b + j)
    found = links > 0
    return pa.table({"node": nodes[found], "links": links[found], "to": nodes[root[found]]})


def _visits(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members and visitors of every cell, both split into blocks so that each pair of blocks is one group."""
    hashed = F.xxhash64("node")
    calls = placed.select("node", "copies", "vector", "label", F.col("cell").alias("own"), F.explode("near").alias("cell"))
    sizes = (placed.groupBy("label", "cell").agg(F.count("*").alias("members"))
             .join(calls.groupBy("label", "cell").agg(F.count("*").alias("visitors")), ["label", "cell"])
             .select("label", "cell", *(F.ceil(F.col(side) / BLOCK_ROWS).cast("int").alias(side)
                                        for side in ("members", "visitors"))))
    sizes = materialize(sizes, "cell-sizes")
    every = lambda side: F.explode(F.sequence(F.lit(0), F.col(side) - 1))
    block = lambda side: F.pmod(hashed, F.col(side)).cast("int")
    members = (placed.join(sizes, ["label", "cell"])
               .select("label", "cell", block("members").alias("m"), every("visitors").alias("v"), "node", "copies", "vector")
               .withColumn("place", F.col("m").cast("long")))
    # A vector that stays in its own cell meets the later blocks there, and in its own block the later nodes.
    own = F.when(F.col("own") == F.col("cell"), block("members")).otherwise(-1).cast("long")
    visitors = (calls.join(sizes, ["label", "cell"])
                .select("label", "cell", every("members").alias("m"), block("visitors").alias("v"), "node", "copies", "vector",
                        own.alias("place")).filter("place <= m"))
    # Both come from one table; new names keep their columns apart when the two are grouped together.
    return members, visitors.toDF(*visitors.columns)


def group_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is at least
    ``similarity``.  n_links counts the other rows linked directly, copies
    included, component_id is the smallest vec_id reachable over links, and
    ``kept`` marks that row.  Rows without a label, and vectors that are null,
    empty, zero or hold a null, infinite or NaN component, are linked with nothing.
    Vectors are compared only with those of equally many components.  Rows
    repeated under one id count as copies and share its result.  Other columns
    are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding", F.size("embedding").alias("size"))
    usable = _finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keys = ["label", "high", "low"]
    hashed = rows.select("vec_id", "label", "embedding", "size", usable.alias("usable"), F.xxhash64("embedding").alias("high"),
                         F.xxhash64(F.lit(1), "embedding").alias("low"))
    nodes = materialize(hashed.filter("usable").groupBy(*keys).agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector"),
        F.any_value("size").alias("size")), "distinct-vectors")
    links = None
    for size, count in sorted((r["size"], r["count"]) for r in nodes.groupBy("size").count().collect()):
        found = _links(nodes.filter(F.col("size") == size), count, similarity)
        links = found if links is None else links.unionByName(found)
    classes = nodes.select(*keys, "node", F.col("copies"))
    if links is None:
        links = nodes.select("node", F.col("copies").alias("links"), F.col("node").alias("to"))
    links = materialize(links, "vector-links")
    roots = connected(links.filter("node != to").select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (classes.join(counts, "node", "left").join(roots, "node", "left")
             .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component")))
    return (hashed.select("vec_id", "usable", *keys).join(found.withColumn("usable", F.lit(True)), ["usable", *keys], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(nodes: DataFrame, n_nodes: int, similarity: float) -> DataFrame:
    """node, links and ``to`` for the vectors of one size."""
    share = -(-n_nodes // SAMPLE_ROWS)
    sample = nodes.filter(F.pmod("high", F.lit(share)) == 0).select("vector").toArrow()["vector"].combine_chunks()
    grid = nodes.sparkSession.sparkContext.broadcast(fit_grid(_unit(sample), n_nodes, similarity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (left, right), reach = grid.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                unit = _unit(batch.column(3))
                (i, i_costs), (j, j_costs) = (_costs(part, half) for part, half in (
                    (unit[:, :unit.shape[1] // 2], left), (unit[:, unit.shape[1] // 2:], right)))
                own = i * len(right) + j
                # Two vectors meet once, in the later cell.
                near = [[cell for a, b in traverse(*costs, reach) if (cell := a * len(right) + b) >= here]
                        for here, *costs in zip(own, i_costs, j_costs)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own, pa.int32()), pa.array(near, pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "cell", "near"])

    rows = nodes.select("node", "copies", "label", "vector")
    schema = StructType([*rows.schema, StructField("cell", IntegerType()), StructField("near", ArrayType(IntegerType()))])
    members, visitors = _visits(materialize(rows.mapInArrow(place, schema), "placed-vectors"))
    group = ["label", "cell", "m", "v"]
    return members.groupBy(*group).cogroup(visitors.groupBy(*group)).applyInArrow(
        lambda m, v: _linked(m, v, similarity), "node long, links long, to long")
