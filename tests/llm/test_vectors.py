"""Near-duplicate embeddings and whitening against plain numpy."""

import math
import os

import numpy as np
import pytest

from ledgermatch.llm import vector_dedup, whitening

VECTORS = "vec_id long, embedding array<float>, label int, node string, steps string"


def _expected(rows, similarity=0.98):
    """n_links and component_id by comparing all pairs."""
    usable = lambda e: e and any(e) and all(c is not None and math.isfinite(c) for c in e)
    known = sorted((i, label, np.array(e, np.float32).astype(float)) for i, e, label, *_ in rows if usable(e) and label is not None)
    links = {i: [] for i, *_ in rows}
    for i, label, e in known:
        links[i] = [j for j, other, f in known if i != j and other == label and len(e) == len(f)
                    and e @ f / np.linalg.norm(e) / np.linalg.norm(f) >= similarity]
    component = {i: i for i in links}
    changed = True
    while changed:
        least = {i: min([component[i], *(component[j] for j in js)]) for i, js in links.items()}
        changed, component = least != component, least
    return {i: (len(js), component[i], component[i] == i) for i, js in links.items()}


def _found(table):
    found = vector_dedup.group_vectors(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = found.collect()
    assert len(rows) == len({r["vec_id"] for r in rows})
    return {r["vec_id"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("block", [7, 8000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 20)
    random = np.random.default_rng(3)
    seeds = random.normal(size=(30, 16))
    rows = []
    for i in range(400):
        # A third of the vectors are near-duplicates of one, others of a few; every tenth is a copy.
        seed = seeds[0 if i % 3 == 0 else i % 30] * random.choice([1, 1, 2])
        noise = 0 if i % 10 == 0 else random.choice([0.02, 0.06, 0.5])
        rows.append((1000 - i, (seed + noise * random.normal(size=16)).tolist(), i % 2, "n", "s"))
    nan = float("nan")
    rows += [(1, None, 0, "", ""), (2, [], 0, "", ""), (3, [0.0] * 16, 0, "", ""), (4, [None] * 16, 0, "", ""),
             (5, [nan] * 16, 0, "", ""), (6, [1.0, float("inf")], 0, "", ""), (7, rows[0][1], None, "", ""),
             (8, rows[0][1], None, "", ""), (9, [1.0, 2.0, 3.0], 0, "", ""), (10, [1.0, 2.0, 3.01], 0, "", "")]
    found, expected = _found(spark.createDataFrame(rows, VECTORS)), _expected(rows)
    linked = sum(n for n, *_ in expected.values())
    assert linked > 5000 and all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, *_ in found.values()) >= 0.99 * linked
    assert {i: f[1:] for i, f in found.items()} == {i: e[1:] for i, e in expected.items()}


def test_no_vectors_and_repeated_rows(spark):
    assert vector_dedup.group_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    rows = [(5, [1.0, 2.0], 1, "", ""), (5, [1.0, 2.0], 1, "", ""), (3, [2.0, 4.1], 1, "", "")]
    found = vector_dedup.group_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, found)) == [(3, 2, 3, True), (5, 2, 3, False), (5, 2, 3, False)]


def test_cells_are_visited_in_order():
    random = np.random.default_rng(1)
    left, right = random.random(9), random.random(7)
    costs = left[:, None] + right[None]
    visited = list(vector_dedup.traverse(left, right, 1.1))
    assert [costs[cell] for cell in visited] == sorted(costs[costs <= 1.1])
    assert len(set(visited)) == len(visited)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_whitening_equals_an_eigendecomposition(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet"))
    found = whitening.whiten(table).toPandas()
    rows = {r["vec_id"]: r["embedding"] for r in table.collect()
            if r["embedding"] and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    x = np.floor(256 * np.array(list(rows.values()), float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (x - total / n) @ directions / np.sqrt(values)
    table = found.pivot(index="vec_id", columns="component").loc[list(rows)]
    given = table["whitened"].to_numpy()
    given *= np.sign((given * expected).sum(axis=0))
    assert len(found) == 4 * len(rows) and np.abs(given - expected).max() < 1e-9
    assert table["deviation"][1].map(int).tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    assert np.allclose(table["explained"].iloc[0], values / np.trace(np.cov(fit.T, bias=True)))


def test_whitening_of_few_and_odd_vectors(spark):
    whiten = lambda rows: whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert whiten([]) == [] and whiten([(1, None, 0, "", ""), (2, [], 0, "", "")]) == []
    assert whiten([(1, [1.0, 2.0], 0, "", ""), (2, [1.0, 2.0], 0, "", "")]) == []
    # On one line there is one direction; the copy counts once, the short vector not at all.
    rows = whiten([(1, [1.0, 2.0], 0, "", ""), (1, [1.0, 2.0], 0, "", ""), (2, [2.0, 4.0], None, "", ""), (3, [9.0], 0, "", "")])
    assert sorted((r["vec_id"], r["component"], r["n"], round(abs(r["whitened"]), 9), round(r["explained"], 9)) for r in rows) == [
        (1, 1, 2, 1, 1), (1, 1, 2, 1, 1), (2, 1, 2, 1, 1)]


def test_directions_of_a_known_spectrum():
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(300, 300)))[0]
    spectrum = np.r_[9.0, 8.99, 5.0, 4.9, np.linspace(4.8, 0, 296)]
    values, directions = whitening.leading_directions(lambda block: turn @ (spectrum[:, None] * (turn.T @ block)), 300, 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12)
    assert np.abs(np.abs(directions.T @ turn[:, :4]) - np.eye(4)).max() < 1e-9
