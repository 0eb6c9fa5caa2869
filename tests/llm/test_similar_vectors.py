"""Linked vectors on small rows made up for the tests, odd ones included, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from urbanpulse.llm import cover_tree, similar_vectors


def groups_by_all_pairs(linked: np.ndarray, ids: list) -> list:
    """Smallest id that each row reaches."""
    lowest = list(ids)
    changed = True
    while changed:
        best = [min(lowest[k] for k in {at, *np.flatnonzero(row).tolist()}) for at, row in enumerate(linked)]
        changed, lowest = best != lowest, best
    return lowest


def clustered(rng, many: int, size: int, clusters: int) -> np.ndarray:
    vectors = rng.normal(size=(many, size))
    for spread in rng.choice([0.01, 0.1, 0.2, 0.35], clusters):
        at = rng.choice(many, many // 6, replace=False)
        vectors[at] = rng.normal(size=size) + rng.normal(size=(len(at), size)) * spread
    return vectors


@pytest.mark.parametrize("many,size,clusters,similarity", [(1, 4, 0, 0.9), (400, 3, 2, 0.93), (900, 32, 4, 0.93), (900, 6, 2, 0.8)])
def test_trees_find_every_link(many, size, clusters, similarity):
    rng = np.random.default_rng(many + size)
    sides = [similar_vectors.unit(clustered(rng, many, size, clusters)) for _ in range(2)]
    sides[1][: many // 3] = similar_vectors.unit(sides[0][: many // 3] + 0.02)
    weights = [rng.integers(1, 4, many) for _ in sides]
    trees = [cover_tree.CoverTree(*side, np.sqrt(2 - 2 * similarity)) for side in zip(sides, weights, strict=True)]
    places = np.arange(many), np.arange(many, 2 * many)

    groups = cover_tree.Groups(many)
    linked = sides[0] @ sides[0].T >= similarity
    np.fill_diagonal(linked, False)
    counts, = cover_tree.Links(trees[0], trees[0], similarity, groups, (places[0], places[0])).counts()
    assert (counts == linked @ weights[0]).all()
    assert groups.root.tolist() == groups_by_all_pairs(linked, list(range(many)))

    linked = sides[0] @ sides[1].T >= similarity
    counts = cover_tree.Links(*trees, similarity, cover_tree.Groups(2 * many), places).counts()
    assert (counts[0] == linked @ weights[1]).all() and (counts[1] == linked.T @ weights[0]).all()


@pytest.mark.parametrize("block", [similar_vectors.BLOCK_NUMBERS, 600])  # one block a label, and many cells and blocks
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK_NUMBERS", block)
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 500, 6, 4)
    vectors[100:150] = vectors[7]  # one vector many times
    vectors[150:160] = vectors[8] * 3  # and one that is only longer
    labels = rng.choice([1, 1, 1, 2], 500)
    ids = rng.permutation(5000)[:500]
    rows = [(int(i), v.tolist(), int(label), "x", 1) for i, v, label in zip(ids, vectors, labels, strict=True)]
    rows += [(int(ids[9]), rows[3][1], rows[3][2], "x", 1), rows[4], rows[4]]  # a repeated id, and repeated rows
    alone = [(None, rows[0][1], 1), (9001, None, 1), (9002, [0.0] * 6, 1), (9003, [float("nan")] * 6, 1), (9004, [None] * 6, 1), (9005, rows[0][1], None), (9006, [], 1), (9007, [1.0], 1)]
    table = spark.createDataFrame(rows + [(*row, "x", 1) for row in alone], "vec_id long, embedding array<double>, label int, id string, n_links int")

    units = similar_vectors.unit(np.array([row[1] for row in rows]))
    linked = (units @ units.T >= 0.93) & np.equal.outer([row[2] for row in rows], [row[2] for row in rows])
    np.fill_diagonal(linked, False)
    expected = list(zip([row[0] for row in rows], linked.sum(axis=1).tolist(), groups_by_all_pairs(linked, [row[0] for row in rows]), strict=True))
    expected += [(row[0], 0, row[0]) for row in alone]
    order = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(map(tuple, similar_vectors.similar_groups(table).collect()), key=order) == sorted(expected, key=order)


def test_no_vectors(spark):
    assert similar_vectors.similar_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
