"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from sifter.llm import vector_duplicates

ROWS = "vec_id long, embedding array<double>"


def by_hand(ids, vectors, least=0.9):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= least
    root = np.array(ids)
    while True:
        lower = np.where(linked, root, max(ids)).min(axis=1)
        if (lower == root).all():
            return {i: (int(n) - 1, int(r), i == r) for i, n, r in zip(ids, linked.sum(axis=1), root)}
        root = lower


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    own = random.standard_normal((3000, 24))
    own[100:400] = own[7] + 0.03 * random.standard_normal((300, 24))                             # a large group of near copies
    own[500:560] = own[8]                                                                        # and one of copies
    own[600:900] = own[900:1200] + random.uniform(0, 0.5, (300, 1)) * random.standard_normal((300, 24))  # pairs of all similarities
    own[1500:1540] = 1e200 * own[1600:1640]
    return own


def test_links_are_those_of_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 64)  # cells of several blocks
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 30)   # and many cells
    ids = [3 * i + 1 for i in range(len(vectors))]
    odd = [(90_000, None), (90_001, [0.0] * 24), (90_002, [float("nan")] * 24), (90_003, [1.0] * 23 + [None]), (90_004, [1.0] * 3), (90_005, [])]
    rows = spark.createDataFrame([*zip(ids, vectors.tolist()), *odd], ROWS).selectExpr("*", "'clash' as code").repartition(6)
    found = {r.vec_id: tuple(r)[1:] for r in vector_duplicates.vector_groups(rows).collect()}
    assert {i: found.pop(i) for i, _ in odd} == {i: (0, i, True) for i, _ in odd}
    scaled = np.where(np.abs(vectors) > 1e100, vectors / 1e200, vectors)
    expected = by_hand(ids, scaled)
    assert found.keys() == expected.keys() and all(found[i][0] <= expected[i][0] for i in ids)  # no link below the threshold
    assert sum(found[i][0] for i in ids) >= 0.95 * sum(own[0] for own in expected.values())
    few = [i for i in ids if 0 < expected[i][0] < 40]
    assert sum(found[i][0] for i in few) >= 0.9 * sum(expected[i][0] for i in few)
    assert np.mean([found[i][1:] == expected[i][1:] for i in ids]) > 0.97


def test_few_and_repeated_vectors(spark):
    assert vector_duplicates.vector_groups(spark.createDataFrame([], ROWS)).count() == 0
    assert [tuple(r) for r in vector_duplicates.vector_groups(spark.createDataFrame([(4, None)], ROWS)).collect()] == [(4, 0, 4, True)]
    rows = [(5, [1.0]), (5, [1.0]), (3, [2.0]), (9, [-1.0]), (None, [1.0])]
    found = vector_duplicates.vector_groups(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(["(5, 3, 3, False)"] * 2 + ["(3, 3, 3, True)", "(9, 0, 9, True)", "(None, 3, 3, False)"])


def test_trees_join_what_links_connect():
    linked = np.zeros((4, 5), dtype=bool)
    linked[[0, 0, 1, 1, 3], [0, 2, 1, 2, 4]] = True
    rows, columns = vector_duplicates._tree(linked)
    assert rows.tolist() == [0, 0, 4, 3] and columns.tolist() == [0, 0, 0, 4, 3]
