"""Near-duplicate groups of vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import vector_groups as groups


def expected(rows: list[tuple]) -> list[tuple]:
    """n_links and component of each row by comparing all pairs."""
    usable = [i is not None and label is not None and bool(v) and None not in v and np.isfinite(v).all() and any(v) for i, v, label in rows]
    links = {k: set() for k in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            if usable[a] and usable[b] and rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a].add(b)
                    links[b].add(a)
    out = []
    for k, (i, _, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        least = min((rows[j][0] for j in seen), default=i) if i is not None else None
        out.append((i, len(links[k]), least, None if i is None else least == i))
    return sorted(out, key=str)


def made_up_vectors() -> list[tuple]:
    """Groups of close vectors of several widths, exact copies, and vectors that can't be compared, all made up for the test."""
    rng = np.random.default_rng(4)
    rows, size = [], 32
    for group in range(12):
        middle = rng.normal(size=size)
        for _ in range(int(rng.integers(1, 25))):
            rows.append(((middle + rng.normal(scale=0.02 * (group % 7 + 1), size=size)).astype(np.float32).tolist(), group % 3))
    rows += rows[:15] + [(rows[0][0], 9), (rows[0][0], None), (rows[1][0][:5], 0), (rows[1][0][:5], 0), (None, 0), ([], 0), ([0.0] * size, 0), ([0.0] * size, 0)]
    rows += [([None, *rows[2][0][1:]], 0), ([float("nan")] * size, 0), ([float("inf"), *rows[2][0][1:]], 0), ([1e-30 * x for x in rows[3][0]], 0)]
    rows = [(int(i), v, label) for i, (v, label) in zip(rng.permutation(1000), rows)]
    return [*rows, (None, rows[0][1], 0), rows[5]]


@pytest.mark.parametrize("block", [groups.BLOCK, 6])
def test_groups_and_links_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    rows = made_up_vectors()
    found = groups.vector_groups(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, kind int").repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_links_at_the_threshold_are_found():
    rng = np.random.default_rng(6)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 4000, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    kind = np.zeros(len(a), np.int64)
    x, y = groups.cells(a, kind), groups.cells(b, kind)
    meet = ((x == y[:, :, :1]) | (x[:, :, :1] == y)).any(axis=(1, 2))
    assert meet.mean() > 0.99


def test_no_vectors(spark):
    assert groups.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
