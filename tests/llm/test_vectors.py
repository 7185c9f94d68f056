"""Vector operators against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.llm import nearest_vectors, vector_duplicates
from runlens.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 8))
    base[100:200] = base[0] + draw.normal(size=(100, 8)) * 0.15
    base[200:240] = base[1]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    return [(i, [float(np.float32(x)) for x in v], 0, "x") for i, v in enumerate(base)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1, "y")]


def test_search(spark, rows):
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA)).selectExpr("vec_id", "transform(vector, x -> cast(floor(x * 1024) as double)) as vector").cache()
    found = nearest_vectors.search(vectors, vectors.where("vec_id % 20 = 0"), k=7, pivots=5, rings=6).collect()
    known = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    for q in (i for i in known if i % 20 == 0):
        want = sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert nearest_vectors.search(vectors.where("false"), vectors, k=7).count() == 0


@pytest.mark.parametrize("cell_rows,block_rows", [(20, 1024), (100, 16)])
def test_links(spark, rows, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: r for r in vector_duplicates.vector_links(df).collect()}
    ids, vectors = np.arange(300), np.array([r[1] for r in rows[:300]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    close, component = vectors @ vectors.T >= 0.95, ids.copy()
    for _ in ids:
        component = np.where(close, component, 10**9).min(1)
    assert [found[i].n_links for i in ids] == (close.sum(1) - 1).tolist()
    assert [found[i].component_id for i in ids] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(1000, 1007))
    other = [(i, [1.0, float(i // 2 % 2), 0.5], 0, "x") for i in range(2000, 2006)]  # another length: 0, 1, 4 and 5 are equal, so are 2 and 3
    more = {r.vec_id: r for r in vector_duplicates.vector_links(df.union(spark.createDataFrame(other, SCHEMA))).collect()}
    assert [(more[2000 + i].n_links, more[2000 + i].component_id - 2000) for i in range(6)] == [(3, 0), (3, 0), (1, 2), (1, 2), (3, 0), (3, 0)]
    assert all(more[i] == r for i, r in found.items())
    assert len(found) == len(rows) and vector_duplicates.vector_links(df.where("false")).count() == 0
