"""Near-duplicate vectors against all pairs; the vectors are made up for the tests."""

import numpy as np
import pytest

from scoreline.llm import embedding_dedup
from scoreline.llm.embedding_dedup import block_links, near_duplicate_vectors, quantise

SCHEMA = "vec_id long, label int, embedding array<float>, node long, tile int"


def _brute(rows, least=0.98):
    usable = {i: np.array(v, float) for i, label, v, *_ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, x, *_ in rows}
    links, root = {i: set() for i in label}, {i: i for i in label}
    for i, x in usable.items():
        for j, y in usable.items():
            if i < j and label[i] == label[j] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links[i].add(j)
                links[j].add(i)
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            low = min([root[i], *(root[j] for j in others)])
            changed |= low < root[i]
            root[i] = low
    return {i: (len(links[i]), root[i], root[i] == i) for i in label}


@pytest.mark.parametrize("size", [3, 64])
def test_equals_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    rows = []
    for i in range(500):
        new = rng.normal(size=size)
        if rows and rng.random() < 0.7:
            new = np.array(rows[rng.integers(len(rows))][2]) + rng.choice([0, 0.05, 0.2]) * rng.normal(size=size)  # chains of small changes
        rows.append((i, int(rng.integers(3)), new.astype(np.float32).tolist(), 1, 1))
    rows += [(900, 1, None, 1, 1), (901, 1, [], 1, 1), (902, None, rows[0][2], 1, 1), (903, 1, [0.0] * size, 1, 1), (904, 1, [None] * size, 1, 1)]
    rows += [(905, 1, [float("nan")] * size, 1, 1), (906, 1, [float("inf")] * size, 1, 1), (907, rows[0][1], [4 * x for x in rows[0][2]], 1, 1), (908, 1, [1.0], 1, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _brute(rows)
    assert len(got) == len(rows)


def test_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 50)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    rows = [(i, 1, (base[i % 40] + 0.05 * rng.normal(size=8)).tolist(), None, None) for i in range(400)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _brute([(i, x, np.float32(v).tolist()) for i, x, v, *_ in rows])


def test_rounding_never_hides_a_link():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 32)) * np.exp(3 * rng.normal(size=32))  # a few dimensions dominate
    y = x + 0.1 * rng.normal(size=x.shape) * np.abs(x)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    a, b = block_links(x, y, 0.98)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(v.tolist() for v in np.nonzero(x @ y.T >= 0.98))))
    codes, scales, shown, missed = quantise(x)
    other, steps, _, lost = quantise(y)
    error = np.abs((codes * scales[:, None]) @ (other * steps[:, None]).T - x @ y.T)
    assert (error <= shown[:, None] * lost + missed[:, None] + 1e-12).all()


def test_odd_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, 1, [1.0, 2.0], 1, 1), (2, 1, [1.0, 2.0], 1, 1), (2, 1, [1.0, 2.0], 1, 1), (5, 1, [1.0, 2.0], 1, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == [(0, 0, None, True), (2, 2, 2, True), (2, 2, 2, True), (5, 2, 2, False)]
