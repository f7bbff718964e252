"""Vector searches against brute force, on made-up vectors with ties, copies and odd rows."""

import numpy as np
import pytest

from feedpulse.llm import nearest, vector_search
from feedpulse.llm.hard_negatives import hard_negatives, packed_products
from feedpulse.llm.nearest import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, query string, id string"


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8)) / 3
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.02 * (i % 4)).tolist(), i % 3) for i in range(150)]
    rows += [(150 + i, rows[0][1], i % 2) for i in range(40)]
    rows += [(190, None, 0), (191, [None] * 8, 0), (192, [float("nan")] * 8, 0), (193, [float("inf")] * 8, 1), (194, [0.0] * 8, 0)]
    rows += [(195, rows[3][1], None), (196, [1.0, 2.0], 0), (197, [1.0, 2.5], 0), (198, [3.0, 1.0], 1), (199, [], 0), (200, [1e12] * 8, 0), (201, [1e12] * 8, 1)]
    return rows


@pytest.fixture(scope="module")
def vectors(spark, made):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in made], SCHEMA).repartition(3)


def usable(rows):
    return {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}


def ranked(whole, i):
    """(score, id) of all other vectors of equal length, best first."""
    found = [(min(sum(a * b for a, b in zip(whole[i], x)), vector_search.MOST), j) for j, x in whole.items() if j != i and len(x) == len(whole[i])]
    return sorted(found, key=lambda hit: (-hit[0], hit[1]))


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 10, "HELD_BYTES": 2000}])
def test_nearest_vectors(vectors, made, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(vector_search, name, value)
    whole = usable(made)
    got = sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 3 = 0"), k=4).collect()))
    assert got == sorted((i, n + 1, j, s) for i in whole if i % 3 == 0 for n, (s, j) in enumerate(ranked(whole, i)[:4]))
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_unreachable_runs_are_skipped(monkeypatch):
    monkeypatch.setattr(nearest, "RUN", 16)
    rng = np.random.default_rng(6)
    # twenty far apart clusters
    x = np.floor(np.repeat(rng.normal(size=(20, 16)) * 200, 50, axis=0) + rng.normal(size=(1000, 16)) * 3)
    seen = []
    monkeypatch.setattr(nearest, "products", lambda a, b: seen.append(len(a) * len(b)) or vector_search.products(a, b))
    ids = np.arange(1000)
    wanted = vector_search.pa.table({"query": ids[::10], "low": np.full(100, vector_search.LEAST)})
    row, at, score = nearest.pivot_search({16: nearest.far_apart(x, 32)})(ids, ids, x)(wanted, x[::10], 3)
    assert sum(seen) < 100 * 1000 / 2
    for i in range(100):
        scores = (x @ x[10 * i]).astype(int)
        best = [j for j in np.lexsort((ids, -scores)) if j != 10 * i][:3]
        assert at[row == i].tolist() == best and score[row == i].tolist() == scores[best].tolist()


def test_hard_negatives(vectors, made):
    whole, label = usable(made), {i: tag for i, _, tag in made}
    whole = {i: x for i, x in whole.items() if label[i] is not None}
    want = []
    for i in (i for i in whole if i % 2 == 0):
        hits = ranked(whole, i)
        for p, positive in [hit for hit in hits if label[hit[1]] == label[i]][:5]:
            below = [hit for hit in hits if label[hit[1]] != label[i] and 80 * p <= 100 * hit[0] <= 100 * p][:5]
            want += [(i, positive, n + 1, j, p, s) for n, (s, j) in enumerate(below)]
    assert sorted(map(tuple, hard_negatives(vectors, vectors.where("vec_id % 2 = 0")).collect())) == sorted(want)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 40, 300, 1 << 20, 1 << 30])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a, b = (rng.integers(-most, most + 1, (n, 64)) for n in (9, 31))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert packed_products(a.astype(float), b.astype(float)).tolist() == want
