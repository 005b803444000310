"""Neighbours against brute force: recall, order, ties and odd vectors."""

import numpy as np
import pytest

from crownlens.llm import neighbours
from crownlens.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("block", [20_000, 60])
def test_recall_and_exact_scores(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 64))
    x = (centres[rng.integers(0, 8, 1500)] * 0.5 + rng.standard_normal((1500, 64))).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:160] = x[40]
    got = nearest_neighbours(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, rank int")).collect()
    x = x.astype(np.float64)
    hits = 0
    for q in range(0, 1500, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 21))
        scores = x @ x[q]
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in mine)
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(13))) if i != q][:20]
        hits += len({i for _, i, _ in mine} & set(want))
        if q in (40, 100):
            assert [i for _, i, _ in mine] == want
    assert hits >= 0.9 * 20 * 75


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (20, [0.0, 0.0]), (40, None), (60, [1.0, None]), (80, [float("nan"), 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0]), (None, [1.0, 1.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(vectors).filter("vec_id = 1").collect()] == [(0, 1, 1, 5.0)]
    assert nearest_neighbours(vectors.limit(0)).count() == 0


def test_few_vectors_are_all_found(spark):
    x = np.random.default_rng(2).standard_normal((25, 64))
    got = nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    for q in (0, 20):
        want = [int(i) for i in np.argsort(-(x @ x[q])) if i != q][:20]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_each_length_is_searched_by_itself(spark):
    x = np.random.default_rng(3).standard_normal((60, 64))
    rows = [(i, v[: 8 if i % 3 == 0 else 64].tolist()) for i, v in enumerate(x)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5).collect()
    for q in (0, 20, 40):
        peers = [i for i in range(60) if len(rows[i][1]) == len(rows[q][1]) and i != q]
        want = sorted(peers, key=lambda i: -np.dot(rows[i][1], rows[q][1]))[:5]
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        assert len(found) == 5 and (q or found == want) and len(set(found) - set(peers)) == 0
