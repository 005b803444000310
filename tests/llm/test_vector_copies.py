"""Near copies among vectors against a comparison of all pairs."""

import numpy as np
import pytest

from crownlens.llm import vector_copies
from crownlens.llm.vector_copies import link_vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, n int, node string"


def plain_links(rows, similarity=0.93):
    """Links and components from all pairs."""
    def fits(v, label):
        return v is not None and label is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if fits(v, lab) else None for _, v, lab in rows]
    links = [[j for j in range(len(rows)) if j != i and a is not None and units[j] is not None and rows[i][2] == rows[j][2] and len(a) == len(units[j]) and a @ units[j] >= similarity] for i, a in enumerate(units)]
    out = []
    for i in range(len(rows)):
        seen, queue = {i}, [i]
        while queue:
            for j in links[queue.pop()]:
                if j not in seen:
                    seen.add(j)
                    queue.append(j)
        least = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), least, rows[i][0] == least))
    return sorted(out)


@pytest.mark.parametrize(("leaf", "meeting"), [(500, 2_000), (20, 2_000), (20, 12)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, leaf, meeting):
    monkeypatch.setattr(vector_copies, "LEAF", leaf)
    monkeypatch.setattr(vector_copies, "MEETING", meeting)
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 24))
    rows = []
    for i in range(500):
        at = int(rng.integers(60)) if i % 3 else 7
        rows.append((1000 - i, (base[at] * (1 + i % 4) + rng.normal(0, 0.1, 24) * (i % 5)).tolist(), int(at % 3)))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [1.0, 0.0], 1), (3002, [2.0, 0.1], 1), (3003, [1e-30] * 24, 1), (3004, [1e30] * 24, 1)]
    rows += [rows[5], (rows[5][0], rows[9][1], rows[9][2])]
    got = link_vector_copies(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    want = plain_links(rows)
    found = sorted(map(tuple, got.collect()))
    assert [r[0] for r in found] == [r[0] for r in want]
    assert sum(r[1] for r in found) >= 0.99 * sum(r[1] for r in want)
    assert all(a[1] <= b[1] for a, b in zip(found, want))
    assert np.mean([a == b for a, b in zip(found, want)]) >= (1.0 if leaf == 500 else 0.97)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, 0, "x")], SCHEMA)
    assert link_vector_copies(vectors.limit(0)).count() == 0
    assert [tuple(r) for r in link_vector_copies(vectors).collect()] == [(1, 0, 1, True)]
