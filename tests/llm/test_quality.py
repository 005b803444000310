"""The quality network: gradients, held-out accuracy and odd rows."""

import random

import numpy as np

from crownlens.llm.quality import CHUNK, QualityNetwork, chunks_of, fit_quality, score_quality


def test_chunks_cover_every_run_of_a_filters_width():
    for n in (0, 1, 255, 256, 257, 496, 497, 2000):
        text = bytes(1 + i % 250 for i in range(n))
        rows = [r.tobytes().rstrip(b"\0") for r in chunks_of(text)]
        assert all(any(text[i : i + 6] in r for r in rows) for i in range(n)) and len(rows) == max(1, -(-(n - 16) // 240))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork.fresh(5, 4, rng)
    chunks, starts, labels = rng.integers(1, 256, (9, CHUNK)).astype(np.uint8), np.array([0, 2, 3]), np.array([1, 0, 1])
    for values, gradient in zip(network.parameters(), network.gradients(chunks, starts, labels)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = old + step
            losses.append(network.gradients(chunks, starts, labels)[0])
        values[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(700):
        words = ["".join(rng.choices(["ta", "ke", "mo", "li"], k=rng.randint(1, 4))) for _ in range(rng.choice([20, 80, 600]))]
        if i % 5 == 0:  # junk, made up for this test, at the very end of the text
            words += [f"{w.upper()}!!" for w in words[:20]]
        rows.append((i, " ".join(words), 0.5))
        marks.append((i, int(i % 5 != 0), "x"))
    odd = [(1000, None, 0.1), (1001, "", 0.1), (None, "ta ke", 0.1), (3, rows[3][1], 0.1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double")
    labels = spark.createDataFrame([*marks, marks[3], (None, 1, "x"), (4, None, "x"), (1000, 1, "x")], "doc_id long, quality int, text string")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == 704 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    tested = [r for r in got if r.held_out and r.doc_id < 1000]
    assert sum(r.predicted == int(r.doc_id % 5 != 0) for r in tested) >= 0.97 * len(tested)
    assert len({r.score for r in got if r.doc_id in (1000, 1001)}) == 1
    assert fit_quality(docs, labels.limit(0)) == 0.5 and fit_quality(docs, labels.filter("quality = 1")) == 1.0
    assert score_quality(docs.limit(0), 0.5).count() == 0
