"""Exact shard sizes, whole results and an even spread."""

import zlib
from collections import Counter

import numpy as np

from crownlens.llm import sharding
from crownlens.llm.sharding import communication_matrix, shard_documents


def test_matrix_has_its_sums_and_the_expected_mean():
    sent, received = np.array([5, 0, 11]), np.array([4, 6, 6])
    drawn = np.array([communication_matrix(sent, received, s) for s in range(2000)])
    assert (drawn.sum(axis=2) == sent).all() and (drawn.sum(axis=1) == received).all()
    assert np.abs(drawn.mean(axis=0) - np.outer(sent, received) / 16).max() < 0.1


def test_every_row_gets_one_place(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    texts = [None, "", "é", "same", "same"] + [f"text {i}" for i in range(998)]
    docs = spark.createDataFrame([(None if i == 7 else i // 2 if i < 300 else i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    got = shard_documents(docs).collect()
    want = Counter((i, len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t, _ in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s]))
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id and r.doc_id >= 300]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15


def test_small_tables(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(3)], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shard_documents(docs).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shard_documents(docs.limit(0)).count() == 0
