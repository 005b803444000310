"""SimHash fingerprints and the components of near copies, against brute force."""

import re

import numpy as np
import pytest
import xxhash

from crownlens.llm import simhash
from crownlens.llm.simhash import fingerprint, fingerprint_links, keep_one_of_each, link_near_copies
from crownlens.operators.components import connected_components


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c", "A B c d", "a b c d e", "É x y\x0bz w\x1cv u É x", "tick tock " * 50])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def brute_components(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("meeting", [20_000, 8])
def test_links_connect_what_all_close_pairs_connect(spark, monkeypatch, meeting):
    monkeypatch.setattr(simhash, "MEETING", meeting)
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 2**64, 40, dtype=np.uint64)]
    for _ in range(160):
        x = prints[rng.integers(len(prints))]
        for b in rng.choice(64, rng.integers(1, 8), replace=False):
            x ^= 1 << int(b)
        prints.append(x)
    prints = sorted(set(prints))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(prints)
    by_want, by_got = {}, {}
    for p, w in zip(signed, want):
        by_want.setdefault(w, set()).add(p)
        by_got.setdefault(got.get(p, p), set()).add(p)
    assert sorted(map(sorted, by_want.values())) == sorted(map(sorted, by_got.values()))


def test_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog " * 6
    rows = [(5, base, 1), (3, base.upper(), 2), (9, "something else entirely here now", 3), (7, None, 4), (8, " ", 5), (9, "something else entirely here now", 3), (None, base, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id) for r in link_near_copies(docs).collect()}
    assert got == {(5, 3), (3, 3), (None, 3), (9, 9), (7, 7), (8, 7)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert link_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (None, 1), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
