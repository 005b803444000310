"""Compact windows and shared passages, against brute force."""

import random

import numpy as np

from crownlens.llm.passages import compact_windows, cut_repeated_passages, repeated_passages, shared_pieces


def test_windows_cover_each_run_exactly_once():
    rng = np.random.default_rng(3)
    for n in (9, 10, 64, 300):
        hashes = rng.permutation(n).astype(np.uint64)
        windows = list(zip(*(x.tolist() for x in compact_windows(hashes, 10))))
        for start in range(n - 9):
            over = [c for c, left, right in windows if c - left <= start <= c and start + 9 <= c + right]
            assert over == [start + int(np.argmin(hashes[start : start + 10]))]


def test_recurring_hashes_give_few_windows():
    assert len(compact_windows(np.full(1000, 7, np.uint64), 10)[0]) == 100


def test_exact_runs_count_whatever_else_matches_near_them():
    passage, phrase = np.arange(46), np.array([900])
    own = np.r_[np.arange(100, 130), passage, np.arange(200, 210), phrase, np.arange(300, 330)]
    source = np.r_[passage, np.arange(400, 410), phrase, np.arange(500, 520)]
    assert shared_pieces(own, source, 46, 0.8) == [(30, 75, 1.0)]
    # An edited passage stays whole when only the text behind it is too different.
    edited = np.r_[np.arange(40), np.arange(600, 605), np.arange(45, 90)]
    got = shared_pieces(np.r_[edited, np.arange(700, 710), phrase, np.arange(710, 720), 901], np.r_[np.arange(90), np.arange(800, 810), phrase, np.arange(810, 820), 901], 46, 0.8)
    assert [(a, b) for a, b, _ in got] == [(0, 89)] and got[0][2] == 85 / 95


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)]


def test_finds_planted_passages_and_nothing_else(spark):
    rng = random.Random(5)
    shared, edited, short = words(rng, 60), words(rng, 150), words(rng, 40)
    rows = []
    for i in range(40):
        body = words(rng, 300)
        if i % 4 == 1:
            body[100:100] = shared
        if i % 4 == 2:
            part = list(edited)
            part[20 + i] = "changed"
            body += part
        if i % 4 == 3:
            body[50:50] = short
        rows.append((i, " ".join(body) + " é."))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found if r.doc_id % 4 == 1} == {(i, 1) for i in range(5, 40, 4)}
    assert {r.doc_id for r in found if r.doc_id % 4 == 2} == set(range(6, 40, 4))
    assert {r.doc_id % 4 for r in found} == {1, 2}
    for r in found:
        part = rows[r.doc_id][1].rstrip(".").split()[r.first_word : r.first_word + r.words]
        assert len(part) == r.words
        # The edited passage ends its text, so the closing word belongs to it.
        assert part == shared if r.doc_id % 4 == 1 else len(part) == 151 and r.similarity >= 0.8


def test_cutting_keeps_the_first_holder_and_clean_rows(spark):
    rng = random.Random(6)
    shared = " ".join(words(rng, 55))
    rows = [(1, f"Erst ä {shared}", 3, "x"), (2, f"one two {shared.upper()} three", 3, None), (3, shared, 3, "x"), (4, None, 0, "x"), (5, "", 0, "x"), (None, shared, 9, "x"), (6, "same " * 400, 1, "x"), (2, "another text with this id", 25, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    kept = cut_repeated_passages(docs)
    assert kept.columns == docs.columns
    got = {(r.doc_id, r.text, r.n_chars) for r in kept.collect()}
    want = {(r[0], r[1], r[2]) for r in rows if r[0] != 3 and r[1] != rows[1][1]} | {(2, "one two  three", 14)}
    assert got == want
    assert repeated_passages(docs.limit(0)).count() == 0 == cut_repeated_passages(docs.limit(0)).count()


def test_finds_a_repeated_word_that_several_documents_hold(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 70 + 9 * i) + ["same"] * n + words(rng, 80))) for i, n in enumerate((60, 60, 20, 400))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.words, r.source_id) for r in found} == {(1, 79, 60, 0), (3, 97, 400, 0)}


def test_an_earlier_short_quote_hides_no_whole_passage(spark):
    rng = random.Random(9)
    rows, want = [], set()
    for i in range(0, 240, 3):
        passage = words(rng, 50)
        other = passage[:25] + ["changed"] + passage[26:] if i % 2 else passage
        for n, part in enumerate((passage[: 49 - i % 5 * 2], passage, other)):
            rows.append((i + n, " ".join(words(rng, 60 + n) + part + words(rng, 70))))
        want |= {i + 2}
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert want <= {r.doc_id for r in found}
