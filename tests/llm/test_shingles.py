"""Array hashing of words and shingles against plain Python."""

import re

import numpy as np

from crownlens.llm.shingles import FOLD, shingle_hashes, text_shingles, word_hashes, word_spans


def words_of(text):
    return re.findall(rb"[^ ]+", text.translate(FOLD))


def test_equal_words_have_equal_hashes_wherever_they_stand():
    rng = np.random.default_rng(0)
    pool = [bytes(rng.integers(97, 101, rng.integers(1, 6)).astype(np.uint8)) for _ in range(300)] + ["été".encode()]
    words = [pool[i] for i in rng.integers(0, len(pool), 60_000)]
    text = b", ".join(words)
    got = word_hashes(*word_spans(text))
    assert words_of(text) == words
    by_word = {}
    for w, h in zip(words, got.tolist()):
        assert by_word.setdefault(w, h) == h
    assert len(set(by_word.values())) == len(by_word)
    shingles = text_shingles(text)
    plain = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    assert len(shingles) == len(plain) and len(set(shingles.tolist())) == len(set(plain))


def test_odd_texts():
    assert all(len(text_shingles(t)) == 0 for t in (None, b"", b" ,. ", b"a b c d"))
    giant = b"x" * 300_000
    a, b = word_hashes(*word_spans(giant + b" y " + giant))[[0, 2]]
    assert a == b != word_hashes(*word_spans(giant + b"x"))[0]
    assert len(shingle_hashes(np.arange(5, dtype=np.uint64))) == 1
