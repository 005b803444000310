"""Encoding against the SentencePiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from crownlens.llm.subwords import CHUNK, Chunk, Subwords, boundary_states, decode_documents, encode_documents, max_plus, read_model


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_own_search_equals_the_library(model):
    words, rng = Subwords(model), random.Random(4)
    for _ in range(60):
        text = "".join(rng.choices("thein gaos  é你▁\n\0<s>X🙂", k=rng.randint(1, 120)))
        ids = words.encode([text])[0]
        assert words.trace(Chunk("", text, "")) == (ids, text)
        assert words.decode(ids) == text.encode()


def test_chunks_traced_by_themselves_give_the_whole_path(model):
    words, rng = Subwords(model), random.Random(8)
    text = "".join(rng.choices(["the", "ing", "tion", "er", "on", "a", "st", "é", "X"], k=400))
    cuts = [0, 101, 350, 700, len(text)]
    parts = [Chunk(text[max(0, a - 40) : a], text[a:b], text[b : b + 40], a > 0, b < len(text)) for a, b in zip(cuts, cuts[1:])]
    matrices = [words.transfer(p) for p in parts]
    a, b, c = matrices[:3]
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))
    states = boundary_states(matrices)
    found = [words.trace(*x) for x in zip(parts, states, states[1:])]
    assert [i for ids, _ in found for i in ids] == words.encode([text])[0]
    assert "".join(covered for _, covered in found) == text


def test_round_trip_of_long_and_odd_texts(spark, model):
    rng = random.Random(9)
    unbroken = "".join(rng.choices("thengiraos", k=3 * CHUNK))
    texts = ["plain words", "", " ", None, "▁ x", "a b " * CHUNK, f"start {unbroken} end {unbroken}", "plain words"]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)] + [(0, texts[0], 5)], "doc_id long, text string, part int")
    encoded = encode_documents(docs, model).cache()
    rows = encoded.collect()
    assert all(r.exact for r in rows if r.doc_id != 3) and [r.tokens for r in rows if r.doc_id == 3] == [None]
    assert {r.doc_id: r.text for r in decode_documents(encoded, model).collect()} == dict(enumerate(texts))
    given = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in (0, 1, 2, 5, 6):
        parts = sorted({r.part: r.tokens for r in rows if r.doc_id == i}.items())
        assert [t for _, part in parts for t in part] == given.encode(texts[i])
    assert encode_documents(docs.limit(0), model).count() == 0
