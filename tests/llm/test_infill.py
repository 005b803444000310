"""Fill-in-the-middle texts: boundary sets, exact cuts and exact restoring."""

import hashlib
import re

import numpy as np
import pytest

from crownlens.llm.infill import ArrayContainer, BitmapContainer, RunContainer, TokenStarts, infill_documents, with_restored_text

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")
TEXTS = [
    None, "", "a", "Two words", "né à Zürich 漢字\r\n", "<P> is a mark", "tail <", "S>head", "word " * 40_000, "." * 70_000, "x" * 200_000,
    "漢" * 30_000 + "ab", "ab" * 32_768 + "c d", "\U0001f600 ok " * 9, "\x00nul",
]


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_token_starts_equal_a_plain_search(text):
    data = text.encode()
    starts = TokenStarts(data)
    want = [len(text[: m.start()].encode()) for m in TOKEN.finditer(text[:3000])]
    assert [starts.select(k) for k in range(len(want))] == want
    assert len(starts) == sum(1 for _ in TOKEN.finditer(text))
    assert starts.select(len(starts)) == len(data)


def test_each_kind_of_container_is_used():
    rng = np.random.default_rng(3)
    mixed = bytes(rng.choice(np.frombuffer(b"ab .", np.uint8), 65_536))
    kinds = [type(c) for c in TokenStarts(mixed + b"." * 65_536 + b"word" * 16_384).containers]
    assert kinds == [BitmapContainer, RunContainer, ArrayContainer]


def plain_form(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_exactly(spark):
    rows = [(i * len(TEXTS) + j, t, "x") for i in range(12) for j, t in enumerate(TEXTS)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = with_restored_text(infill_documents(docs)).collect()
    want = [(i, *plain_form(i, t), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill_documents(docs.limit(0)).count() == 0
