"""The filter audit against a plain run of every order over every document."""

from itertools import permutations

import pytest

from crownlens.llm.filter_audit import audit_filters, content_failures

VARIED = " ".join(f"w{i}" for i in range(120))


@pytest.mark.parametrize(
    ("text", "failed"),
    [
        ("", "A"), (VARIED, ""), (" ".join(["w"] * 120), "B"), ("A" * 20 + " " + VARIED, ""), ("A" * 80 + " " + VARIED, "C"), (VARIED + " 5%", "D"),
        ("\xa0".join("ab"), "A"), ("É" * 9 + "A", "A"), ("É" * 8 + "A", "AC"), ("a b a b a", "AB"),
    ],
)
def test_each_filter_at_its_limit(text, failed):
    assert content_failures(text.encode()) == sum(1 << "ABCD".index(f) for f in failed)


def plain_audit(docs, labels):
    """All orders applied to all documents, one filter after the other."""
    marks = {i: (q, t) for i, q, t in labels}
    fails = []
    for i, text, lang in docs:
        failed = {f for k, f in enumerate("ABCD") if content_failures((text or "").encode()) >> k & 1}
        if i is not None and any(j is not None and j < i and (u or "") == (text or "") for j, u, _ in docs):
            failed.add("E")
        fails.append((lang or "", failed, marks.get(i, (None, None))))
    out, total = [], {}
    for part in {p for p, _, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(f, m) for p, f, m in fails if p == part]
            for step, name in enumerate(order, start=1):
                gone = [(f, m) for f, m in left if name in f]
                left = [(f, m) for f, m in left if name not in f]
                total[part, name] = total.get((part, name), 0) + len(gone)
                failing = sum(name in f for p, f, _ in fails if p == part)
                unique = sum(f == {name} for p, f, _ in fails if p == part)
                out.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), unique, sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)))
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in out)


def test_audit_equals_all_orders_run_one_by_one(spark):
    texts = [None, "", VARIED, "A B C", "a $ b", VARIED + " #", "w " * 150, "X " * 150 + "|", "long " * 50_000, VARIED.upper()]
    docs = [(i, texts[i * i % 10], [None, "en", "", "de"][i % 4]) for i in range(60)] + [(2, VARIED, "en"), (2, VARIED, "en"), (None, VARIED, "en")]
    labels = [(i, i % 2, i % 3 if i % 3 < 2 else None) for i in range(0, 60, 2)]
    got = audit_filters(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, part int"),
        spark.createDataFrame([(*x, "en") for x in labels], "doc_id long, quality int, toxic int, lang string"),
    )
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels).count() == 600
