"""Leaked benchmark items against brute-force containment."""

import random
import re

from crownlens.llm.contamination import drop_leaks, leaked_items


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]


def shingles(text):
    w = re.findall(r"\w+", text.lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_equals_brute_force_on_whole_and_partial_copies(spark):
    rng = random.Random(2)
    items = [(i, words(rng, rng.choice([5, 7, 12, 20, 30, 80]))) for i in range(60)]
    docs = []
    for i in range(200):
        body = words(rng, rng.choice([0, 40, 3000]))
        if i % 2:
            part = list(rng.choice(items)[1])
            for _ in range(rng.randint(0, 2)):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = [part[0].upper() + ",", *part[1:]]
        docs.append((i, " ".join(body)))
    items = [(i, " ".join(w).capitalize() + ".") for i, w in items]
    want = set()
    held = {i: shingles(t) for i, t in docs}
    for item, text in items:
        s = shingles(text)
        want |= {(d, item) for d, has in held.items() if len(s & has) >= 0.8 * len(s)}
    got = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 40


def test_odd_rows(spark):
    """Short items count as whole word sequences, but remove no document."""
    leak = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"x {leak} y", 1), (None, leak, 2), (2, None, 3), (3, "", 4), (4, "one two", 5), (4, "one two", 5)], "doc_id long, text string, text_hash int")
    items = spark.createDataFrame([(1, leak, 0), (1, leak, 0), (2, None, 0), (None, leak, 0), (3, "one two", 0), (4, "", 0)], "item_id long, text string, doc_id int")
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in leaked_items(docs, items).collect()) == [
        (0, 1, 1.0), (0, 3, 1.0), (1, 1, 1.0), (1, 3, 1.0), (4, 3, 1.0), (4, 3, 1.0)
    ]
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.text_hash for r in kept.collect()) == [3, 4, 5, 5]
    assert drop_leaks(docs, items.limit(0)).count() == 6 and leaked_items(docs.limit(0), items).count() == 0
