"""Language identification: gradients, held-out accuracy and odd rows."""

import random
import zlib

import numpy as np

from crownlens.llm.language import document_languages, keep_identified
from crownlens.llm.recurrent import ByteTagger

#: Invented languages, made up of a few syllables each.
SYLLABLES = {"aa": ["ta", "ke", "mo", "li", "ran"], "bb": ["sch", "un", "tz", "er", "ö"], "cc": ["ta", "un", "que", "los", "ñi"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger.fresh(3, 4, rng)
    data, classes = rng.integers(1, 256, (7, 5)), rng.integers(0, 3, 5)
    data[5:, 2] = 0
    for values, gradient in zip(model.parameters(), model.gradients(data, classes)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = old + step
            losses.append(model.gradients(data, classes)[0])
        values[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4


def test_accuracy_on_held_out_documents_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.choice([4, 30, 2000])), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 2, 1], k=600))]
    odd = [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 !? 3", "cc", "x"), (None, "takemo takeli moran", None, None), (5, rows[5][1], "aa", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    got = document_languages(docs).collect()
    assert len(got) == 605 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    truth = {r[0]: r[2] for r in rows}
    tested = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert {r.lang_pred for r in got if r.doc_id and r.doc_id >= 1000} == {"und"}
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.filter("lang_pred = 'x' or doc_id is null").collect()]
    assert not {1000, 1001, 1002} & set(ids) and len(ids) > 590
    assert document_languages(docs.limit(0)).count() == 0
