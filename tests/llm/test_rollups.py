"""Delta-maintained token totals against a recount."""

import os
import random
from collections import Counter

import sentencepiece

from crownlens.llm.rollups import TokenLedger, count_tokens
from crownlens.llm.subwords import read_model

CHANGE = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean, documents int"


def totals(ledger):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in ledger.totals().collect()}


def test_totals_equal_a_recount_after_every_batch(spark, tmp_path):
    ledger, rng, truth = TokenLedger(spark, str(tmp_path / "ledger")), random.Random(1), {}
    assert totals(ledger) == {}
    for batch in range(4):
        rows = []
        for doc in rng.sample(range(60), 30):
            version = rng.choice(["v1", "v2"])
            deleted = rng.random() < 0.3
            row = (doc, rng.choice(["web", None]), rng.choice(["en", "de"]), version, rng.randint(0, 9), deleted, 7)
            rows.append(row)
            truth.pop((doc, version), None)
            if not deleted:
                truth[doc, version] = row
        changes = spark.createDataFrame(rows, CHANGE)
        assert ledger.commit(f"day {batch}", changes)
        want = Counter(), Counter()
        for _, source, lang, version, tokens, _, _ in truth.values():
            want[0][source, lang, version] += 1
            want[1][source, lang, version] += tokens
        assert totals(ledger) == {k: (n, want[1][k]) for k, n in want[0].items()}
        assert not ledger.commit(f"day {batch}", changes) and len(totals(ledger)) == len(want[0])


def test_an_uncommitted_attempt_counts_nowhere_and_odd_rows_add_up(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    rows = [(1, "a", "en", "v1", 5, None, 0), (1, "a", "en", "v1", 5, None, 0), (None, "a", "en", "v1", 2, False, 0), (2, "a", "en", "v1", None, False, 0)]
    spark.createDataFrame([(9, "a", "en", "v1", 1, 100)], "doc_id long, source string, lang string, tokenizer string, documents long, tokens long").write.parquet(str(tmp_path / "ledger/deltas/attempt=stopped"))
    ledger.commit("first", spark.createDataFrame(rows, CHANGE))
    assert totals(ledger) == {("a", "en", "v1"): (4, 12)}
    ledger.commit("second", spark.createDataFrame(rows[:1], CHANGE))
    assert totals(ledger) == {("a", "en", "v1"): (3, 7)}
    ledger.commit("nothing", spark.createDataFrame([], CHANGE))
    assert totals(ledger) == {("a", "en", "v1"): (3, 7)}


def test_counts_are_those_of_the_model_as_given(spark):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["some words here", "", None, "▁ é", "  Unbelievably straightforward  tokenisations,\nrewritten 1234567 times  "]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "a", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r.tokens for r in count_tokens(docs, model, "v1").collect()}
    assert got == {i: 0 if t is None else len(library.encode(t)) for i, t in enumerate(texts)}
