"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text from what stands before and after it,
and the mean over all bytes is the document's probability for each language.
Texts are read whole, as strings of ``SPAN`` bytes side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.llm.recurrent import Adam, ByteTagger
from crownlens.llm.sampling import held_out, sample_ids
from crownlens.llm.storage import small_batches, unused
from crownlens.sources.sinks import stored

SPAN = 64
UNDETERMINED = "und"
#: Strings that the network reads at once; more only take memory.
_BATCH = 2048


def spans_of(text: bytes) -> np.ndarray:
    """A text as rows of ``SPAN`` bytes, the last one padded with zeros."""
    rows = np.zeros((-(-len(text) // SPAN), SPAN), np.uint8)
    rows.ravel()[: len(text)] = np.frombuffer(text, np.uint8)
    return rows


@dataclass
class LanguageModel:
    languages: list[str]
    tagger: ByteTagger

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        counts = np.array([-(-len(t) // SPAN) for t in texts], np.int64)
        sums = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), counts)
        waiting, first, size = [], 0, 0
        for i, text in enumerate(texts):
            waiting.append(spans_of(text))
            size += len(waiting[-1])
            if size >= _BATCH or i == len(texts) - 1:
                rows = np.concatenate(waiting)
                for at in range(0, size, _BATCH):
                    data = np.ascontiguousarray(rows[at : at + _BATCH].T)
                    p = np.einsum("tcn,tn->nc", self.tagger.probabilities(data), (data > 0).astype(np.float32))
                    np.add.at(sums, owner[first + at : first + at + len(p)], p)
                waiting, first, size = [], first + size, 0
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def fit_tagger(strings: np.ndarray, classes: np.ndarray, n_classes: int, width: int = 8, steps: int = 800, batch: int = 256) -> ByteTagger:
    """Train a tagger on strings of bytes, each with one class, drawn evenly over classes."""
    rng = np.random.default_rng(11)
    tagger = ByteTagger.fresh(n_classes, width, rng)
    optimizer = Adam(tagger.parameters(), 0.02, steps)
    weight = 1.0 / np.bincount(classes, minlength=n_classes)[classes]
    weight /= weight.sum()
    for _ in range(steps):
        chosen = rng.choice(len(strings), batch, p=weight)
        optimizer.step(tagger.gradients(np.ascontiguousarray(strings[chosen].T), classes[chosen])[1])
    return tagger


def fit_language_model(docs: DataFrame, per_language: int = 1500, strings: int = 4) -> LanguageModel | None:
    """Learn from ``strings`` strings of each of at most ``per_language`` documents a language.

    Only text and ``lang`` are used, and never of held-out documents. None if
    no document is labelled.
    """
    chosen = stored(sample_ids(docs.select("doc_id", F.col("lang").alias("label")), per_language), "language-sample")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for label, text in zip(frame.label, frame.text):
                spans = spans_of(text)
                picked = np.unique(np.linspace(0, len(spans) - 1, strings).astype(int)) if len(spans) else []
                rows += [(label, spans[i].tobytes()) for i in picked]
            yield pd.DataFrame(rows, columns=["label", "string"])

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.col("text").isNotNull()).join(chosen, "doc_id").select("label", "text")
    sample = found.mapInPandas(cut, "label string, string binary").toPandas().sort_values(["label", "string"])
    if sample.empty:
        return None
    languages, classes = np.unique(sample.label.to_numpy(str), return_inverse=True)
    data = np.frombuffer(b"".join(sample.string), np.uint8).reshape(-1, SPAN)
    return LanguageModel(languages.tolist(), fit_tagger(data, classes, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the documents, replacing columns of those names.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. The score is the predicted language's mean
    probability over the text's bytes.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if model is None or texts.empty:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)})
        p = model.probabilities(texts.tolist())
        best = p.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": p.max(axis=1)})

    name = unused(docs, "language")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # The network sees an empty text where there is nothing to read.
    guessed = small_batches(docs).withColumn(name, predict(F.when(known, F.col("text")).otherwise("").cast("binary")))
    return guessed.withColumn("lang_pred", F.when(known, F.col(f"{name}.lang")).otherwise(UNDETERMINED)).withColumn(
        "lang_score", F.when(known, F.col(f"{name}.score")).otherwise(0.0)
    ).drop(name)


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents and predict every document's language.

    Returns ``doc_id, held_out, lang_pred, score``, one row per input row.
    """
    found = identify_languages(docs.select("doc_id", "text"), fit_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Keep documents in a language that the network recognises, with their columns as they are."""
    pred, score = unused(docs, "lang_pred_"), unused(docs, "lang_score_")
    model = fit_language_model(docs)
    marked = identify_languages(docs.withColumnsRenamed({"lang_pred": pred, "lang_score": score}), model)
    kept = marked.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least_score)).drop("lang_pred", "lang_score")
    return kept.withColumnsRenamed({pred: "lang_pred", score: "lang_score"}).select(*docs.columns)
