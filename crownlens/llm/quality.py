"""Text quality by a convolutional network over bytes.

Filters of ``WIDTH`` bytes slide over overlapping chunks that cover the whole
text. The strongest response of each filter in a chunk goes through a small
layer, whose strongest outputs over all chunks give the document's probability.
A filter is a table of what each byte adds at each place, so it costs one lookup
and one addition a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.llm.recurrent import Adam
from crownlens.llm.sampling import held_out, sample_ids
from crownlens.llm.storage import small_batches
from crownlens.sources.sinks import stored

#: Bytes in a filter, in a chunk, and from one chunk's start to the next one's.
WIDTH, CHUNK, STEP = 6, 256, 240
#: Chunks convolved at once, so that responses stay in the processor's cache.
_BATCH = 64


def chunks_of(text: bytes | None) -> np.ndarray:
    """Overlapping rows of ``CHUNK`` bytes that cover a text, padded with zeros; at least one."""
    data = np.frombuffer(text or b"", np.uint8)
    count = max(1, -(-(len(data) - CHUNK + STEP) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class QualityNetwork:
    """``filters`` (WIDTH, filters, 256), a ``hidden`` layer over pooled responses and an ``output`` over pooled outputs."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, filters: int, hidden: int, rng: np.random.Generator) -> QualityNetwork:
        tables = rng.standard_normal((WIDTH, filters, 256)).astype(np.float32) * 0.3
        tables[:, :, 0] = 0
        layer = rng.standard_normal((hidden, filters)).astype(np.float32) * filters**-0.5
        return cls(tables, layer, np.zeros(hidden, np.float32), rng.standard_normal(hidden).astype(np.float32) * 0.3, np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.output, self.bias]

    def pooled(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each chunk, and where it is if asked for."""
        out = np.empty((self.filters.shape[1], len(chunks)), np.float32)
        where = np.empty(out.shape, np.int64) if places else None
        span = CHUNK - WIDTH + 1
        for at in range(0, len(chunks), _BATCH):
            data = np.ascontiguousarray(chunks[at : at + _BATCH].T)
            response = np.take(self.filters[0], data[:span], axis=1)
            for k in range(1, WIDTH):
                response += np.take(self.filters[k], data[k : k + span], axis=1)
            out[:, at : at + _BATCH] = response.max(axis=1)
            if where is not None:
                where[:, at : at + _BATCH] = response.argmax(axis=1)
        return out, where

    def scores(self, chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each document, given its first chunk's place."""
        hidden = np.tanh(self.hidden @ self.pooled(chunks)[0] + self.hidden_bias[:, None])
        return 1 / (1 + np.exp(-(self.output @ np.maximum.reduceat(hidden, starts, axis=1) + self.bias[0]).astype(np.float64)))

    def gradients(self, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over documents and its gradients; only the strongest responses pass any back."""
        pooled, where = self.pooled(chunks, places=True)
        hidden = np.tanh(self.hidden @ pooled + self.hidden_bias[:, None])
        top = np.maximum.reduceat(hidden, starts, axis=1)
        p = 1 / (1 + np.exp(-(self.output @ top + self.bias[0])))
        loss = float(-np.log(np.where(labels == 1, p, 1 - p) + 1e-9).mean())
        error = ((p - labels) / len(labels)).astype(np.float32)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(chunks)]))
        change = np.where(hidden == top[:, owner], self.output[:, None] * error[owner], 0) * (1 - hidden * hidden)
        back = self.hidden.T @ change
        d_filters = np.zeros_like(self.filters)
        rows = np.arange(len(chunks))
        for f in range(len(back)):
            used = np.flatnonzero(back[f])
            for k in range(WIDTH):
                d_filters[k, f] = np.bincount(chunks[rows[used], where[f, used] + k], back[f, used], 256)
        d_filters[:, :, 0] = 0
        return loss, [d_filters, change @ pooled.T, change.sum(axis=1), top @ error, np.array([error.sum()], np.float32)]


def fit_network(documents: list[np.ndarray], labels: np.ndarray, filters: int = 24, hidden: int = 12, steps: int = 900, batch: int = 48) -> QualityNetwork:
    """Train on documents given as rows of chunks, half of each batch from either label."""
    rng = np.random.default_rng(3)
    network = QualityNetwork.fresh(filters, hidden, rng)
    optimizer = Adam(network.parameters(), 0.02, steps)
    weight = 1.0 / np.bincount(labels, minlength=2)[labels]
    weight /= weight.sum()
    for _ in range(steps):
        chosen = rng.choice(len(documents), batch, p=weight)
        counts = [len(documents[i]) for i in chosen]
        optimizer.step(network.gradients(np.concatenate([documents[i] for i in chosen]), np.r_[0, np.cumsum(counts)[:-1]], labels[chosen])[1])
    # Batches were even; the bias goes back to the labels' own proportions.
    share = labels.mean()
    network.bias += np.float32(np.log(share / (1 - share)) if 0 < share < 1 else 0)
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, chunks: int = 24) -> QualityNetwork | float:
    """Learn from at most ``per_label`` documents of each quality label, never from held-out ones.

    Of a longer document, ``chunks`` evenly spaced chunks are used. Where the
    labels hold one class or none, that class's probability comes back instead.
    """
    marks = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    chosen = stored(sample_ids(marks, per_label), "quality-sample")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [chunks_of(t) for t in frame.text]
            rows = [r[np.unique(np.linspace(0, len(r) - 1, chunks).astype(int))].tobytes() for r in rows]
            yield pd.DataFrame({"doc_id": frame.doc_id, "label": frame.label, "rows": rows})

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.col("text").isNotNull()).join(chosen, "doc_id")
    sample = found.mapInPandas(cut, "doc_id long, label int, rows binary").toPandas().sort_values(["doc_id", "label", "rows"])
    if sample.label.nunique() < 2:
        return float(sample.label.iloc[0]) if len(sample) else 0.5
    return fit_network([np.frombuffer(r, np.uint8).reshape(-1, CHUNK) for r in sample.rows], sample.label.to_numpy())


def score_quality(docs: DataFrame, network: QualityNetwork | float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document row, read from the whole text.

    ``score`` is the probability that the text is of good quality; null texts
    count as empty. ``predicted`` is 1 from a score of 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(network, float):
            return pd.Series(np.full(len(texts), network))
        out, waiting, starts, size = [], [], [], 0
        for i, text in enumerate(texts):
            starts.append(size)
            waiting.append(chunks_of(text))
            size += len(waiting[-1])
            if size >= 4096 or i == len(texts) - 1:
                out.append(network.scores(np.concatenate(waiting), np.array(starts)))
                waiting, starts, size = [], [], 0
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    scored = small_batches(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("binary")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
