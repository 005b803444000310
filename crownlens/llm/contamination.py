"""Benchmark items that leak into training documents.

An item is far shorter than most documents, so their Jaccard similarity says
nothing; what counts is the share of the item's shingles that a document holds.
Items are partitioned by size. A partition's sketch is the bottom of a MinHash
order of the item's shingles, with the number of members that a document must
hold. Small items are sketched whole; larger ones by ``SAMPLE`` shingles, of
which a document with 80 % of the item holds ``SAMPLE_NEEDED`` or more but for
one case in 30,000. Candidates are then checked on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.llm.shingles import FOLD, mixed, shingle_hashes, text_shingles, word_hashes, word_spans
from crownlens.llm.storage import small_batches, unused
from crownlens.sources.sinks import stored

SHINGLE = 5
SAMPLE, SAMPLE_NEEDED = 16, 6
#: Bits of the filter over sketched shingles that documents are read against; its size is fixed, so it can go to every task.
FILTER_BITS = 1 << 22
_PAGE = 1 << 15


def sketch(shingles: np.ndarray, containment: float) -> tuple[np.ndarray, int]:
    """An item's sketched shingles and how many of them a document must hold."""
    order = np.unique(mixed(np.unique(shingles)), return_index=True)[1]
    chosen = np.unique(shingles)[order[:SAMPLE]]
    exact = ceil(containment * len(chosen) - 1e-9)
    return chosen, exact if len(order) <= SAMPLE else min(exact, max(1, int(SAMPLE_NEEDED * containment / 0.8)))


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item, text in zip(frame.item_id, frame.text):
                text = text.lower().encode()
                size = min(len(word_spans(text)[1]), SHINGLE)
                if size:
                    chosen, needed = sketch(text_shingles(text, size), containment)
                    rows += [(item, s, needed, size) for s in chosen.view(np.int64).tolist()]
            yield pd.DataFrame(rows, columns=["item_id", "shingle", "needed", "size"])

    return items.mapInPandas(emit, "item_id long, shingle long, needed long, size int").distinct()


def _filter(sketches: DataFrame) -> np.ndarray:
    """Bits set at the low bits of every sketched shingle."""
    place = F.col("shingle").bitwiseAND(FILTER_BITS - 1)
    pages = sketches.groupBy(F.shiftright(place, 15).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND(_PAGE - 1)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // _PAGE, _PAGE // 8), np.uint8)
    for page in pages:
        bits[page.page] = np.frombuffer(page.bits, np.uint8)
    return np.unpackbits(bits, bitorder="little").view(np.bool_)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Texts that hold at least ``containment`` of an item's five-word shingles.

    ``docs`` needs a ``text``, ``items`` an ``item_id`` and ``text``; other
    columns are ignored. Case and punctuation don't count. Returns ``text_hash``
    (``xxhash64`` of the text), ``item_id`` and ``containment``, one row for
    each distinct text and item. An item of fewer than five words is held by
    texts with its whole word sequence. Null texts, and items without an id or
    without a word, match nothing.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    sketches = stored(_sketches(items, containment), "sketches")
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter(sketches)))
    sizes = [r["size"] for r in sketches.select("size").distinct().collect()]  # five at most

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(wanted.value).view(np.bool_)
        for batch in batches:
            hashes, found = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_hashes(*word_spans(text.lower().encode()))
                shingles = np.concatenate([np.zeros(0, np.uint64), *[shingle_hashes(words, size) for size in sizes]])
                some = np.unique(shingles[passes[shingles & np.uint64(FILTER_BITS - 1)]])
                if len(some):
                    hashes.append(np.full(len(some), key, np.int64))
                    found.append(some.view(np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(found))], ["text_hash", "shingle"])

    texts = small_batches(docs).filter(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_hash"), "text")
    candidates = (
        texts.mapInArrow(held, "text_hash long, shingle long")
        .join(sketches, "shingle")
        .distinct()
        .groupBy("text_hash", "item_id")
        .agg(F.count("*").alias("n"), F.min("needed").alias("needed"))
        .filter("n >= needed")
        .select("text_hash", "item_id")
    )
    asked = stored(candidates.join(items.distinct(), "item_id").groupBy("text_hash").agg(F.collect_set(F.struct("item_id", F.col("text").alias("item"))).alias("items")), "leak-candidates")

    @F.pandas_udf("array<struct<item_id:long,containment:double>>")
    def check(texts: pd.Series, items: pd.Series) -> pd.Series:
        words = lambda text: text.lower().encode().translate(FOLD).split()
        out = []
        for text, asked in zip(texts, items):
            line, rows = b" %b " % b" ".join(words(text)), []
            for x in asked:
                w = words(x["item"])
                size = min(len(w), SHINGLE)
                shingles = {b" %b " % b" ".join(w[i : i + size]) for i in range(len(w) - size + 1)}
                share = sum(s in line for s in shingles) / len(shingles)
                if share >= containment:
                    rows.append({"item_id": x["item_id"], "containment": share})
            out.append(rows)
        return pd.Series(out)

    return (
        texts.join(asked, "text_hash")
        .select("text_hash", F.explode(check("text", "items")).alias("m"))
        .groupBy("text_hash", "m.item_id")
        .agg(F.max("m.containment").alias("containment"))
    )


def leaked_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for every document row that holds an item."""
    found = stored(contained_items(docs, items, containment), "leaks")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, "text_hash").select("doc_id", "item_id", "containment")


def drop_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Documents that hold no benchmark item, with their columns as they are.

    Items of fewer than five words remove nothing: many clean documents hold such a phrase by chance.
    """

    @F.pandas_udf("boolean")
    def long_enough(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text is not None and len(word_spans(text.lower().encode())[1]) >= SHINGLE)

    items = items.filter(long_enough("text"))
    text_hash = unused(docs, "text_hash")
    found = stored(contained_items(docs, items, containment).select(F.col("text_hash").alias(text_hash)).distinct(), "leaks")
    return docs.withColumn(text_hash, F.xxhash64("text")).join(found, text_hash, "left_anti").select(*docs.columns)
