"""Near copies of documents by SimHash fingerprints.

A fingerprint holds 64 majority votes over the hashes of a text's word
shingles. Equal fingerprints fold into one row. Two that differ in at most
``max_bits`` bits agree on two or more of ``max_bits + 2`` bit blocks, so
fingerprints meet by the value of two blocks. Where they meet, a table of
Hamming distances to many reference fingerprints discards pairs: by the
triangle inequality no coordinate of a close pair differs by more than
``max_bits``. Survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crownlens.llm.runs import run_bounds, whole_runs
from crownlens.llm.storage import small_batches, unused
from crownlens.operators.components import connected_components
from crownlens.sources.sinks import stored

#: Reference fingerprints whose distances are tabulated.
PIVOTS = np.random.default_rng(2024).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints that meet in one place at most; larger meetings are dealt out in pairs of parts.
MEETING = 20_000


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The SimHash of a UTF-8 text over shingles of ``words`` words, as an unsigned number.

    Words are runs without ASCII white space, A-Z lower-cased. Repeated
    shingles count each time; a shorter text is one shingle; no word gives 0.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-words].tolist()]
    stops = (ends[words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(64, np.int64), len(stops)
    for at in range(0, n, 65_536):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + 65_536], stops[at : at + 65_536])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """SimHash of each text as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _meeting_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row for each fingerprint and pair of bit blocks: the blocks' value as ``meet``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:])]
    pairs = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    blocks = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(pairs)])
    return prints.select("fingerprint", F.explode(blocks).alias("b")).select("fingerprint", F.xxhash64("b.pair", "b.value").alias("meet"))


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` bits that connect what all such links connect."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links, queue = np.arange(1, len(prints)), [], [0]
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
            continue
        x = queue.pop()
        near = np.flatnonzero(np.abs(table[left] - table[x]).max(axis=1) <= max_bits)
        near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= max_bits]
        if len(near):
            found = left[near].tolist()
            links += [(x, y) for y in found]
            queue += found
            left = np.delete(left, near)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that differ in at most ``max_bits`` bits.

    The links connect the same fingerprints as all such pairs do, but each
    meeting adds fewer links than it has members.
    """
    met = _meeting_keys(prints, max_bits)
    crowded = met.groupBy("meet").count().filter(F.col("count") > MEETING).select("meet", F.ceil(F.col("count") / (MEETING // 2)).alias("parts"))
    # A crowded meeting is cut into parts, and each two of its parts meet.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    dealt = (
        met.join(crowded, "meet", "left")
        .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
        .select("fingerprint", F.when(F.col("parts").isNull(), F.col("meet")).otherwise(F.xxhash64("meet", F.least(part, "other"), F.greatest(part, "other"))).alias("meet"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "meet"):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            starts, ends = run_bounds(table.column("meet").to_numpy())
            shared = ends - starts > 1
            a, b = [], []
            for lo, hi in zip(starts[shared].tolist(), ends[shared].tolist()):
                for x, y in _spanning_links(prints[lo:hi], max_bits):
                    a.append(lo + x)
                    b.append(lo + y)
            signed = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[np.array(a, np.int64)]), pa.array(signed[np.array(b, np.int64)])], ["a", "b"])

    return dealt.repartition("meet").sortWithinPartitions("meet").mapInArrow(link, "a long, b long")


def link_near_copies(docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its fingerprint and the component of near copies it belongs to.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id reachable over links of at most
    ``max_bits`` bits, the row's own included) and ``text_hash``. Null and
    blank texts have fingerprint zero and are linked like any other. Rows
    without an id are linked too but never name a component; it is null where
    no member has an id. Other columns are ignored.
    """
    prints = stored(
        small_batches(docs).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), fingerprint_column(F.col(text_col), words).alias("fingerprint")),
        "fingerprints",
    )
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprint-classes")
    reached = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash"
    )


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each component of near copies: that with the smallest id.

    Columns stay as they are. Of repeated rows with that id, one stays; where
    rows share the id but not the text, the one with the smallest text hash.
    """
    linked = link_near_copies(docs, words, max_bits)
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    first = F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    text_hash, kept_id, kept_hash = (unused(docs, name) for name in ("text_hash", "kept_id", "kept_hash"))
    kept = linked.groupBy(group).agg(first.alias("first")).select("first.*").toDF(kept_id, kept_hash)
    return (
        docs.withColumn(text_hash, F.xxhash64("text"))
        .join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash)), "left_semi")
        .dropDuplicates(["doc_id", text_hash])
        .drop(text_hash)
    )
