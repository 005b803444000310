"""A uniform shuffle of a table into shards of exactly even size.

Rows lie in parts. How many rows each part sends to each target block follows a
multivariate hypergeometric law, so the matrix of these counts is drawn first,
with exact row and column sums. Each part permutes its rows and deals them out
by its line of the matrix; each block permutes what it receives. Every order of
the rows is then equally likely, yet no task sees more than a part or a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crownlens.sources.sinks import stored

#: Rows that a part or block should hold, and how many parts there are at most.
PART_ROWS, MOST_PARTS = 100_000, 1024


def communication_matrix(sent: np.ndarray, received: np.ndarray, seed: int) -> np.ndarray:
    """Random counts with the given row and column sums, as an even shuffle has them."""
    rng = np.random.default_rng(seed)
    left, out = received.astype(np.int64), np.zeros((len(sent), len(received)), np.int64)
    for i, n in enumerate(sent):
        out[i] = rng.multivariate_hypergeometric(left, int(n), method="marginals")
        left = left - out[i]
    return out


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``parts`` counts that differ by one at most and add up to ``total``."""
    return np.full(parts, total // parts) + (np.arange(parts) < total % parts)


def _order(seed: int, step: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(step), "file", "row")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in it from 0.

    Shard sizes differ by one row at most. The table is stored first, and a
    row is known by its place in the files, so repeated rows and null columns
    are rows like any other and a task that runs again decides the same. Give
    it narrow rows: keys and sizes, not texts. Columns named ``shard`` and
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    placed = stored(rows.select(row.alias("data")), "shard-rows").select(
        "data", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("file"), F.col("_metadata.row_index").alias("row")
    )
    total = placed.count()
    parts = int(min(MOST_PARTS, max(1, -(-total // PART_ROWS))))
    per_shard = -(-parts // shards)
    placed = placed.withColumn("part", F.pmod(_order(seed, 0), F.lit(parts)))
    counts = dict(placed.groupBy("part").count().collect())
    sizes = np.concatenate([even_sizes(int(n), per_shard) for n in even_sizes(total, shards)])
    matrix = communication_matrix(np.array([counts.get(p, 0) for p in range(parts)]), sizes, seed)
    ends = matrix.cumsum(axis=1)
    first_slot = (np.cumsum(sizes.reshape(shards, per_shard), axis=1) - sizes.reshape(shards, per_shard)).ravel()

    @F.pandas_udf("int")
    def deal(part: pd.Series, place: pd.Series) -> pd.Series:
        out = np.zeros(len(part), np.int32)
        for p in part.unique():
            mine = (part == p).to_numpy()
            out[mine] = np.searchsorted(ends[p], place[mine].to_numpy(), "right")
        return pd.Series(out)

    @F.pandas_udf("long")
    def start(block: pd.Series) -> pd.Series:
        return pd.Series(first_slot[block.to_numpy()].astype(np.int64))

    place = F.row_number().over(Window.partitionBy("part").orderBy(_order(seed, 1), "file", "row")) - 1
    dealt = placed.withColumn("place", place).withColumn("block", deal("part", "place"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(_order(seed, 2), "file", "row")) - 1
    return dealt.withColumn("place", place).select("data.*", F.floor(F.col("block") / per_shard).cast("int").alias("shard"), (start("block") + F.col("place")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assign every document row to a shard so that row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's UTF-8 length plus 1, ``text_crc32`` its checksum
    (null for a null text), ``law`` says that shards are even by rows, and
    ``grown_shard`` is null, as rows move freely when the number of shards
    changes. Other columns are ignored.
    """
    text = F.col("text").cast("binary")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
