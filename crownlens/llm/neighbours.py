"""Nearest neighbours by inner product, through an index of short binary codes.

A rotation learned on a sample turns each vector into ``BITS`` sign bits, cut
into ``TABLES`` substrings. Two codes that differ in at most ``RADIUS`` bits
differ in at most ``RADIUS // TABLES`` bits of some substring, so looking up
each substring with that many bits flipped finds every code within the radius.
Vectors found are ranked by their exact inner products.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crownlens.sources.sinks import stored

BITS, TABLES, RADIUS = 32, 8, 15
WIDTH = BITS // TABLES
#: Vectors of which the rotation is learned, and vectors that one task compares with as many queries at most.
SAMPLE, BLOCK = 5_000, 20_000
_FLIPS = [sum(1 << b for b in c) for n in range(RADIUS // TABLES + 1) for c in combinations(range(WIDTH), n)]


def learn_rotation(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a map to ``BITS`` axes on which the sample's signs lose least.

    The main axes of the sample are rotated in turns: signs for a rotation,
    then the best rotation for those signs.
    """
    centre = sample.mean(axis=0)
    axes = np.linalg.eigh(np.cov((sample - centre).T).reshape(len(centre), -1))[1][:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((BITS, BITS)))[0]
    seen = (sample - centre) @ axes
    for _ in range(30):
        u, _, vt = np.linalg.svd(np.where(seen @ rotation > 0, 1.0, -1.0).T @ seen)
        rotation = (u @ vt).T
    return centre, axes @ rotation


def _clean(vectors: DataFrame) -> DataFrame:
    """Rows ``id, vector`` (doubles as bytes) of usable vectors."""
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v")).filter(
        F.col("id").isNotNull() & F.col("v").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )

    @F.pandas_udf("binary")
    def pack(v: pd.Series) -> pd.Series:
        return v.map(lambda x: (np.asarray(x, "<f8") + 0.0).tobytes())

    return usable.select("id", pack("v").alias("vector")).distinct()


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` nearest others found.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id, rank, vec_id, score``, ranked from 1 by inner product
    and then by smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part; others meet those of their own length.
    The index holds the commonest length, the rest are compared in full. Equal vectors are
    searched once; a query with fewer than ``k`` codes in reach is compared with
    all vectors. Of equal vectors only the ``k + 1`` smallest ids are kept, as no
    other can be among the nearest ``k``.
    """
    clean = stored(_clean(vectors), "vectors")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = stored(
        clean.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("vector").agg(F.min("id").alias("key"), F.collect_set("id").alias("ids")), "vector-classes"
    )
    size = F.length("vector").cast("long")
    common = classes.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    indexed = size == (common["size"] if common else 0)
    sample = [r.vector for r in classes.filter(indexed).select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).collect()]
    if len(sample) < 2:
        sample = sample * 2 or [np.ones(1).tobytes()] * 2
    centre, axes = learn_rotation(_matrix(pd.Series(sample)))

    @F.pandas_udf("long")
    def code(v: pd.Series) -> pd.Series:
        bits = (_matrix(v) - centre) @ axes > 0
        return pd.Series(bits @ (1 << np.arange(BITS, dtype=np.int64)))

    # A class is keyed by its smallest id; repeated ids with other vectors get a key of their own.
    coded = classes.filter(indexed).withColumn("code", code("vector")).union(classes.filter(~indexed).withColumn("code", F.lit(0).cast("long")))
    coded = stored(coded.withColumn("key", F.xxhash64("key", "vector")), "codes")
    asking = clean.filter(F.col("id") % every == 0).select(F.col("id").alias("query_id"), "vector").join(coded.select("vector", "key"), "vector").select("query_id", F.col("key").alias("query"))
    asking = stored(asking, "queries")
    queries = coded.join(asking.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
    rows = coded.count()
    value = lambda table: F.shiftright("code", WIDTH * table).bitwiseAND(2**WIDTH - 1)
    looked_up = F.array(*[F.struct(F.lit(t).alias("table"), value(t).bitwiseXOR(F.lit(f)).alias("value")) for t in range(TABLES) for f in _FLIPS])
    entries = F.array(*[F.struct(F.lit(t).alias("table"), value(t).alias("value")) for t in range(TABLES)])

    def dealt(rows: DataFrame, buckets: Column, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return (
            rows.select("key", "code", "vector", F.explode(buckets).alias("b"))
            .withColumn(own_name, F.pmod(F.xxhash64("key"), F.lit(own)))
            .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))
            .select(*[F.col(c).alias(c) for c in ("key", "code", "vector")], "b.table", "b.value", "rows", "queries")
        )

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            table, have, codes = int(held.table.iloc[0]), _matrix(held.vector), held.code.to_numpy()
            keys = held.key.to_numpy()
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                apart = part.code.to_numpy()[:, None] ^ codes
                near = np.bitwise_count(apart) <= (RADIUS if table < TABLES else BITS)
                for earlier in range(table % TABLES):  # a pair counts in the first table that finds it
                    near &= np.bitwise_count(apart >> (WIDTH * earlier) & (2**WIDTH - 1)) > RADIUS // TABLES
                scores = np.where(near, _matrix(part.vector) @ have.T, -np.inf)
                if scores.shape[1] > k + 1:
                    # All that tie with the last place stay, so that ids can decide.
                    least = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)]
                    near &= scores >= least[:, None]
                i, j = np.nonzero(near)
                found.append(pd.DataFrame({"query": part.key.to_numpy()[i], "key": keys[j], "score": scores[i, j]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "key": [], "score": []}).astype({"query": "int64", "key": "int64", "score": "float64"})

    def search(queries: DataFrame, looked_up: Column, entries: Column, held: float, asked: float) -> DataFrame:
        """The best ``k + 1`` vectors in the buckets that each query looks up; a bucket has a share ``held`` of all rows and is ``asked`` by a share of the queries."""
        # Large buckets are compared in blocks of rows and of queries.
        row_blocks, query_blocks = ceil(rows * held / BLOCK) or 1, ceil(queries.count() * asked / BLOCK) or 1
        by = ["table", "value", "rows", "queries"]
        found = (
            dealt(queries, looked_up, query_blocks, row_blocks, "queries", "rows")
            .groupBy(*by)
            .cogroup(dealt(coded, entries, row_blocks, query_blocks, "rows", "queries").groupBy(*by))
            .applyInPandas(rank, "query long, key long, score double")
        )
        best = Window.partitionBy("query").orderBy(F.desc("score"), "least", "key")
        near = found.join(least_id, "key").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        near = near.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
        return stored(near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1), "neighbours")

    least_id = coded.select("key", F.array_min("ids").alias("least"), "ids")
    near = search(queries.filter(indexed), looked_up, F.when(indexed, entries), 1 / 2**WIDTH, len(_FLIPS) / 2**WIDTH)
    # A query with too few codes in reach is compared with all vectors of its length, which then lie in one bucket of a last table.
    full = near.groupBy(F.col("query").alias("key")).count().filter(F.col("count") > k)
    short = stored(queries.join(full, "key", "left_anti"), "short-queries")
    if not short.isEmpty():
        everything = F.array(F.struct(F.lit(TABLES).alias("table"), size.alias("value")))
        near = near.join(short.select(F.col("key").alias("query")), "query", "left_anti").unionByName(search(short, everything, everything, 1, 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = asking.join(near, "query").filter("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
