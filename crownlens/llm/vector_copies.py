"""Near copies among vectors, found by a forest of random projection trees.

A tree splits the vectors again and again along random directions; those near a
split go to both sides. Near copies fall into a common leaf of one tree or
another. Vectors are compared within leaves, and each pair counts in the first
leaf that both share, so that no pair is ever written or exchanged: a leaf
gives numbers of links, and just enough links to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crownlens.llm.runs import run_bounds, whole_runs
from crownlens.operators.components import connected_components
from crownlens.sources.sinks import stored

#: Vectors that the trees' splits are learned from, at most.
SAMPLE = 20_000
#: Sampled vectors that a split of its own is worth; deeper splits are those that suit the whole sample.
WORTH = 32
#: Share of a node's vectors that may lie near a split; where more do, as among near copies, the node stays whole.
CROWDED = 0.5
#: Vectors that a leaf holds on average, before those that were near a split.
LEAF = 500
#: Vectors compared in one place at most; a fuller leaf is dealt out in pairs of parts.
MEETING = 2_000


class ProjectionForest:
    """Random projection trees with overlapping halves, for vectors of length one.

    All splits of one level of a tree share a random direction. Vectors that lie
    within ``overlap`` of a split go to both sides; along a random direction
    a large set of unit vectors has a standard deviation of about 1, and two of
    cosine c differ by about the square root of 2 - 2c.
    """

    def __init__(self, sample: list[np.ndarray], depth: int, trees: int = 5, overlap: float = 0.15, seed: int = 5):
        self.depth, self.trees, self.overlap, self.seed = depth, trees, overlap, seed
        self.splits: dict[int, list[list[tuple[np.ndarray, np.ndarray]]]] = {}
        for size in {len(v) for v in sample}:
            projected = self._projected(np.array([v for v in sample if len(v) == size]))
            self.splits[size] = [self._tree(projected[:, t]) for t in range(trees)]

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        """Positions along each tree's and level's direction, for vectors of one length."""
        size = vectors.shape[1]
        directions = np.random.default_rng([self.seed, size]).standard_normal((size, self.trees * self.depth))
        return (vectors @ directions).reshape(len(vectors), self.trees, self.depth)

    def _split(self, at: np.ndarray) -> tuple[float, float]:
        """Where the overlap of two halves begins and ends: near the middle, where fewest vectors lie."""
        at = np.sort(at)
        middle = at[(np.array([0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7]) * len(at)).astype(int)]
        near = np.searchsorted(at, middle + self.overlap) - np.searchsorted(at, middle - self.overlap)
        best = int(np.argmin(near))
        if near[best] > CROWDED * len(at):
            return np.inf, np.inf
        return middle[best] - self.overlap, middle[best] + self.overlap

    def _tree(self, projected: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The splits of each level: one for each node, or one for all where no node is worth its own."""
        levels, nodes = [], [np.arange(len(projected))]
        for level in range(self.depth):
            overall = self._split(projected[:, level])
            if max(map(len, nodes)) < WORTH:
                levels.append((np.array(overall[:1]), np.array(overall[1:])))
                continue
            bounds = [self._split(projected[n, level]) if len(n) >= WORTH else overall for n in nodes]
            levels.append(tuple(np.array(bounds).T))
            nodes = [side for n, (lo, hi) in zip(nodes, bounds) for side in (n[projected[n, level] < hi], n[projected[n, level] >= lo])]
        return levels

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves that hold them, as numbers that differ between trees."""
        projected, rows, leaves = self._projected(vectors), [], []
        fitted = self.splits.get(vectors.shape[1])
        for t in range(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                lo, hi = fitted[t][level] if fitted else (np.array([-self.overlap]), np.array([self.overlap]))
                at, place = projected[row, t, level], node if len(lo) > 1 else 0
                left, right = at < hi[place], at >= lo[place]
                row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
            rows.append(row)
            leaves.append(t << 48 | node)
        return np.concatenate(rows), np.concatenate(leaves)


def _unit(vectors: pd.Series) -> list[np.ndarray]:
    out = [np.asarray(v, np.float64) for v in vectors]
    return [v / np.linalg.norm(v / (top := np.abs(v).max())) / top for v in out]


def _leaf_column(forest: ProjectionForest, vector: Column) -> Column:
    """The leaves of all trees that hold a vector, in order."""

    @F.pandas_udf("array<long>")
    def leaves(vectors: pd.Series) -> pd.Series:
        units = _unit(vectors)
        sizes, out = np.array([len(v) for v in units]), np.empty(len(units), object)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            row, leaf = forest.leaves(np.array([units[i] for i in at]))
            order = np.lexsort((leaf, row))
            for i, held in zip(at, np.split(leaf[order], np.flatnonzero(np.diff(row[order])) + 1)):
                out[i] = held
        return pd.Series(out)

    return leaves(vector)


def _first_met(near: np.ndarray, held: tuple[list, list], leaf: int) -> None:
    """Clear the pairs of ``near`` that share a leaf before ``leaf``."""
    sides = []
    for leaves in held:
        rows = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
        flat = np.concatenate(leaves)
        earlier = flat < leaf
        order = np.argsort(flat[earlier], kind="stable")
        flat, rows = flat[earlier][order], rows[earlier][order]
        starts, ends = run_bounds(flat)
        sides.append({int(flat[a]): rows[a:b] for a, b in zip(starts, ends)})
    for shared in sides[0].keys() & sides[1].keys():
        near[np.ix_(sides[0][shared], sides[1][shared])] = False


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``size`` rows reaches over links ``a``-``b``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def compare_leaf(vectors: np.ndarray, counts: np.ndarray, leaves: list, leaf: int, sides: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of near vectors of each row, and a row that it is connected to, within one leaf.

    ``vectors`` have length one and ``counts`` say how often each occurs. A pair
    counts only if it shares no earlier leaf. With two ``sides``, only pairs across them count.
    """
    one, other = sides[0], sides[-1]
    near = vectors[one] @ vectors[other].T >= similarity
    if len(sides) == 1:
        np.fill_diagonal(near, False)
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    if near.any():
        _first_met(near, ([leaves[i] for i in one], [leaves[i] for i in other]), leaf)
        links[one] = near @ counts[other]
        if len(sides) == 2:
            links[other] = near.T @ counts[one]
        a, b = np.nonzero(near)
        root = _roots(len(vectors), one[a], other[b])
    return links, root


def _tree_links(classes: DataFrame, tree: int, similarity: float) -> DataFrame:
    """Rows ``node, links, root``: links found in one tree's leaves."""
    # A leaf's number begins with its tree's, so a tree's leaves are a range.
    held = F.filter("leaves", lambda x: F.shiftright(x, 48) == tree)
    met = classes.withColumn("leaf", F.explode(held)).withColumn("meet", F.xxhash64("label", F.size("vector"), "leaf"))
    crowded = met.groupBy("meet").count().filter(F.col("count") > MEETING).select("meet", F.ceil(F.col("count") / (MEETING // 2)).alias("parts"))
    own = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0)).cast("int"))
    dealt = (
        met.join(crowded, "meet", "left")
        .withColumn("part", own)
        .withColumn("other", F.explode(others))
        .withColumn("meet", F.when(F.col("parts").isNull(), F.col("meet")).otherwise(F.xxhash64("meet", F.least("part", "other"), F.greatest("part", "other"))))
        .withColumn("alone", F.col("part") == F.col("other"))
        .select("meet", "leaf", "part", "alone", "node", "n", "vector", "leaves")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "meet"):
            starts, ends = run_bounds(table.column("meet").to_numpy())
            for lo, hi in zip(starts.tolist(), ends.tolist()):
                if hi - lo == 1:
                    continue
                group = table.slice(lo, hi - lo)
                vectors, leaves = np.array(_unit(group.column("vector").to_pandas())), group.column("leaves").to_pandas().tolist()
                parts = group.column("part").to_numpy()
                sides = [np.flatnonzero(parts == p) for p in np.unique(parts)]
                if len(sides) == 1 and not group.column("alone")[0].as_py():
                    continue
                links, root = compare_leaf(vectors, group.column("n").to_numpy(), leaves, group.column("leaf")[0].as_py(), sides, similarity)
                linked = np.flatnonzero(links)
                node = group.column("node").combine_chunks()
                yield pa.RecordBatch.from_arrays([node.take(pa.array(linked)), pa.array(links[linked]), node.take(pa.array(root[linked]))], ["node", "links", "root"])

    node = classes.schema["node"].dataType.simpleString()
    return dealt.repartition("meet").sortWithinPartitions("meet").mapInArrow(compare, f"node {node}, links long, root {node}")


def link_vector_copies(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is ``similarity`` or more.

    Returns one row per input row: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable over links,
    the row's own included) and ``kept`` (true for the row that names its
    component). Equal vectors are compared once, as one. No link is below
    ``similarity``; a link near it may be missed with a small chance.

    Rows without a label or an id, and vectors that are null, empty, zero or
    hold null, infinite or undefined numbers, link with nothing; vectors of different
    lengths neither. A repeated row counts as another vector. An empty table gives no rows. Other columns are ignored.
    """
    vector = F.col(vector_col)
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(numbers & F.col(id_col).isNotNull() & F.col(label_col).isNotNull(), F.lit(False))
    same = F.when(usable, F.struct(F.xxhash64(label_col, vector_col).alias("a"), F.xxhash64(F.lit(1), vector_col, label_col).alias("b")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), same.alias("same"))
    # Two rows with one id may hold different vectors, so a class is named by its smallest id and its hash.
    classes = rows.filter("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    classes = stored(classes.select("same", F.struct("id", "same.a").alias("node"), "n", "label", "vector"), "vector-classes")
    total = classes.count()
    sample = classes.filter(F.pmod(F.xxhash64("same"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(total, 1)))).select("vector").toPandas().vector
    forest = ProjectionForest(_unit(sample), max(0, int(np.ceil(np.log2(max(total, 1) / LEAF)))))
    placed = stored(classes.select("node", "n", "label", "vector", _leaf_column(forest, F.col("vector")).alias("leaves")), "vector-leaves")
    # One tree after the other: each exchange of vectors is freed before the next.
    found = reduce(DataFrame.union, [stored(_tree_links(placed, tree, similarity), "vector-links") for tree in range(forest.trees)])
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.select("same", "node", "n")
        .join(links, "node", "left")
        .join(reached, "node", "left")
        .select("same", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component.id", "node.id").alias("component_id"))
    )
    alone = rows.filter("same is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = rows.filter("same is not null").join(named, "same").select("id", "n_links", "component_id").union(alone)
    return every.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("component_id") == F.col("id"), F.lit(False)).alias("kept"))
