"""Passages that several documents share, found by compact windows.

Under one random hash, every run of shingles has a smallest member. The
Cartesian tree over a text's hashes gives, for each position, the widest window
in which it is smallest; all runs of enough words inside that window that hold
the position share its hash as signature. A text of n words needs only about
2n / min_words such windows for each hash. Windows of equal signature meet
across documents; runs that agree under enough hashes, found by intersecting
their intervals, are candidate passages, and shingles of both sides decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.llm.shingles import mixed, text_shingles, word_spans
from crownlens.llm.storage import small_batches, unused
from crownlens.sources.sinks import discard, stored

SHINGLE = 5
SEEDS = np.random.default_rng(77).integers(0, 2**64, 8, dtype=np.uint64)
#: How far from a window's centre the shingles stand that tell one context from another.
REACH = 20
#: Unmatched shingles in a row that a passage may hold: two changed words up to five apart leave no more.
GAP = 10
_RUN = "doc_id long, source_id long, a long, b long, source_a long, source_b long"


def _sliding(x: np.ndarray, width: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``pick`` over all runs of ``width`` columns, by doubling."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:, :-size], x[:, size:])
        size *= 2
    return pick(x[:, : x.shape[1] - (width - size)], x[:, width - size :]) if size < width else x


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of at least ``width`` positions, as centre and the steps to their left and right end.

    A centre is the smallest hash of some run of ``width`` positions. Both
    nearest smaller hashes of a centre are centres too, so a stack over the
    centres alone builds the tree. Steps count up to ``width - 1``, as a run
    that holds the centre reaches no further. A hash that recurs keeps one
    centre in each ``width`` positions.
    """
    n = len(hashes)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    least = _sliding(hashes[None, :], width, np.minimum)
    pad = np.zeros((1, width - 1), np.uint64)
    centres = np.flatnonzero(_sliding(np.concatenate([pad, least, pad], axis=1), width, np.maximum)[0] == hashes)
    values = hashes[centres]
    order = np.lexsort((centres, values))
    v, block = values[order], centres[order] // width
    first = np.r_[True, (v[1:] != v[:-1]) | (block[1:] != block[:-1])]
    centres = np.sort(centres[order[first]])
    left, right, stack = [], [n] * len(centres), []
    at, values = centres.tolist(), hashes[centres].tolist()
    for i, v in enumerate(values):
        while stack and values[stack[-1]] > v:
            right[stack.pop()] = at[i]
        left.append(at[stack[-1]] if stack and values[stack[-1]] < v else left[stack[-1]] if stack else -1)
        stack.append(i)
    reach = width - 1
    return centres, np.minimum(centres - np.array(left) - 1, reach), np.minimum(np.array(right) - centres - 1, reach)


def _windows(docs: DataFrame, width: int, hashes: int) -> DataFrame:
    """Rows ``doc_id, signature, place, context`` for all windows of all texts.

    ``place`` packs centre, the hash's number, steps to the left and to the right; ``context``
    the shingles ``REACH`` before and after the centre.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = text_shingles(text, SHINGLE)
                if len(shingles) < width:
                    continue
                around = np.concatenate([np.zeros(REACH, np.uint64), shingles, np.zeros(REACH, np.uint64)])
                for number, seed in enumerate(SEEDS[:hashes]):
                    h = mixed(shingles ^ seed)
                    c, left, right = compact_windows(h, width)
                    context = (around[c] & np.uint64(0xFFFFFFFF00000000)) | (around[c + 2 * REACH] >> np.uint64(32))
                    parts.append((h[c], c << 20 | number << 16 | left << 8 | right, context))
                    ids.append((key, len(c)))
            if parts:
                signature, place, context = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([k for k, _ in ids], [n for _, n in ids]), pa.int64()), pa.array(signature.view(np.int64)), pa.array(place), pa.array(context.view(np.int64))],
                    ["doc_id", "signature", "place", "context"],
                )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(emit, "doc_id long, signature long, place long, context long")


def agreeing_runs(places: np.ndarray, sources: np.ndarray, width: int, least: int) -> list[tuple[int, int, int, int]]:
    """Intersect one document's windows that met windows of one source.

    A window covers the runs of ``width`` shingles that lie in it and hold its
    centre, an interval of starting points. Where ``least`` hashes cover a
    start, the run is a candidate; equal windows of several hashes, as in a text
    that repeats one word, count for each. Returns first and last shingle of merged
    runs and of the source's counterpart, with a margin for ends that fewer
    hashes saw.
    """
    places, at = np.unique(places, return_index=True)
    centre, left, right, source = places >> 20, places >> 8 & 255, places & 255, sources[at] >> 20
    lo, hi = centre - np.minimum(left, width - 1), np.minimum(centre, centre + right - width + 1)
    points = np.r_[lo, hi + 1]
    order = np.argsort(points, kind="stable")
    depth = np.cumsum(np.r_[np.ones(len(lo), np.int64), -np.ones(len(hi), np.int64)][order])
    points = points[order]
    deep = np.flatnonzero((depth[:-1] >= least) & (points[1:] > points[:-1]))
    found, margin = [], width // 2
    for a, b in zip(points[deep].tolist(), (points[deep + 1] + width - 2).tolist()):
        if found and a <= found[-1][1] + width:
            found[-1][1] = max(b, found[-1][1])
        else:
            found.append([a, b])
    out = []
    for a, b in found:
        inside = (centre >= a) & (centre <= b)
        shift = source[inside] - centre[inside]
        out.append((max(0, a - margin), b + margin, max(0, a - margin + int(shift.min())), b + margin + int(shift.max())))
    return out


def _pieces(marked: np.ndarray) -> list[tuple[int, int]]:
    """First and last of marked positions with at most ``GAP`` unmarked ones between neighbours."""
    at = np.flatnonzero(marked)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > GAP + 1)
    return list(zip(at[np.r_[0, cut + 1]].tolist(), at[np.r_[cut, len(at) - 1]].tolist()))


#: Shares of shared shingles that a stretch is cut down to, one after the other, until it is similar enough.
SHARES = (0.8, 0.84, 0.89, 0.95, 1.0)


def _longest(marked: np.ndarray, share: float) -> tuple[int, int]:
    """First and last marked place of the longest stretch of which ``share`` is marked; without one, the last lies before the first."""
    sums = np.r_[0.0, np.cumsum(np.where(marked, 1 - share, -share))]
    least = np.minimum.accumulate(sums)
    # The earliest start for each end is where the sums first were no higher; rounding mustn't decide.
    start = np.searchsorted(-least, -sums - 1e-9)
    end = int(np.argmax(np.arange(len(sums)) - start))
    inside = np.flatnonzero(marked[start[end] : end])
    return (int(start[end] + inside[0]), int(start[end] + inside[-1])) if len(inside) else (0, -1)


def _heaviest(marked: np.ndarray) -> tuple[int, int]:
    """First and last place of the stretch with most marked places beyond the others."""
    sums = np.r_[0, np.cumsum(np.where(marked, 1, -1))]
    end = int(np.argmax(sums - np.minimum.accumulate(sums)))
    return end - int(np.argmin(sums[end::-1])), end - 1


def _similar(mine: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of distinct shingles to those of a stretch."""
    other = np.unique(other)
    both = len(np.intersect1d(mine, other, assume_unique=True))
    return both / (len(mine) + len(other) - both)


def _closest(mine: np.ndarray, source: np.ndarray, least: float, similarity: float) -> float:
    """The similarity of a set of shingles to the best stretch of ``source`` with ``least`` shingles or more.

    Below ``similarity`` the result may be too low.
    """
    best, marked = 0.0, np.isin(source, mine)
    for c, d in _pieces(marked):
        if np.count_nonzero(marked[c : d + 1]) < similarity * len(mine):
            continue
        stretches = [(c, d)]
        for share in SHARES:
            first, last = stretches[-1]
            if last - first + 1 < least:
                break
            best = max(best, _similar(mine, source[first : last + 1]))
            if best >= similarity:
                return best
            first, last = _longest(marked[c : d + 1], share)
            stretches.append((c + first, c + last))
    return best


def run_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` shingles, in order."""
    if len(shingles) < width:
        return np.zeros(0, np.uint64)
    return _sliding(shingles[None, :].astype(np.uint64), width, lambda a, b: mixed(a + mixed(b ^ SEEDS[0])))[0]


def _passage(own: np.ndarray, marked: np.ndarray, source: np.ndarray, width: int, similarity: float) -> tuple[int, int, float] | None:
    """The stretch of ``own`` with most shared shingles, or cut down to a share of them, that ``source`` holds, with its similarity."""
    for first, last in chain([_heaviest(marked)], (_longest(marked, share) for share in SHARES)):
        # Where words repeat, a few shingles can make an equal set; a passage has its length too.
        if last - first + 1 >= width and (close := _closest(np.unique(own[first : last + 1]), source, similarity * width, similarity)) >= similarity:
            return first, last, close
    return None


def shared_pieces(own: np.ndarray, source: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, float]]:
    """Stretches of ``own`` whose shingle sets equal a stretch of ``source`` up to ``similarity``.

    A stretch that is too different is cut down to the longest
    part with a higher share of shared shingles; what is left beside an
    accepted part, or on both sides of the widest gap if there is none, is
    searched in turn. A run of ``width`` shingles that ``source`` holds as it is
    always lies in a stretch.
    """
    out = []
    marked = np.isin(own, source)
    open_parts = _pieces(marked)
    while open_parts:
        a, b = open_parts.pop()
        part = marked[a : b + 1]
        first, last = _longest(part, similarity)
        if last - first + 1 < width:
            continue
        if found := _passage(own[a : b + 1], part, source, width, similarity):
            first, last, close = found
            out.append((a + first, a + last, close))
            open_parts += [(a, a + first - 1), (a + last + 1, b)]
            continue
        at = np.flatnonzero(part)
        gap = int(np.argmax(np.diff(at)))
        if at[gap + 1] - at[gap] > 1:
            open_parts += [(a, a + int(at[gap])), (a + int(at[gap + 1]), b)]
    exact = np.flatnonzero(np.isin(run_hashes(own, width), run_hashes(source, width)))
    for run in np.split(exact, np.flatnonzero(np.diff(exact) > 1) + 1) if len(exact) else []:
        c, d = int(run[0]), int(run[-1]) + width - 1
        if not any(p <= c and d <= q for p, q, _ in out):
            out.append((c, d, 1.0))
    return out


def _run_keys(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Rows ``doc_id, key, at`` for the runs of ``width`` shingles in each document's windows.

    One key is the hash of the whole run. Others join two shingles near its
    ends, which an edited run still has; two distances allow for a word more or less.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                shingles, places = text_shingles(text, SHINGLE), np.array(places, np.int64)
                whole = run_hashes(shingles, width)
                if not len(whole):
                    continue
                centre, left, right = places >> 20, places >> 8 & 255, places & 255
                lo, hi = centre - np.minimum(left, width - 1), np.minimum(centre, centre + right - width + 1)
                fits = (lo <= hi) & (lo >= 0) & (hi < len(whole))
                edges = np.zeros(len(shingles) + 1, np.int64)
                np.add.at(edges, lo[fits], 1)
                np.add.at(edges, hi[fits] + 1, -1)
                starts = np.flatnonzero(np.cumsum(edges)[: len(whole)])
                keys, at = [whole[starts]], [starts]
                near = np.unique(starts[:, None] + np.arange(2 * SHINGLE))
                for apart in (width - 2 * SHINGLE, width - 2 * SHINGLE + 1):
                    if apart > 0:
                        begin = near[near + apart < len(shingles)]
                        keys.append(mixed(shingles[begin] + mixed(shingles[begin + apart] ^ SEEDS[1])))
                        at.append(begin)
                key, place = np.concatenate(keys), np.concatenate(at)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), doc, np.int64)), pa.array(key.view(np.int64)), pa.array(place)], ["doc_id", "key", "at"])

    return docs.join(windows, "doc_id").select("doc_id", F.col("text").cast("binary"), "places").mapInArrow(emit, "doc_id long, key long, at long")


def joined_runs(met: np.ndarray, width: int) -> list[tuple[int, int, int, int]]:
    """First and last shingle of runs that lie close together, and of the source's counterpart, with a margin."""
    met, margin = met[np.argsort(met[:, 0], kind="stable")], width // 2
    out = []
    for part in np.split(met, np.flatnonzero(np.diff(met[:, 0]) > width) + 1):
        (a, source_a), (b, source_b) = part.min(axis=0).tolist(), part.max(axis=0).tolist()
        out.append((max(0, a - margin), b + width - 1 + margin, max(0, source_a - margin), source_b + width - 1 + margin))
    return out


def _verified(docs: DataFrame, runs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The passages in candidate runs that the shingles of both sides confirm."""
    asked = (
        runs.select("doc_id", "a", "b")
        .union(runs.select("source_id", "source_a", "source_b"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("a", "b")).alias("asked"))
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, text_hash, asked in zip(*(c.to_pylist() for c in batch.columns)):
                # Half of each hash tells a passage's few thousand shingles apart.
                shingles = (text_shingles(text, SHINGLE) >> np.uint64(32)).astype("<u4")
                rows += [(doc, text_hash, x["a"], x["b"], shingles[x["a"] : x["b"] + 1].tobytes()) for x in asked]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("shingles", pa.binary())])
    taken = stored(
        docs.join(asked, "doc_id").select("doc_id", F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash"), "asked")
        .mapInArrow(take, "doc_id long, text_hash long, a long, b long, shingles binary"),
        "run-shingles",
    )
    sources = taken.select(F.col("doc_id").alias("source_id"), F.col("a").alias("source_a"), F.col("b").alias("source_b"), F.col("shingles").alias("source_shingles"))

    @F.pandas_udf("array<struct<first_word:long,words:long,similarity:double>>")
    def verify(a: pd.Series, own: pd.Series, source: pd.Series) -> pd.Series:
        out = []
        for at, mine, other in zip(a, own, source):
            pieces = shared_pieces(np.frombuffer(mine, "<u4"), np.frombuffer(other, "<u4"), width, similarity)
            out.append([{"first_word": at + p, "words": q - p + SHINGLE, "similarity": s} for p, q, s in pieces])
        return pd.Series(out)

    found = (
        runs.join(taken, ["doc_id", "a", "b"])
        .join(sources, ["source_id", "source_a", "source_b"])
        .select("doc_id", "text_hash", "source_id", F.explode(verify("a", "shingles", "source_shingles")).alias("p"))
        .select("doc_id", "text_hash", "p.first_word", "p.words", "source_id", "p.similarity")
        .groupBy("doc_id", "text_hash", "first_word", "words", "source_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    found = stored(found, "passages")
    discard(taken)
    return found


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, hashes: int = 4, agree: int = 2) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    Two passages match if the Jaccard similarity of their five-word shingle
    sets is ``similarity`` or more; case and punctuation don't count. Returns
    one row per passage and source: ``doc_id``, ``text_hash`` (of the row's
    text, for repeated ids), ``first_word`` (from 0), ``words``, ``source_id`` (a
    document with a smaller id that holds the passage) and ``similarity``. Rows without id or text, texts
    under ``min_words`` words and passages that recur in one document only
    give no row. Other columns are ignored.
    """
    width = min_words - SHINGLE + 1
    docs = small_batches(docs).select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    windows = stored(_windows(docs, width, hashes), "windows")
    shared = windows.groupBy("signature").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("signature")
    # A window meets the earliest document that has its signature in the same context, so links grow with the windows, not their pairs.
    sides = F.array(
        F.xxhash64("signature", F.lit(0), F.shiftrightunsigned("context", 32)), F.xxhash64("signature", F.lit(1), F.col("context").bitwiseAND(0xFFFFFFFF))
    )
    met = stored(windows.join(shared, "signature").select("doc_id", "place", F.explode(sides).alias("meet")), "shared-windows")
    discard(windows)
    first = F.min(F.struct("doc_id", "place")).alias("first")
    earliest = met.groupBy("meet").agg(first, F.max("doc_id").alias("last")).filter("first.doc_id < last")
    earliest = earliest.select("meet", F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("source_place"))
    pairs = met.join(earliest, "meet").filter("source_id < doc_id").groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("place", "source_place")).alias("met"))

    def intersect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, source, links in zip(frame.doc_id, frame.source_id, frame.met):
                places = np.array([x["place"] for x in links], np.int64)
                sources = np.array([x["source_place"] for x in links], np.int64)
                rows += [(doc, source, *run) for run in agreeing_runs(places, sources, width, agree)]
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "a", "b", "source_a", "source_b"]).astype("int64")

    runs = stored(pairs.mapInPandas(intersect, _RUN), "runs")
    found = _verified(docs, runs, width, similarity)

    # The earliest document may hold too little of a passage that later ones share whole. Windows that no
    # passage covers are compared once more, by keys that only holders of both ends of a run have in common.
    covered = found.select(F.col("doc_id").alias("in_doc"), "first_word", (F.col("first_word") + F.col("words") - SHINGLE).alias("last"))
    centre, left, right = F.shiftright("place", 20), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    inside = (F.col("doc_id") == F.col("in_doc")) & (centre - left >= F.col("first_word")) & (centre + right <= F.col("last"))
    left_open = met.join(earliest.select("meet", "source_id"), "meet").filter("source_id < doc_id").join(covered, inside, "left_anti").select("meet").distinct()
    again = met.join(left_open, "meet").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    keys = stored(_run_keys(docs, again, width), "run-keys")
    discard(met)
    first = keys.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).filter("first.doc_id < last")
    first = first.select("key", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at"))
    pairs = keys.join(first, "key").filter("source_id < doc_id").groupBy("doc_id", "source_id").agg(F.collect_set(F.struct("at", "source_at")).alias("met"))

    def join_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, source, links in zip(frame.doc_id, frame.source_id, frame.met):
                rows += [(doc, source, *run) for run in joined_runs(np.array([(x["at"], x["source_at"]) for x in links], np.int64), width)]
            yield pd.DataFrame(rows, columns=["doc_id", "source_id", "a", "b", "source_a", "source_b"]).astype("int64")

    runs = stored(pairs.mapInPandas(join_runs, _RUN), "more-runs")
    discard(keys)
    known = found.select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), F.col("first_word").alias("from"), (F.col("first_word") + F.col("words")).alias("to"))
    within = (F.col("doc_id") == F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")) & (F.col("first_word") >= F.col("from")) & (F.col("first_word") + F.col("words") <= F.col("to"))
    return found.union(_verified(docs, runs, width, similarity).join(known, within, "left_anti"))


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Remove from each text the passages that an earlier document holds.

    Columns stay as they are; ``n_chars``, if there is one, follows the new
    text. A document of which no word is left goes; all others stay, null and
    empty texts included.
    """
    found = repeated_passages(docs, min_words, similarity)
    spans = stored(found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first_word", "words")).alias("spans")), "spans")
    cut_id, cut_hash, parts = (unused(docs, name) for name in ("cut_id", "cut_hash", "cut_parts"))
    spans = spans.toDF(cut_id, cut_hash, parts)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, parts in zip(texts, spans):
            if parts is None:
                out.append(text)
                continue
            data, at, kept = text.encode(), 0, []
            _, starts, ends = word_spans(data)
            for first, last in sorted((p["first_word"], p["first_word"] + p["words"] - 1) for p in parts):
                kept.append(data[at : int(starts[first])])
                at = max(at, int(ends[last]))
            left = b"".join([*kept, data[at:]])
            out.append(left.decode() if len(word_spans(left)[1]) else None)
        return pd.Series(out, dtype=object)

    left = (
        docs.join(spans, (F.col("doc_id") == F.col(cut_id)) & (F.xxhash64("text") == F.col(cut_hash)), "left")
        .withColumn("text", cut("text", parts))
        .filter(F.col(parts).isNull() | F.col("text").isNotNull())
    )
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(parts).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return left.select(*docs.columns)
