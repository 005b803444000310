"""How quality filters interact: what each one removes, in whatever order they run.

Documents are counted by the set of filters they fail, so five filters leave at
most 32 counts for each part of the corpus. A walk through all subsets of
filters in Gray-code order switches one filter on or off at a time, keeps for
each count how many active filters fail it, and notes how many documents
survive. What a filter removes at some step of some order is the difference
between two of those 32 states.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crownlens.sources.sinks import stored

FILTERS = "ABCDE"
_UPPER, _MARKS, _LATER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(128, 192))


def content_failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits from the lowest.

    A: under 100 words. B: under 80 % of the words are different. C: over 10 %
    of the characters are A-Z. D: holds one of ``#$%&*|``. Words are runs
    without ASCII white space.
    """
    words = text.split()
    upper = len(text) - len(text.translate(None, _UPPER))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * upper > 10 * len(text.translate(None, _LATER_BYTES))) << 2
        | (len(text.translate(None, _MARKS)) < len(text)) << 3
    )


@F.pandas_udf(T.IntegerType())
def _failures(text: pd.Series) -> pd.Series:
    return pd.Series([content_failures(t) for t in text], dtype="int32")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, part, failed``: each document's language and the filters it fails, as bits.

    Filter E fails documents whose text a document with a smaller id has too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"), _failures(text.cast("binary")).alias("failed")),
        "failed-filters",
    )
    # The first holder of each text is found map-side; ids spread the second exchange, however common a text is.
    first = rows.filter(F.col("doc_id").isNotNull()).groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "same"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(F.when(repeated, 16).otherwise(0)).alias("failed"))


def survivors(failed: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """Totals of ``weights`` that survive each subset of ``filters`` filters; subsets are bit masks.

    ``failed`` holds the filters that each row of ``weights`` fails.
    """
    out = np.empty((1 << filters, weights.shape[1]), np.int64)
    active, failing, left = 0, np.zeros(len(failed), np.int64), weights.sum(axis=0)
    out[0] = left
    for step in range(1, 1 << filters):
        bit = step & -step
        hit = failed & bit > 0
        if active & bit:
            failing[hit] -= 1
            left = left + weights[hit & (failing == 0)].sum(axis=0)
        else:
            left = left - weights[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        active ^= bit
        out[active] = left
    return out


def order_steps(part: str, left: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """One row for each order of the filters and each step in it, from the survivors of all subsets."""
    everything, rows, shapley = len(left) - 1, [], dict.fromkeys(range(len(filters)), 0)
    for order in permutations(range(len(filters))):
        active = 0
        for step, f in enumerate(order, start=1):
            before, after = left[active], left[active | 1 << f]
            removed, good, toxic = (before - after).tolist()
            failing = int(left[0][0] - left[1 << f][0])
            unique = int(left[everything ^ 1 << f][0] - left[everything][0])
            shapley[f] += removed
            rows.append((part, "".join(filters[i] for i in order), step, int(after[0]), removed, failing - removed, unique, good, toxic, f))
            active |= 1 << f
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    out["shapley"] = out["shapley"].map(shapley)
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from each language, in every order of the filters.

    Returns one row per ``part`` (the language; null counts as empty),
    ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing its filter but gone before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` (removed here though
    labelled good, or labelled toxic) and ``shapley`` (removed by its filter,
    summed over all orders).

    A null text counts as empty. Repeated rows count each time and are no copies of each other; a row without an id
    is never a copy and has no label. Of several labels for an id the
    highest holds. An empty table gives no rows. Other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    cells = (
        failed_filters(docs)
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        left = survivors(cells.failed.to_numpy(), cells[["n", "good", "toxic"]].to_numpy(), len(FILTERS))
        return order_steps(cells.part.iloc[0], left)

    return cells.groupBy("part").applyInPandas(
        audit,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long",
    )
