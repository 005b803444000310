"""Fill-in-the-middle training texts: a document cut in three and put in another order.

Cuts fall only between tokens. A text's token starts form a compressed set of
byte offsets, kept in containers of 65,536 offsets each: a sorted array where
starts are few, a bitmap where they are many, runs where they follow each
other. Running totals of the containers' sizes lead to the container that
holds the k-th start, and a search inside it gives the offset.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crownlens.llm.storage import unused

SPAN = 1 << 16
#: Offsets up to which an array takes less room than a bitmap of ``SPAN`` bits.
ARRAY_MAX = SPAN // 16
_LETTER = np.zeros(256, np.bool_)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Few offsets: their sorted list."""

    def __init__(self, members: np.ndarray):
        self.offsets = np.flatnonzero(members).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class BitmapContainer:
    """Many offsets: one bit for each place, and the number of bits up to each 64-bit word."""

    def __init__(self, members: np.ndarray):
        bits = np.packbits(members, bitorder="little")
        self.words = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
        self.through = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.through, k, "right"))
        before = int(self.through[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - before])


class RunContainer:
    """Offsets in long runs: where each run starts, and the number of offsets up to its end."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.through = starts, np.cumsum(ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.through, k, "right"))
        return int(self.starts[run]) + k - (int(self.through[run - 1]) if run else 0)


def _container(members: np.ndarray, count: int) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the places at which ``members`` is true."""
    edges = np.flatnonzero(np.diff(members, prepend=False, append=False))
    if 2 * len(edges) < min(2 * count, SPAN // 8):
        return RunContainer(edges[::2], edges[1::2])
    return ArrayContainer(members) if count <= ARRAY_MAX else BitmapContainer(members)


class TokenStarts:
    """The byte offsets at which a UTF-8 text's tokens start.

    A token is a run of ASCII letters or any other single character.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.size, self.containers, self.through = len(data), [], []
        count, after_letter = 0, False
        for at in range(0, len(data), SPAN):
            part = data[at : at + SPAN]
            letter = _LETTER[part]
            members = (part & 0xC0) != 0x80
            members[1:] &= ~(letter[1:] & letter[:-1])
            members[0] &= not (after_letter and letter[0])
            after_letter = bool(letter[-1])
            held = int(np.count_nonzero(members))
            count += held
            self.containers.append(_container(members, held))
            self.through.append(count)

    def __len__(self) -> int:
        return self.through[-1] if self.through else 0

    def select(self, k: int) -> int:
        """Where token ``k`` (from 0) starts; the text's end for ``k`` equal to the number of tokens."""
        if k == len(self):
            return self.size
        at = bisect_right(self.through, k)
        return at * SPAN + self.containers[at].select(k - (self.through[at - 1] if at else 0))


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")]))
def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of tokens, and the characters before and between the cuts that two random numbers pick."""
    rows = []
    for data, x, y in zip(text, one.tolist(), other.tolist()):
        starts, at = TokenStarts(data), np.frombuffer(data, np.uint8)
        n = len(starts)
        first, second = (starts.select(k) for k in sorted((x % (n + 1), y % (n + 1))))
        rows.append((n, _characters(at[:first]), _characters(at[first:second])))
    return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"], dtype="int64")


def infill_documents(docs: DataFrame, infilled: int = 90, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn texts into fill-in-the-middle training texts.

    ``infilled`` percent of the documents are cut at two random token
    boundaries and marked with ``<P>``, ``<S>`` and ``<M>``: in form ``psm`` as
    prefix, suffix, middle; ``suffix_first`` percent of them in form ``spm`` as
    suffix, prefix, middle. The others, empty texts and texts that hold a mark
    stay as they are, in form ``plain``. All choices follow from the id alone.

    Returns one row per input row: the id column, ``n`` (tokens), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null for plain texts) and ``output``.
    A null text counts as empty, a null id as an empty one; rows that share an
    id get the same random numbers. An empty table gives no rows. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("whole"), F.array(*numbers).alias("h"))
    rows = rows.withColumn("cut", _cuts(F.col("whole").cast("binary"), F.col("h")[0], F.col("h")[1]))
    marked = F.contains("whole", F.lit(PREFIX)) | F.contains("whole", F.lit(SUFFIX)) | F.contains("whole", F.lit(MIDDLE))
    plain = (F.col("whole") == "") | marked | (F.col("h")[2] % 100 >= infilled)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("h")[3] % 100 < suffix_first, "spm").otherwise("psm"))
    first, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("whole", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("whole", first + middle + 1, F.length("whole")))
    last = F.concat(F.lit(MIDDLE), F.substring("whole", first + 1, middle))
    output = F.when(F.col("form") == "plain", F.col("whole")).when(F.col("form") == "spm", F.concat(suffix, prefix, last)).otherwise(F.concat(prefix, suffix, last))
    cut = F.col("form") != "plain"
    return rows.select(
        id_col, "cut.n", "form", F.when(cut, F.col("cut.prefix_chars")).alias("prefix_chars"), F.when(cut, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output")
    )


def with_restored_text(infilled: DataFrame, name: str = "restored") -> DataFrame:
    """Add the original text, rebuilt from ``output`` and ``form`` alone."""
    parts = unused(infilled, "parts")
    at: list[Column] = [F.col(parts)[i] for i in range(4)]
    text = F.when(F.col("form") == "plain", F.col("output")).when(F.col("form") == "spm", F.concat(at[2], at[3], at[1])).otherwise(F.concat(at[1], at[3], at[2]))
    marks = F.when(F.col("form") != "plain", F.split("output", "<[PSM]>"))
    return infilled.withColumn(parts, marks).withColumn(name, text).drop(parts)
