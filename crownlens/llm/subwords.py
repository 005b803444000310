"""SentencePiece encoding and decoding of texts of any length, with a model of merges.

A text is encoded by the model's pieces when each two neighbours are what the
model makes of their joined characters; just one path of pieces is. Whether a path
goes on therefore depends on its last piece alone, and a long text can be cut
anywhere. Each chunk yields a matrix that says which last piece before it leads
to which last piece at its end: 0 for a path, minus infinity for none. Such
matrices combine under max and plus in any grouping, and once the states at the
cuts are known each chunk is traced back by itself. Where no piece can reach
over a cut, as at the start of a word, the matrix has a single state, and the
library's own search encodes the chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as schema

from crownlens.llm.storage import small_batches
from crownlens.sources.sinks import stored

#: Characters in a chunk; one with no word start in reach can be twice as long.
CHUNK = 1 << 14
SPACE = "▁"
#: Stands for a space mark that the text itself holds; no valid text has a lone surrogate.
_LITERAL = "\ud800"


class Chunk(NamedTuple):
    """A part of a text with the characters around it, and whether pieces may reach over its ends."""

    behind: str
    text: str
    ahead: str
    open_left: bool = False
    open_right: bool = False


class Subwords:
    """A SentencePiece model of merges as an encoder and an exact decoder. Texts bring their own leading space."""

    def __init__(self, model: bytes):
        proto = schema.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != schema.TrainerSpec.BPE:
            raise ValueError("the model must be one of merges")
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == schema.ModelProto.SentencePiece.NORMAL}
        self.reach = max(map(len, self.ids))
        self.neighbours: dict[tuple[str, str], bool] = {}
        #: No piece holds a space mark behind another character, so none reaches over the start of a word.
        self.splits_words = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        as_bytes = {i: bytes([int(p.piece[3:5], 16)]) for i, p in enumerate(proto.pieces) if p.type == schema.ModelProto.SentencePiece.BYTE}
        self.byte_ids = {b[0]: i for i, b in as_bytes.items()}
        spelled = as_bytes | {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.table = np.array([spelled.get(i, b"") for i in range(len(proto.pieces))], object)

    def cuts(self, text: str) -> list[tuple[int, int, bool]]:
        """Start and end of each chunk, and whether a piece may reach into the next one."""
        out, at = [], 0
        while len(text) - at > 2 * CHUNK:
            start = re.compile("(?<=[^ ]) ").search(text, at + CHUNK, at + 2 * CHUNK) if self.splits_words else None
            end = start.start() if start else at + CHUNK
            out.append((at, end, start is None))
            at = end
        return [*out, (at, len(text), False)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The pieces of texts that no piece enters or leaves."""
        mark = [self.byte_ids[b] for b in SPACE.encode()] if any(SPACE in t for t in texts) else []
        if not mark:
            return self.library.encode(texts, num_threads=1)
        out = []
        for text in texts:
            first, *rest = self.library.encode(text.split(SPACE), num_threads=1)
            out.append(first + [i for part in rest for i in (*mark, *part)])
        return out

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        return b"".join(self.table[ids])

    def _fit(self, a: str, b: str) -> bool:
        """Whether piece ``b`` may follow piece ``a``: the model makes these two of their characters."""
        if a not in self.ids or b not in self.ids:
            return True  # nothing merges with a character that is spelled in bytes
        if (a, b) not in self.neighbours:
            self.neighbours[a, b] = self.library.encode(a + b) == [self.ids[a], self.ids[b]]
        return self.neighbours[a, b]

    def _pieces(self, text: str, at: int) -> list[str]:
        """The pieces that start at a place; a character that is none stands for its bytes."""
        found = [text[at:end] for end in range(at + 2, min(at + self.reach, len(text)) + 1) if text[at:end] in self.ids]
        return [text[at], *found]

    def _over(self, text: str, cut: int) -> list[tuple[int, str]]:
        """The states at a cut: each piece that starts before it and ends there or later, with its end."""
        starts = range(max(0, cut - self.reach), cut)
        return [(i + len(p), p) for i in starts for p in self._pieces(text, i) if i + len(p) >= cut]

    def _paths(self, chunk: Chunk, enter: list[int]) -> tuple[list, dict, dict]:
        """Follow all paths from the given states before a chunk at once.

        Returns the states after it, which of the given ones lead to each of
        them, as bits, and the place and piece before each place and piece.
        """
        text = "".join(chunk[:3]).replace(SPACE, _LITERAL).replace(" ", SPACE)
        first, end = len(chunk.behind), len(chunk.behind) + len(chunk.text)
        before = self._over(text, first) if chunk.open_left else [(first, "")]
        after = self._over(text, end) if chunk.open_right else []
        held: dict[int, dict[str, int]] = {}
        for k in enter:
            at, piece = before[k]
            held.setdefault(at, {})[piece] = held.get(at, {}).get(piece, 0) | 1 << k
        back: dict[tuple[int, str], tuple[int, str]] = {}
        for at in range(first, end):
            if at not in held:
                continue
            pieces = self._pieces(text, at)
            for last, sources in held.pop(at).items():
                for piece in pieces:
                    if not last or self._fit(last, piece):
                        there = held.setdefault(at + len(piece), {})
                        there[piece] = there.get(piece, 0) | sources
                        back[at + len(piece), piece] = at, last
        if not chunk.open_right:
            after = [(end, piece) for piece in held.get(end, {})]
        return after, held, back

    def states_before(self, chunk: Chunk) -> int:
        text = "".join(chunk[:3]).replace(SPACE, _LITERAL).replace(" ", SPACE)
        return len(self._over(text, len(chunk.behind))) if chunk.open_left else 1

    def transfer(self, chunk: Chunk) -> np.ndarray:
        """Whether a path leads from each state before the chunk to each one after it: 0, or minus infinity."""
        states = self.states_before(chunk)
        after, held, _ = self._paths(chunk, list(range(states)))
        reached = [held.get(at, {}).get(piece, 0) for at, piece in after]
        out = np.array([[0.0 if bits >> k & 1 else -np.inf for bits in reached] for k in range(states)])
        return out if chunk.open_right else out.max(axis=1, keepdims=True)

    def trace(self, chunk: Chunk, enter: int = 0, leave: int = 0) -> tuple[list[int], str]:
        """The pieces between two known states, and the characters that they stand for."""
        after, _, back = self._paths(chunk, [enter])
        state, path = after[leave], []
        while state in back:
            path.append(state[1])
            state = back[state]
        ids = [[self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.replace(_LITERAL, SPACE).encode()] for p in reversed(path)]
        return [i for piece in ids for i in piece], "".join(reversed(path)).replace(SPACE, " ").replace(_LITERAL, SPACE)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two transfer matrices: the paths over both chunks."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state before each chunk and after the last, on the path that starts and ends where no piece reaches over."""
    before = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)[None, :], *matrices]
    prefix = list(accumulate(before, max_plus))
    states = [0]
    for sums, matrix in zip(reversed(prefix[:-1]), reversed(matrices)):
        states.append(int(np.argmax(sums[0] + matrix[:, states[-1]])))
    return states[::-1]


@lru_cache(maxsize=2)
def loaded(model: bytes) -> Subwords:
    """The model in a file's content, built once in each Python process."""
    return Subwords(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text, and decode the result again.

    Returns ``doc_id, part, tokens, n_tokens, exact``: one row for a text of up
    to ``2 * CHUNK`` characters and one per chunk of a longer one, in order of
    ``part`` from 0. The tokens are those that the library gives for the whole
    text, before which SentencePiece puts a space; a space mark that the text
    itself holds is spelled in bytes. ``exact`` says that decoding gives back the part's bytes. An empty text has
    one part without tokens, a null text one with null tokens, and an empty table
    gives no rows. Repeated rows are each encoded. Other columns are ignored.
    """
    chunk_type = "doc_id long, text_hash long, part int, behind string, text string, ahead string, open_left boolean, open_right boolean"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(model)
        for batch in batches:
            rows: list[tuple] = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    rows.append((doc, key, 0, "", None, "", False, False))
                    continue
                text, entered = f" {text}" if text else "", False
                for part, (a, b, left_open) in enumerate(words.cuts(text)):
                    behind, ahead = text[a - 2 * words.reach : a] if entered else "", text[b : b + 2 * words.reach] if left_open else ""
                    rows.append((doc, key, part, behind, text[a:b], ahead, entered, left_open))
                    entered = left_open
            names = [x.split()[0] for x in chunk_type.split(", ")]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    source = small_batches(docs).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    chunks = source.mapInArrow(cut, chunk_type)
    is_open = F.col("open_left") | F.col("open_right")

    @F.pandas_udf("array<array<double>>")
    def transfers(behind: pd.Series, text: pd.Series, ahead: pd.Series, open_left: pd.Series, open_right: pd.Series) -> pd.Series:
        return pd.Series([list(loaded(model).transfer(Chunk(*c))) for c in zip(behind, text, ahead, open_left, open_right)])

    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        """States at the cuts of one text; a chunk entered at a word start begins a new path."""
        frame = frame.sort_values("part")
        enter, leave = [], []
        for _, run in frame.groupby((~frame.open_left).cumsum()):
            states = boundary_states([np.stack(m) for m in run.matrix])
            enter += states[:-1]
            leave += states[1:]
        return pd.DataFrame({"text_hash": frame.text_hash, "part": frame.part, "enter": enter, "leave": leave})

    long_words = source.filter(F.length("text") > 2 * CHUNK - 1).mapInArrow(cut, chunk_type).filter(is_open)
    states = stored(
        long_words.dropDuplicates(["text_hash", "part"])
        .select("text_hash", "part", "open_left", transfers(*Chunk._fields).alias("matrix"))
        .groupBy("text_hash")
        .applyInPandas(connect, "text_hash long, part int, enter int, leave int"),
        "boundary-states",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                doc, part, enter, leave, *chunk = (c.to_pylist() for c in batch.slice(at, 256).columns)
                texts = chunk[1]
                whole = [c if c is not None and e is None else "" for c, e in zip(texts, enter)]
                ids = words.encode(whole)
                exact: list[bool | None] = []
                for i, text in enumerate(texts):
                    if text is None:
                        ids[i] = None
                        exact.append(None)
                        continue
                    if enter[i] is not None:
                        ids[i], text = words.trace(Chunk(*(c[i] for c in chunk)), enter[i], leave[i])
                    exact.append(words.decode(ids[i]) == text.encode())
                tokens = pa.array([None if x is None else np.array(x, np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(part, pa.int32()), tokens, pa.array([None if x is None else len(x) for x in ids], pa.int32()), pa.array(exact, pa.bool_())], ["doc_id", "part", "tokens", "n_tokens", "exact"])

    return (
        chunks.join(states, ["text_hash", "part"], "left")
        .select("doc_id", "part", "enter", "leave", *Chunk._fields)
        .mapInArrow(encode, "doc_id long, part int, tokens array<int>, n_tokens int, exact boolean")
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Put the texts together again from ``doc_id, part, tokens``: ``doc_id, text``.

    Repeated ``doc_id, part`` rows count once; null tokens give a null text.
    """

    @F.pandas_udf("string")
    def text_of(parts: pd.Series) -> pd.Series:
        words = loaded(model)
        whole = [None if row[0]["tokens"] is None else b"".join(words.decode(p["tokens"]) for p in row) for row in parts]
        return pd.Series([None if w is None else w[1:].decode() for w in whole], dtype=object)

    parts = encoded.dropDuplicates(["doc_id", "part"]).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("part", "tokens"))).alias("parts"))
    return parts.select("doc_id", text_of("parts").alias("text"))
