"""Words and hashed word shingles of UTF-8 texts, computed on whole arrays."""

from __future__ import annotations

import numpy as np

#: Bytes as word search sees them: A-Z in lower case, other ASCII but digits and letters as a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)
_BLOCK = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _BLOCK, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes, and the start and end offset of each word in them.

    Offsets hold for the text as given: folding keeps every byte's place.
    """
    folded = np.frombuffer(text.translate(FOLD), np.uint8)
    inside = np.zeros(len(folded) + 2, np.bool_)
    np.not_equal(folded, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return folded, edges[::2], edges[1::2]


def word_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums of a polynomial in its bytes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, lo + _BLOCK, "right")))
        hi = int(ends[to - 1])
        if hi - lo > 2 * _BLOCK:  # one giant word
            out[at] = hash_bytes(folded[lo:hi])
        else:
            sums = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum((folded[lo:hi].astype(np.uint64) + np.uint64(1)) * _UP[: hi - lo], out=sums[1:])
            a, b = starts[at:to] - lo, ends[at:to] - lo
            out[at:to] = (sums[b] - sums[a]) * _DOWN[a]
        at = to
    return mixed(out)


def hash_bytes(data: np.ndarray) -> np.uint64:
    """The polynomial hash of one long byte array."""
    total, scale = 0, 1
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        total += scale * int(np.sum((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)], dtype=np.uint64))
        scale = scale * pow(_BASE, _BLOCK, 2**64) % 2**64
    return np.uint64(total % 2**64)


def shingle_hashes(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Hashes of all runs of ``n`` words, from the words' hashes; none for shorter texts."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count] * _PLACES[0]
    for k in range(1, n):
        out += words[k : k + count] * _PLACES[k]
    return mixed(out)


def text_shingles(text: bytes | None, n: int = 5) -> np.ndarray:
    """Shingle hashes of a whole UTF-8 text, in order, repeats included."""
    return shingle_hashes(word_hashes(*word_spans(text)), n) if text else np.zeros(0, np.uint64)
