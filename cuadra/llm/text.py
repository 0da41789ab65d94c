"""Words and word shingles of whole texts, computed over UTF-8 bytes.

A word is a run of digits, letters a-z (A-Z are lower-cased) and any
characters outside ASCII; every other ASCII character separates words. All
separators are single bytes and no byte of a longer character is one, so the
rules hold byte by byte and need no decoding.
"""

from __future__ import annotations

import numpy as np

from cuadra._ship import ship_by_value


def _word_bytes() -> bytes:
    """Translation of each byte: letters lower-cased, separators to a blank."""
    table = bytearray(range(256))
    for b in range(128):
        c = chr(b)
        table[b] = ord(c.lower()) if c.isalnum() else 32
    return bytes(table)


WORD_BYTES = _word_bytes()

# Odd multipliers of the polynomial hashes (64-bit fractions of the golden
# ratio and of sqrt 2).
BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0x6A09E667F3BCC909)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (xor-shift and multiply, twice)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    raw = np.frombuffer(b" " + (text or "").encode().translate(WORD_BYTES) + b" ", np.uint8)
    inside = raw != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = raw[inside].astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    offset = np.arange(len(letters)) - np.repeat(first, lengths)
    return scramble(np.add.reduceat(letters * powers(BYTE_STEP, int(lengths.max()))[offset], first))


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, in order.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    w = word_hashes(text)
    if not len(w):
        return w
    size = min(size, len(w))
    out = w[: len(w) - size + 1].copy()
    for i in range(1, size):
        out = out * WORD_STEP + w[i: len(w) - size + 1 + i]
    return scramble(out)


ship_by_value(__name__)
