"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is split by a pattern, and within each piece the leftmost pair of
lowest rank is merged until no pair has a rank. Pieces of similar length form
a padded matrix, and one round merges one pair in every row at once: pair
ranks come from a hash table, and each row closes the gap that its merge
leaves. Finished rows leave the matrix.

Token ids travel packed: a binary value of little-endian unsigned 32-bit
integers, ready to be written as a token shard; ``unpack_ids`` lists them.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

# How the vocabularies' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of other characters than white space, which no piece crosses. Whole
# words are looked up first, and only new ones are split into pieces.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

NONE = 2**31 - 1  # rank of a pair that never merges
SPREAD = 0x9E3779B97F4A7C15  # odd multiplier of the pair hash
LONG_PIECE = 256  # bytes; longer pieces merge over a heap, as a matrix round costs their whole length
MATRIX_CELLS = 2**19
KNOWN_WORDS = 150_000  # encoded words that a task remembers
ROWS = 500  # texts returned at once
SLICE_CHARS = 1_000_000  # characters split into words at once


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def pair_ranks(tokens: list[bytes]) -> np.ndarray:
    """Left id, right id and merged id of every pair of tokens that make up a token."""
    ids = {t: i for i, t in enumerate(tokens) if t}
    pairs = [(ids[t[:k]], ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
    return np.array(pairs, np.int64).reshape(-1, 3).T


class PairTable:
    """Ranks of token pairs in an open-addressed hash table of numpy arrays."""

    def __init__(self, pairs: np.ndarray):
        left, right, rank = pairs
        bits = max(4, (len(rank) * 4).bit_length())
        self.shift, self.mask = 64 - bits, 2**bits - 1
        self.keys, self.ranks = np.full(2**bits, -1, np.int64), np.full(2**bits, NONE, np.int32)
        key = left << 32 | right
        slot = self.slots(key)
        while len(key):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.ranks[slot[placed]] = rank[placed]
            key, rank, slot = key[~placed], rank[~placed], slot[~placed] + 1 & self.mask

    def slots(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(SPREAD) >> np.uint64(self.shift)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE where it has none; a negative id is padding."""
        key = left.astype(np.int64) << 32 | right
        slot = self.slots(key)
        found = self.keys[slot]
        out = np.where(found == key, self.ranks[slot], NONE)
        open_ = np.flatnonzero((found != key) & (found >= 0))
        while len(open_):
            slot[open_] = slot[open_] + 1 & self.mask
            found = self.keys[slot[open_]]
            hit = found == key[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        out[(left < 0) | (right < 0)] = NONE
        return out

    def rank(self, left: int, right: int) -> int:
        """``look_up`` for one pair."""
        key = left << 32 | right
        slot = (key * SPREAD & 2**64 - 1) >> self.shift
        while (found := self.keys.item(slot)) >= 0:
            if found == key:
                return self.ranks.item(slot)
            slot = slot + 1 & self.mask
        return NONE


class Encoder:
    """Encodes texts; remembers the ids of the words and pieces it has seen."""

    def __init__(self, tokens: list[bytes], pairs: np.ndarray):
        self.pairs, self.known = PairTable(pairs), {}
        self.words, self.pieces = re.compile(WORDS), regex.compile(PATTERN)
        ids = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text; new words of many texts share a matrix."""
        some, size = [], 0
        for text in texts:
            if len(text) > SLICE_CHARS:
                yield from self.encode_some(some)
                some, size = [], 0
                yield self.encode_long(text)
                continue
            some.append(text)
            size += len(text)
            if size > SLICE_CHARS:
                yield from self.encode_some(some)
                some, size = [], 0
        yield from self.encode_some(some)

    def encode_some(self, texts: list[str]) -> list[bytes]:
        split = [self.words.findall(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode_long(self, text: str) -> bytes:
        """The same with a bounded number of words in memory at once."""
        found, parts = (m.group() for m in self.words.finditer(text)), []
        while words := list(islice(found, SLICE_CHARS // 8)):
            self.learn(set(words))
            parts += map(self.known.__getitem__, words)
        return b"".join(parts)

    def learn(self, words: set[str]) -> None:
        """Afterwards all ``words`` are known."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(words - self.known.keys())
        split = [[w] if w.lstrip(" ").isalpha() else self.pieces.findall(w) for w in new]
        pieces = list({p for some in split for p in some} - self.known.keys())
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        for i in np.flatnonzero(sizes > LONG_PIECE).tolist():
            self.known[pieces[i]] = self.merge_long(raw[i])
        widths = np.where(sizes > LONG_PIECE, 0, np.where(sizes > 16, sizes + 15 & -16, sizes + 1 & -2))
        for width in np.unique(widths[widths > 0]).tolist():
            group = np.flatnonzero(widths == width)
            for i in range(0, len(group), MATRIX_CELLS // width):
                part = group[i: i + MATRIX_CELLS // width].tolist()
                padded = np.frombuffer(b"".join(raw[j].ljust(width, b"\0") for j in part), np.uint8)
                ids = self.byte_ids[padded].reshape(len(part), width)
                ids[np.arange(width) >= sizes[part][:, None]] = -1
                self.known.update(zip([pieces[j] for j in part], self.merge(ids)))
        known = self.known
        known.update([(w, b"".join([known[p] for p in some])) for w, some in zip(new, split) if len(some) > 1])

    def merge(self, ids: np.ndarray) -> list[bytes]:
        """Packed ids of every row after all its merges; -1 pads rows at their end."""
        out: list[bytes] = [b""] * len(ids)
        row = np.arange(len(ids))
        ranks = self.pairs.look_up(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(row):
            every, width = np.arange(len(row)), ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(row), np.int64)
            best = ranks[every, at] if width > 1 else np.full(len(row), NONE)
            over = best == NONE
            if over.any():
                done = ids[over]
                ends = np.cumsum((done >= 0).sum(axis=1) * 4).tolist()
                packed = done[done >= 0].astype("<u4").tobytes()
                for r, start, end in zip(row[over].tolist(), [0, *ends], ends):
                    out[r] = packed[start:end]
                row, ids, ranks, at, best = row[~over], ids[~over], ranks[~over], at[~over], best[~over]
                every = np.arange(len(row))
            if not len(row):
                break
            # The pair's first place takes the merged token; its second place and its rank close up.
            ids[every, at] = best
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(row), -1)
            keep = np.ones(ranks.shape, bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(row), -1)
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < width - 2))
                c = side[ok]
                ranks[ok, c] = self.pairs.look_up(ids[ok, c], ids[ok, c + 1])
        return out

    def merge_long(self, raw: bytes) -> bytes:
        """The same merges for one long piece: a heap holds its pairs by rank, then place."""
        ids = self.byte_ids[np.frombuffer(raw, np.uint8)]
        token, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        current = {i: (r, i + 1) for i, r in enumerate(self.pairs.look_up(ids[:-1], ids[1:]).tolist()) if r < NONE}
        heap = [(r, i, j) for i, (r, j) in current.items()]
        heapq.heapify(heap)
        while heap:
            rank, i, j = heapq.heappop(heap)
            if current.get(i) != (rank, j):
                continue
            token[i], token[j], after[i] = rank, -1, after[j]
            current.pop(i)
            current.pop(j, None)
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    current.pop(a, None)
                    if (r := self.pairs.rank(token[a], token[b])) < NONE:
                        current[a] = (r, b)
                        heapq.heappush(heap, (r, a, b))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Packed token ids of a text column; null and empty texts give no ids.

    The rank file is read once here and sent to the tasks; a vocabulary's size
    does not depend on the data.
    """
    tokens = read_ranks(ranks_path)
    model = spark.sparkContext.broadcast((tokens, pair_ranks(tokens)))

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*model.value)
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                yield pa.array(encoder.encode_all(t.as_py() or "" for t in texts[start: start + ROWS]), pa.binary())

    return encoded(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for; null gives no bytes.

    An id outside the vocabulary stands for the replacement character.
    """
    model = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [t or "�".encode() for t in model.value] + ["�".encode()]
        last = len(tokens) - 1
        for packed in batches:
            for start in range(0, len(packed), ROWS):
                ids = (np.minimum(np.frombuffer(x.as_py() or b"", "<u4"), last).tolist() for x in packed[start: start + ROWS])
                yield pa.array((b"".join(map(tokens.__getitem__, x)) for x in ids), pa.binary())

    return decoded(ids)


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


ship_by_value(__name__)
