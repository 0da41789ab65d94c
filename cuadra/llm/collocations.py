"""Phrases whose words occur together far more often than apart, by language.

A phrase of two or three words is scored by a * a / (l * r): its own count
against those of its two parts, at the cut where this is lowest. No phrase
scores above the share of its first word's occurrences that go on with its
second, so counts of word pairs bound all phrases that grow from them. The search
grows phrases from the pairs with the highest bounds first, in bounded sets, and
stops when no other pair's bound reaches a language's last wanted score: rare
extensions of common pairs, which are most of all phrases, are never counted.

Counting reads texts as arrays of word hashes; a filter of fixed size leaves out
pairs with rare words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuadra._ship import ship_by_value
from cuadra.llm.text import BYTE_STEP, WORD_STEP, powers, scramble
from cuadra.session import materialize

FOUND = 1_000_000  # the score of words that only occur together
SLICE = 2 << 20  # bytes counted at once
FILTER_BITS = 1 << 27
FRONTIER = 300_000  # pairs that phrases are grown from at once
LEVELS = 1000  # steps of the bound by which pairs are taken

# Small letters for A-Z, a line break for the marks that end a piece, a blank for tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 10 if b in PIECE_ENDS else 32 if b == 9 else b for b in range(256))
GAP, TWO_WORDS = re.compile(rb"[ \n]"), re.compile(rb"(?:[ \n]*[^ \n]+){0,2}")

Counted = Callable[["Words"], dict[str, np.ndarray | pa.Array]]


class Words:
    """Words of some text: hashes, and which are followed by another in the same piece.

    Only phrases that start before ``own`` bytes count; the rest belongs to the next slice.
    """

    def __init__(self, raw: bytes, own: int):
        letters = np.frombuffer(b" " + raw + b" ", np.uint8)
        inside = (letters != 32) & (letters != 10)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.raw, self.starts, self.ends = raw, edges[::2], edges[1::2]
        self.own = int(np.searchsorted(self.starts, own))
        if not len(edges):
            self.hashes, self.goes_on = np.zeros(0, np.uint64), np.zeros(0, bool)
            return
        size = self.ends - self.starts
        first = np.cumsum(size) - size
        offset = np.arange(size.sum()) - np.repeat(first, size)
        values = (letters[inside].astype(np.uint64) + np.uint64(1)) * powers(BYTE_STEP, int(size.max()))[offset]
        self.hashes = scramble(np.add.reduceat(values, first))
        piece = np.cumsum(letters == 10)[self.starts + 1]
        self.goes_on = np.append(piece[1:] == piece[:-1], False)


def hash_of(*words: np.ndarray) -> np.ndarray:
    """One hash for the words of each phrase."""
    out = words[0]
    for w in words[1:]:
        out = scramble(out * WORD_STEP + w)
    return out


def single_words(w: Words) -> dict[str, np.ndarray | pa.Array]:
    h, at, n = np.unique(w.hashes[: w.own], return_index=True, return_counts=True)
    word = (w.raw[s:e].decode() for s, e in zip(w.starts[at].tolist(), w.ends[at].tolist()))
    return {"h1": h.view(np.int64), "word": pa.array(word, pa.string()), "n": n}


def phrases(w: Words, at: np.ndarray, size: int) -> dict[str, np.ndarray | pa.Array]:
    """Counts of the phrases of ``size`` words that start at the given words."""
    parts = [w.hashes[at + i] for i in range(size)]
    _, first, n = np.unique(hash_of(*parts), return_index=True, return_counts=True)
    return {**{f"h{i + 1}": p[first].view(np.int64) for i, p in enumerate(parts)}, "n": n}


def counts(docs: DataFrame, count: Counted, columns: str) -> DataFrame:
    """Counts from all texts by language: lang, the given columns of ``count``, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def results() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                raw, start = b"\n".join(texts), 0
                while start < len(raw):
                    gap = GAP.search(raw, start + SLICE)
                    cut = gap.start() if gap else len(raw)
                    found = count(Words(raw[start: TWO_WORDS.match(raw, cut).end()], cut - start))
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(found["n"])), **found})
                    start = cut
            held.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns):
                if text := text.as_py():
                    held[lang.as_py()].append(text.encode().translate(PLAIN))
                    size += len(text)
                    if size >= SLICE:
                        yield from results()
                        size = 0
        yield from results()

    schema = f"lang string, {columns}, n bigint"
    keys = [c.split()[0] for c in columns.split(", ")]
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(counted, schema).groupBy("lang", *keys).agg(F.sum("n").alias("n"))


def frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for every hash that some word has, as bytes; its size does not grow with the words."""
    place = F.pmod("h1", F.lit(FILTER_BITS)) + 1
    blocks = words.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in blocks.collect():
        out[r.block - 1] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def are_frequent(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (hashes.view(np.int64) % FILTER_BITS).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def whole(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def score(a: str, l: str, r: str) -> Column:
    """Exact, also where the products pass 64 bits."""
    return F.call_function("div", (whole(a) * whole(a) * FOUND).cast("decimal(38,0)"), (whole(l) * whole(r)).cast("decimal(38,0)"))


def word_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs of words in a row: lang, h1, h2, a (count), l and r (counts of the words), bound."""
    bits = docs.sparkSession.sparkContext.broadcast(frequent_filter(words))

    def pairs(w: Words) -> dict[str, np.ndarray | pa.Array]:
        usual = are_frequent(w.hashes, bits.value)
        return phrases(w, np.flatnonzero((w.goes_on & usual)[: w.own] & np.append(usual[1:], False)[: w.own]), 2)

    found = counts(docs, pairs, "h1 bigint, h2 bigint").where(F.col("n") >= least).withColumnRenamed("n", "a")
    for h, n in (("h1", "l"), ("h2", "r")):
        found = found.join(words.select("lang", F.col("h1").alias(h), F.col("n").alias(n)), ["lang", h])
    return found.withColumn("bound", F.call_function("div", whole("a") * FOUND, whole("l")))


def grown(docs: DataFrame, pairs: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """Three-word phrases that hold a pair of the frontier: lang, h1, h2, h3, a, l, r, score."""
    keys = np.sort(hash_of(*(np.array(x, np.int64).view(np.uint64) for x in zip(*frontier.select("h1", "h2").collect()))))
    held = docs.sparkSession.sparkContext.broadcast(keys)

    def triples(w: Words) -> dict[str, np.ndarray | pa.Array]:
        keys, at = held.value, np.flatnonzero(w.goes_on)
        pair = hash_of(w.hashes[at], w.hashes[at + 1])
        known = np.zeros(len(w.hashes) + 1, bool)
        known[at] = keys[np.minimum(np.searchsorted(keys, pair), len(keys) - 1)] == pair
        both = w.goes_on & np.append(w.goes_on[1:], False)
        return phrases(w, np.flatnonzero((both & (known[:-1] | known[1:]))[: w.own]), 3)

    found = counts(docs, triples, "h1 bigint, h2 bigint, h3 bigint").where(F.col("n") >= least).withColumnRenamed("n", "a")
    left = pairs.select("lang", "h1", "h2", F.col("l").alias("n1"), F.col("a").alias("n12"))
    right = pairs.select("lang", F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("a").alias("n23"), F.col("r").alias("n3"))
    found = found.join(left, ["lang", "h1", "h2"]).join(right, ["lang", "h2", "h3"])
    cuts = [F.struct(score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate((("n1", "n23"), ("n12", "n3")))]
    return found.select("lang", "h1", "h2", "h3", "a", F.least(*cuts).alias("cut")).select("lang", "h1", "h2", "h3", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, wanted: int = 2000, least: int = 10, contained: int = 50) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang (null: und). Phrases occur ``least`` times or more; ``n`` is
    the language's number of words. A phrase goes if a longer one that holds it
    has ``contained`` percent of its occurrences. Ties in the score go by count, then by phrase.
    """
    every = materialize(counts(docs, single_words, "h1 bigint, word string"))
    words = every.where(F.col("n") >= least)
    pairs = word_pairs(docs, words, least).withColumn("level", (F.col("bound") / (FOUND // LEVELS)).cast("int"))
    pairs = materialize(pairs)
    parts = -(-pairs.count() // FRONTIER) or 1
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("h1", "h2"), F.lit(parts)))
    waiting = defaultdict(list)  # sets of pairs of each language, the highest bounds last
    for r in pairs.groupBy("lang", "level", "part").agg(F.count("*").alias("n")).orderBy("level", "part").collect():
        waiting[r.lang].append((r.level, r.part, r.n))

    best, floor = None, {}
    while waiting := {k: v for k, v in waiting.items() if v and (v[-1][0] + 1) * (FOUND // LEVELS) > floor.get(k, 0)}:
        taken = []
        for lang, sets in waiting.items():
            room = FRONTIER // len(waiting)
            while sets and (room > 0 and (sets[-1][2] <= room or room == FRONTIER // len(waiting))):
                level, part, n = sets.pop()
                taken.append((lang, level, part))
                room -= n
        taken = docs.sparkSession.createDataFrame(taken, "lang string, level int, part bigint")
        floors = docs.sparkSession.createDataFrame([*floor.items()], "lang string, floor bigint")
        frontier = pairs.join(F.broadcast(taken), ["lang", "level", "part"]).join(F.broadcast(floors), "lang", "left").where("floor is null or bound >= floor")
        frontier = materialize(frontier)
        if frontier.isEmpty():
            continue
        longer = materialize(grown(docs, pairs, frontier, least))
        holds = longer.select("lang", "h1", "h2", "a").union(longer.select("lang", F.col("h2"), F.col("h3"), "a")).groupBy("lang", "h1", "h2").agg(F.max("a").alias("most"))
        alone = frontier.join(holds, ["lang", "h1", "h2"], "left").where(f"most is null or most * 100 < a * {contained}")
        found = alone.select("lang", "h1", "h2", F.lit(None).cast("bigint").alias("h3"), "a", "l", "r", score("a", "l", "r").alias("score")).union(longer)
        found = found if best is None else best.union(found).distinct()  # a phrase may grow from both its pairs
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        best = materialize(found.withColumn("place", place).where(F.col("place") <= wanted).drop("place"))
        floor = {r.lang: r.score for r in best.groupBy("lang").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= wanted).collect()}

    if best is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    for h in ("h1", "h2", "h3"):
        best = best.join(words.select("lang", F.col("h1").alias(h), F.col("word").alias(f"w{h}")), ["lang", h], "left")
    best = best.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang").withColumn("phrase", F.concat_ws(" ", "wh1", "wh2", "wh3"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= wanted)


ship_by_value(__name__)
