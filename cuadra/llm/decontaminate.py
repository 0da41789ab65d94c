"""Benchmark passages in documents, found by multi-pattern search over words.

The patterns are all windows of consecutive benchmark words. The search reads
a text from the end of a possible window: a table keyed by blocks of two words
tells how far the next possible end is, so most positions are never looked at;
where a block ends a pattern, the patterns in that block's bucket are compared
word by word (the Wu-Manber method, with words for characters).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value
from cuadra.llm.text import words
from cuadra.session import materialize


class Patterns:
    """Shift table and suffix buckets of patterns, by their first ``length`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = min(map(len, patterns))
        self.block = min(2, self.length)
        self.default = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block: end]
                self.shifts[key] = min(self.shifts.get(key, self.default), self.length - end)
            self.buckets.setdefault(key, []).append((list(pattern), items))

    def search(self, text: list[bytes], hits: list[tuple[int, int]], found: set[str]) -> None:
        """Adds the word range of every occurrence to ``hits`` and its items to ``found``."""
        shift, default, length, pairs = self.shifts.get, self.default, self.length, self.block == 2
        end, n = length - 1, len(text)
        while end < n:
            key = (text[end - 1], text[end]) if pairs else (text[end],)
            if step := shift(key, default):
                end += step
                continue
            start = end - length + 1
            for pattern, items in self.buckets[key]:
                if text[start: start + len(pattern)] == pattern:
                    hits.append((start, start + len(pattern)))
                    found |= items
            end += 1


def compile_items(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """Search tables of benchmark items: whole windows, and items shorter than a window."""
    groups: dict[bool, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            pattern = tuple(w[i: i + window])
            groups.setdefault(len(pattern) < window, {}).setdefault(pattern, set()).update([item_id] if item_id is not None else [])
    return [Patterns(g) for g in groups.values()]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search(text: str | None, earlier: dict | None, tables: list[Patterns]) -> dict:
    """What the tables find in a text, together with what was found in it earlier."""
    text = words(text)
    hits = [(h["start"], h["end"]) for h in earlier["hits"]] if earlier else []
    items = set(earlier["items"]) if earlier else set()
    for patterns in tables:
        patterns.search(text, hits, items)
    return {"n_words": len(text), "hits": [{"start": s, "end": e} for s, e in merged(hits)], "items": sorted(items)}


RESULT = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def search_block(text: Column, before: Column, items: Broadcast, window: int) -> Column:
    """Searches for one block of items and adds to what earlier blocks found."""

    @F.arrow_udf(RESULT)
    def searched(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = compile_items(items.value, window)
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        kind = pa.struct({"n_words": pa.int64(), "hits": pa.list_(span), "items": pa.list_(pa.string())})
        for texts, earlier in batches:
            yield pa.array((search(t, e, tables) for t, e in zip(texts.to_pylist(), earlier.to_pylist())), kind)

    return searched(text, before)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 1_000_000, out: str = "benchmark") -> DataFrame:
    """Adds a column: number of words, merged word ranges of occurrences, ids of the items that occur.

    A document or item without words (null and empty texts) has no window.
    Items whose id is null mark words, but have no name to report. Repeated
    items count once by id.

    Every task builds the search tables, so the benchmark is searched in
    blocks of at most about ``block_chars`` characters; each further block
    reads the documents with the hits so far from a checkpoint.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    found = docs.withColumn(out, F.lit(None).cast(RESULT))
    for block in range(blocks):
        if block:
            found = materialize(found)
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part])
        found = found.withColumn(out, search_block(F.col("text"), F.col(out), part, window))
    return found


def n_hit(hits: Column) -> Column:
    """Number of words within the ranges."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(found: Column) -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    hit = n_hit(found["hits"])
    return (hit > 0) & (hit * 20 >= found["n_words"])


ship_by_value(__name__)
