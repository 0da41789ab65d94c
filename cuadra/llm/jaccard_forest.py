"""Similarity join of texts on the Jaccard index of their word n-grams.

Texts that are alike get like MinHash signatures. A signature has a path in each
of several trees, over the tree's own hashes; texts that share a whole path in any
tree are candidates. All paths have one length: the longest at which a pair at the
similarity threshold is found with the target recall. Candidates are then compared
exactly on all their n-grams.

Equal texts are one node from the start, and candidates are compared in blocks
within tasks, so that no row is made for each pair: a large group of copies
costs a row for each of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value
from cuadra.llm.components import components
from cuadra.llm.text import shingle_hashes
from cuadra.session import materialize

TREES, HEIGHT = 32, 12
BLOCK_ROWS = 400  # texts of one group that are compared with as many others at once
BLOCK_GRAMS = 4096  # n-grams of a block that are compared at once


def trie_depth(threshold: float, recall: float, trees: int = TREES, height: int = HEIGHT) -> int:
    """The longest prefix at which a pair at the threshold shares a path in some tree with the given chance.

    A prefix of d hashes is shared with the chance s ** d in one tree.
    """
    depth = height
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def paths(grams: np.ndarray, depth: int, trees: int = TREES) -> list[int]:
    """For each tree, a hash of the tree and the first ``depth`` MinHash values on the text's path."""
    rng = np.random.default_rng(20240229)
    factor = rng.integers(0, 2**31, trees * HEIGHT, np.uint32).reshape(trees, HEIGHT)[:, :depth].ravel() * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, trees * HEIGHT, np.uint32).reshape(trees, HEIGHT)[:, :depth].ravel()
    low, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(factor), 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, (low[i: i + 512, None] * factor + shift).min(axis=0), out=least)
    out = np.arange(1, trees + 1, dtype=np.uint64)
    for column in least.reshape(trees, depth).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64).tolist()


def trie_paths(text: Column, size: int, depth: int) -> Column:
    """The text's path in every tree; none for texts without words."""

    @F.arrow_udf("array<bigint>")
    def walked(texts: pa.Array) -> pa.Array:
        found = (np.unique(shingle_hashes(t, size)) for t in texts.to_pylist())
        return pa.array((paths(g, depth) if len(g) else [] for g in found), pa.list_(pa.int64()))

    return walked(text)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each left text shares with each right one.

    Both sides become 0/1 matrices over the n-grams that occur on both; their
    product counts, some n-grams at a time.
    """
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)

    def cells(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.minimum(np.searchsorted(shared, flat), max(0, len(shared) - 1))
        ok = shared[at] == flat if len(shared) else np.zeros(len(flat), bool)
        return row[ok], at[ok]

    (row_a, at_a), (row_b, at_b) = cells(left), cells(right)
    for start in range(0, len(shared), BLOCK_GRAMS):
        width = min(BLOCK_GRAMS, len(shared) - start)
        a, b = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for m, row, at in ((a, row_a, at_a), (b, row_b, at_b)):
            ok = (at >= start) & (at < start + width)
            m[row[ok], at[ok] - start] = 1
        total += a @ b.T
    return total


def compare(ids: np.ndarray, side: np.ndarray, texts: list[str], size: int, threshold: float) -> Iterator[tuple[int, int, int]]:
    """(node, number of links, smallest node that links within the block lead to) for its texts.

    Side 0 alone is compared with itself, sides 0 and 1 with each other.
    """
    grams = [np.unique(shingle_hashes(t, size)) for t in texts]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    if not len(left) or len(ids) < 2:
        return
    count = np.array([len(g) for g in grams], np.float64)
    shared = overlaps([grams[i] for i in left], [grams[i] for i in right]).astype(np.float64)
    union = count[left][:, None] + count[right] - shared
    linked = (shared >= threshold * union - 1e-9) & (ids[left][:, None] != ids[right])
    root = ids.copy()
    while True:  # every text takes the smallest root among its linked texts
        before = root.copy()
        for own, other, links in ((left, right, linked), (right, left, linked.T)):
            root[own] = np.minimum(root[own], np.where(links, root[other], np.iinfo(np.int64).max).min(axis=1))
        if (root == before).all():
            break
    for own, n in ((left, linked.sum(axis=1)), (right, linked.sum(axis=0)))[: 2 if side.any() else 1]:
        for i in np.flatnonzero(n).tolist():
            yield int(ids[own[i]]), int(n[i]), int(root[own[i]])


def verified(blocks: DataFrame, size: int, threshold: float) -> DataFrame:
    """Exact comparison within each block; ``blocks`` has grp, one, two, side, node and text, and lies sorted by block."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["node", "links", "root"])

        key, held, out = None, [], []

        def finish() -> None:
            if held:
                ids, side, texts = zip(*dict.fromkeys(held))  # repeated rows count once
                out.extend(compare(np.array(ids), np.array(side), list(texts), size, threshold))

        for batch in batches:
            for *at, side, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if at != key:
                    finish()
                    key, held = at, []
                held.append((node, side, text))
            yield result(out)
            out.clear()
        finish()
        yield result(out)

    return blocks.select("grp", "one", "two", "side", "node", "text").mapInArrow(compared, "node bigint, links bigint, root bigint")


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """Classes of alike documents: doc_id, text_id, class_id, n_links.

    ``text_id`` is the smallest id among documents of equal text, ``class_id``
    the smallest among all that links connect, and ``n_links`` the number of
    different texts whose Jaccard index with this one reaches the threshold.

    One row comes back for each input row. Rows that share a doc_id are one
    document. A text of fewer than ``size`` words has one n-gram of all its
    words; texts without words are alike only if equal; a null text is alike
    to none and is a class of its own, and a null doc_id gives nulls.
    """
    depth = trie_depth(threshold, recall)
    rows = docs.select("doc_id", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"), F.length("text").alias("h3"), trie_paths(F.col("text"), size, depth).alias("paths"))
    rows = materialize(rows)
    key = ["h1", "h2", "h3"]
    texts = rows.where("h3 is not null and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("text_id"), F.first("paths").alias("paths"))

    steps = texts.select("text_id", F.explode("paths").alias("path"))
    first = steps.groupBy("path").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = steps.join(first, "path").where("text_id <> first").select(F.col("text_id").alias("a"), F.col("first").alias("b"))
    groups = materialize(components(near))

    # Groups larger than a block are cut into parts, and every two parts meet in one block.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    members = groups.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    members = members.join(texts.select(F.col("text_id").alias("node"), *key), "node")
    whole = docs.select("doc_id", "text", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"), F.length("text").alias("h3"))
    members = members.join(whole.withColumnRenamed("doc_id", "node"), ["node", *key])
    blocks = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.col("root").alias("grp"), F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
        (F.col("part") > F.col("other")).cast("int").alias("side"), "node", "text")
    blocks = blocks.repartition("grp", "one", "two").sortWithinPartitions("grp", "one", "two")
    links = materialize(verified(blocks, size, threshold).groupBy("node", "root").agg(F.sum("links").alias("links")))

    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = texts.select("text_id", *key).join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").join(counts.withColumnRenamed("node", "text_id"), "text_id", "left")
    out = rows.select("doc_id", *key).join(classes, key, "left")
    text_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("text_id", "doc_id"))
    return out.select("doc_id", text_id.alias("text_id"), F.when(F.col("doc_id").isNotNull(), F.coalesce("root", text_id)).alias("class_id"), F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"))


ship_by_value(__name__)
