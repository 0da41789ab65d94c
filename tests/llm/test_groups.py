"""Similarity join, components, shards, archives and vectors on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cuadra.llm import jaccard_forest, multi_index, shards, warc
from cuadra.llm.components import components
from cuadra.llm.text import words


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (9, 8), (10, 10), (12, 11), (12, 13)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(1, 8), 1), 8: 8, 9: 8, 11: 11, 12: 11, 13: 11}


def grams(text):
    w = words(text)
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    random.seed(4)
    base = [[f"w{random.randrange(300)}" for _ in range(80)] for _ in range(6)]
    texts = []
    for i in range(90):
        t = list(base[i % 6])
        for _ in range(random.choice([0, 1, 1, 2, 6])):
            t[random.randrange(80)] = "changed"
        texts.append(" ".join(t))
    texts += [None, None, "", "", "...", "two words", "Two, words", texts[0], texts[0]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "two words", 0)]
    monkeypatch.setattr(jaccard_forest, "BLOCK_ROWS", 7)  # groups span several blocks
    result = jaccard_forest.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string, n_links int")).collect()
    found = {r.doc_id: r for r in result}
    assert len(result) == len(rows) and found[None].class_id is None
    first = {t: i for i, t in reversed(list(enumerate(texts))) if t is not None}
    sets, root = {i: grams(t) for t, i in first.items()}, {i: i for i in range(len(texts))}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in sets.items():
        linked = [j for j, b in sets.items() if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
        assert found[i].n_links == len(linked)
        for j in linked:
            low, high = sorted((top(i), top(j)))
            root[high] = low
    for i, t in enumerate(texts):
        assert found[i].class_id == (i if t is None else top(first[t]))


def test_near_duplicates_are_dropped_by_text_not_by_id(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, text(0)), (1, text(100)), (1, text(100)), (2, text(0) + " end"), (3, None), (4, None), (None, text(200)), (None, text(200)), (None, text(0)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text(0)), (1, text(100)), (3, None), (4, None), (None, text(200)), (None, None)], key=str)


def test_trie_depth_shortens_to_the_recall():
    depth = jaccard_forest.trie_depth(0.8, 0.995)
    assert 1 - (1 - 0.8**depth) ** jaccard_forest.TREES >= 0.995 > 1 - (1 - 0.8 ** (depth + 1)) ** jaccard_forest.TREES


def test_shards_are_even_and_numbered_without_gaps(spark, tmp_path):
    records = spark.range(3000).select(F.col("id"), (F.col("id") % 97 * 10 + 8).alias("size"), shards.virtual_slot("id").alias("virtual_slot"))
    rows = shards.shard_records(records, str(tmp_path / "map"), 7, ["id"]).collect()
    load = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert max(load) - min(load) <= 0.002 * max(load)
    for s in range(7):
        places = sorted(r.slot for r in rows if r.shard == s)
        assert places == list(range(len(places)))
    assert shards.shard_records(records.limit(0), str(tmp_path / "none"), 7, ["id"]).count() == 0


def test_slot_map_is_edited_across_runs(spark, tmp_path):
    path = str(tmp_path / "map")
    records = lambda n: spark.range(n).select("id", F.lit(100).alias("size"), shards.virtual_slot("id").alias("virtual_slot"), F.lit("x").alias("first"), F.lit("y").alias("shard"))
    place = lambda n, k: {r["id"]: r.shard for r in shards.shard_records(records(n), path, k, ["id"]).collect()}
    first = place(5000, 8)
    assert len(first) == 5000 and place(5000, 8) == first  # a repeated run adds no version
    assert spark.read.parquet(path).select("version").distinct().count() == 1
    grown = place(5500, 8)
    assert len(grown) == 5500 and sum(grown[i] != s for i, s in first.items()) < 500
    more = place(5500, 9)
    assert set(more.values()) == set(range(9)) and sum(more[i] != s for i, s in grown.items()) < 5500 / 6


def test_rebalancing_moves_few_slots():
    weight = {s: 100 + s % 5 for s in range(shards.SLOTS)}
    before = shards.rebalance(shards.first_map(8), weight, 8)
    after = shards.rebalance(before, weight, 9)
    assert sum(before[s] != after[s] for s in before) < shards.SLOTS / 8
    smaller = shards.rebalance(before, weight, 7)
    assert set(smaller.values()) == set(range(7))
    assert sum(before[s] != smaller[s] for s in before) < shards.SLOTS / 4


def test_archives_return_every_page(spark, tmp_path, monkeypatch):
    long = "<p>né</p>" * 200
    pages = [(1, "http://a/\r\nX: y", long), (5, None, long), (3, "u", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (9, "u", "\r\n\r\n" * 600), (10, "u", "x" * 3_000_000)]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, payload_bytes string")
    warc.write_archives(frame, str(tmp_path / "a"))
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        revisit = page_id in (1, 3)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == payload
    warc.write_archives(frame.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16))
    x[100:700] = x[100]
    odd = [(3000, None), (3050, [0.0] * 16), (3001, [float("nan")] + [1.0] * 15), (3002, [None] + [1.0] * 15), (None, [1.0] * 16)]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + odd + [(7, x[7].tolist())]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in multi_index.nearest(frame, least=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50)) and all(len(f) == 5 for f in found.values())
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q, near in found.items():
        scores = np.round(unit @ unit[q], 9)
        scores[q] = -2
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(3000), -scores))[:5].tolist()))
        assert all(abs(s - scores[v]) < 1e-8 for v, s in near)
    assert hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[150]] == [100, 101, 102, 103, 104]  # equal vectors: the smallest ids
    assert multi_index.nearest(frame.limit(0)).count() == 0
