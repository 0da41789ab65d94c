"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves; each half has its own
centroids, so a few centroids a half make many cells, one for each pair. A
query walks through the cells by the summed distance of its halves to the two
centroids, over a heap, until it has met enough entries; these are then
compared exactly.

Equal vectors are one entry, with the few smallest ids that a result could
show; no neighbour is lost by that.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuadra._ship import ship_by_value
from cuadra.session import materialize

CENTROIDS = 32  # a half
SAMPLE_ROWS = 20_000  # vectors that the centroids are fitted on
CELL_ROWS = 4000  # entries of a cell that one task compares at once


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so that no square overflows or vanishes."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.clip(unit(a) @ unit(b).T, -1, 1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """k-means; starts from rows that are far apart."""
    rng = np.random.default_rng(7)
    centres = x[rng.integers(len(x))][None]
    near = ((x - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and near.sum() > 0:
        centres = np.vstack([centres, x[rng.choice(len(x), p=near / near.sum())]])
        near = np.minimum(near, ((x - centres[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        own = distances(x, centres).argmin(axis=1)
        for c in np.unique(own):
            centres[c] = x[own == c].mean(axis=0)
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by summed distance, over a heap of the pairs next in line."""
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def share_for_recall(x: np.ndarray, first: np.ndarray, second: np.ndarray, k: int, recall: float, queries: int = 400) -> float:
    """The share of entries that queries must meet to find the given part of their k nearest.

    Measured on unit vectors ``x``: for some of them, the cells by distance up
    to the one of each true neighbour. Neighbours are closer among more
    vectors, so a sample asks for rather more than all vectors would.
    """
    half = first.shape[1]
    a, b = distances(x[:, :half], first), distances(x[:, half:], second)
    own = a.argmin(axis=1) * len(second) + b.argmin(axis=1)
    sizes = np.bincount(own, minlength=len(first) * len(second))
    needed = []
    for q in range(0, len(x), max(1, len(x) // queries)):
        scores = x @ x[q]
        scores[q] = -2
        walk = np.argsort((a[q][:, None] + b[q]).ravel(), kind="stable")
        met = np.empty(len(walk))
        met[walk] = np.cumsum(sizes[walk])
        needed.append(met[own[best_of(scores, np.arange(len(x)), min(k, len(x)))]])
    return float(np.quantile(np.concatenate(needed), recall)) / len(x)


def valid_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Rows as (id, vec) that can have a cosine: neither null nor zero, all components finite."""
    vec = F.col(vector).cast("array<double>")
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id).alias("id"), vec.alias("vec")).where("id is not null and vec is not null").where(~bad & F.exists("vec", lambda x: x != 0))


def nearest(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", every: int = 50, k: int = 5, recall: float = 0.97, least: int = 2000) -> DataFrame:
    """The k nearest of all other rows for each row whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the cosine; ties go to
    the smaller id. A query meets at least ``least`` entries, and as large a
    share of all as finds the part ``recall`` of true neighbours in a sample of
    about SAMPLE_ROWS vectors. Vectors must have one length; those null, zero or with null or
    non-finite components take no part. Rows that repeat an id and vector
    count once.
    """
    spark = vectors.sparkSession
    rows = valid_vectors(vectors, id, vector)
    few = Window.partitionBy("vec").orderBy("id")
    entries = rows.distinct().withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1)
    entries = entries.groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))

    total = rows.count()
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_ROWS / max(1, total))).select("vec").collect()
    if not sample:
        sample = rows.select("vec").limit(1).collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    x = unit(np.array([r.vec for r in sample]))
    half = x.shape[1] // 2
    first, second = fit_centroids(x[:, :half], CENTROIDS), fit_centroids(x[:, half:], CENTROIDS)
    share = share_for_recall(x, first, second, k, recall)
    halves = spark.sparkContext.broadcast((half, first, second))

    @F.arrow_udf("int")
    def cell(vecs: pa.Array) -> pa.Array:
        half, first, second = halves.value
        x = unit(matrix(vecs))
        return pa.array(distances(x[:, :half], first).argmin(axis=1) * len(second) + distances(x[:, half:], second).argmin(axis=1), pa.int32())

    index = materialize(entries.withColumn("cell", cell("vec")))
    sizes = {r.cell: r.n for r in index.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    enough = max(least, share * sum(sizes.values()))

    @F.arrow_udf("array<int>")
    def walk(vecs: pa.Array) -> pa.Array:
        half, first, second = halves.value
        x, out = unit(matrix(vecs)), []
        for a, b in zip(distances(x[:, :half], first), distances(x[:, half:], second)):
            met, cells = 0, []
            for i, j in cells_by_distance(a, b):
                if n := sizes.get(i * len(second) + j, 0):
                    cells.append(i * len(second) + j)
                    met += n
                    if met >= enough:
                        break
            out.append(cells)
        return pa.array(out, pa.list_(pa.int32()))

    # Large cells are cut into parts; a query visits all parts of its cells.
    parts = spark.createDataFrame([(c, -(-n // CELL_ROWS)) for c, n in sizes.items()], "cell int, parts int")
    queries = rows.where(F.col("id") % every == 0).groupBy("vec").agg(F.min("id").alias("query"))
    visits = queries.withColumn("cell", F.explode(walk("vec"))).join(F.broadcast(parts), "cell")
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("cell", "part", "query", "vec")
    held = index.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vec"), "parts").cast("int"))
    held = held.select("cell", "part", "vec", "ids").toDF("cell", "part", "vec", "ids")  # columns of its own for the grouping

    def compared(queries: pa.Table, entries: pa.Table) -> pa.Table:
        """The k + 1 best ids of the part for each query, as one of them may be the query's own."""
        out = []
        if len(queries) and len(entries):
            x, ids = matrix(entries["vec"].combine_chunks()), entries["ids"].to_pylist()
            first = np.array([i[0] for i in ids])
            for start in range(0, len(queries), 500):
                some = queries.slice(start, 500)
                for query, scores in zip(some["query"].to_pylist(), cosine(matrix(some["vec"].combine_chunks()), x)):
                    best = np.lexsort((first, -scores))[: k + 1] if len(scores) <= 4 * k else best_of(scores, first, k + 1)
                    found = sorted((-scores[i], v) for i in best.tolist() for v in ids[i])[: k + 1]
                    out += [(query, v, -s) for s, v in found]
        query, vec_id, score = zip(*out) if out else ((), (), ())
        return pa.table({"query": pa.array(query, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    found = visits.groupBy("cell", "part").cogroup(held.groupBy("cell", "part")).applyInArrow(compared, "query bigint, vec_id bigint, score double")
    order = [F.desc("score"), F.col("vec_id")]
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1).drop("n")

    # Queries of equal vectors share one search; each leaves out its own row.
    same = rows.where(F.col("id") % every == 0).distinct().join(queries, "vec").select(F.col("id").alias("query_id"), "query")
    out = same.join(found, "query").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return out.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties by the smaller id."""
    limit = -np.partition(-scores, k - 1)[k - 1]
    at = np.flatnonzero(scores >= limit)
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def matrix(vecs: pa.Array) -> np.ndarray:
    return vecs.flatten().to_numpy(zero_copy_only=False).reshape(len(vecs), -1)


ship_by_value(__name__)
