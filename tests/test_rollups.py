"""Ranks over ranges of rows, on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cuadra.operators.rollups import full_rank


def test_full_rank_counts_on_over_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 1, 2, None]), rng.choice([0.0, 0.0, 1.5, -3.0, None]), i) for i in range(3000)]
    found = full_rank(spark.createDataFrame(rows, "job bigint, value double, id bigint"), "job", [F.col("value").desc(), F.col("id")]).collect()
    wanted, seen = {}, {}
    for job, value, i in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2])):
        seen[job] = wanted[i] = seen.get(job, 0) + 1
    assert {r.id: r["rank"] for r in found} == wanted and len(found) == len(rows)
