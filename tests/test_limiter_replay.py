"""The chunked limiter replay against the rules applied request by request, on made-up requests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cuadra.operators.limiter_replay import limiter_blocks
from rows import replay_limiter

REQUESTS = "class string, client_ip string, ts timestamp, limit int, window_s int, block_s int"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("chunk_s", [7, 100, 3600])
def test_equals_the_rules_for_addresses_that_never_pause(spark, chunk_s):
    rng, rows, wanted = random.Random(chunk_s), [], []
    for name, limit, window, block in (("auth", 3, 10, 60), ("api", 5, 20, 7), ("upload", 1, 10, 10), ("dashboard", 400, 10, 30)):
        for address in ("steady", "bursts", "", None):
            at, times = 0, []
            for i in range(1500):
                at += rng.choice([0, 1, 2, 3, 5]) if address == "steady" else rng.choice([0, 0, 0, 1, 4, 9, 11, 80])
                times.append(at)
            rows += [(name, address, START + dt.timedelta(seconds=t), limit, window, block) for t in times]
            wanted += [(name, str(address), *b) for b in replay_limiter(times, limit, window, block)]
    rng.shuffle(rows)
    rows.append(("api", "steady", None, 5, 20, 7))
    since = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds())
    found = limiter_blocks(spark.createDataFrame(rows, REQUESTS), chunk_s).collect()
    assert len(wanted) > 500
    assert sorted((r["class"], str(r.client_ip), since(r.blocked_at), since(r.blocked_until), r.n_rejected) for r in found) == sorted(wanted)


def test_no_requests_and_quiet_ones(spark):
    quiet = [("api", "a", START + dt.timedelta(seconds=i), 100, 60, 60) for i in range(50)]
    assert limiter_blocks(spark.createDataFrame([], REQUESTS)).count() == 0
    assert limiter_blocks(spark.createDataFrame(quiet, REQUESTS)).count() == 0
