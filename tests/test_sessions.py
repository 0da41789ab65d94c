"""Chunked gap sessions equal sequential sessionization, across chunk boundaries."""

from __future__ import annotations

import random

from cuadra.operators.sessions import gap_sessions, prior_count


def sequential(events, gap):
    out = []
    by_key = {}
    for k, t in sorted(events):
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def test_chunked_sessions_match_sequential(spark):
    rng = random.Random(7)
    events = []
    for key in ("hot", "a", "b"):
        t = 0
        for _ in range(400 if key == "hot" else 40):
            t += rng.choice([1, 2, 3, 5, 8, 13, 30, 31, 60])  # gaps below, at and above the limit
            events.append((key, t))
    events.append(("a", events[-1][1]))  # equal times
    df = spark.createDataFrame(events, "k string, t long")
    for chunk in (7, 50, 10_000):  # sessions spanning many chunks, a few, or none
        got = gap_sessions(df, ["k"], "t", gap_us=30, chunk_us=chunk).collect()
        assert sorted((r["k"], r["session_start_us"], r["last_us"], r["n"]) for r in got) == sequential(events, 30)


def test_first_events_and_prior_count(spark):
    rng = random.Random(11)
    events, t = [], 0
    for i in range(300):
        t += rng.choice([1, 2, 40])
        events.append(("k", t, i, rng.random() < 0.2))
    df = spark.createDataFrame(events, "k string, t long, id long, flag boolean")
    got = {r["id"]: r["prior"] for r in prior_count(df, ["k"], "t", "flag", chunk_us=25, tie="id").collect()}
    running = 0
    for _, _, i, flag in events:
        assert got[i] == running
        running += flag
    sessions = gap_sessions(df, ["k"], "t", gap_us=30, chunk_us=25, tie="id", first_n=3).collect()
    by_start = {r["session_start_us"]: r["first_us"] for r in sessions}
    for key, start, last, n in sequential([(k, t) for k, t, _, _ in events], 30):
        firsts = [t for _, t, _, _ in events if start <= t <= last][:3]
        assert by_start[start] == firsts
