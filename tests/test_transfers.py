"""Staff transfers and tenant isolation against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from cuadra.operators import isolation, transfers


def test_transfers_equal_person_by_person(spark):
    rng = random.Random(1)
    sites = [(j, f"C{c}", f"U{u}", s, rng.randint(0, 6), rng.choice([0.0, 2.0, 3.75, 5.0, -2.0, 7.5])) for j in (1, 2) for c in range(6) for u in range(4) for s in ("a", "b")]
    sites += [(3, "C", "U", "a", 5, 1.0), (4, "C", "U", "a", 1, 5.0)]
    moved = {}
    for job, service in {(r[0], r[3]) for r in sites}:
        own = [r for r in sites if (r[0], r[3]) == (job, service)]
        people = lambda n: [(c, u) for k, c, u in sorted((-n(r), r[1], r[2]) for r in own if n(r) >= 1) for _ in range(-k)]
        spare = people(lambda r: math.floor(r[4] - max(0, r[5])))
        for a, b in zip(spare, people(lambda r: math.floor(r[5] - r[4]))):
            moved[job, service, *a, *b] = moved.get((job, service, *a, *b), 0) + 1
    frame = spark.createDataFrame(sites, "job_id bigint, cliente string, unidad string, servicio string, personal_real bigint, personal_estimado double")
    found = transfers.staff_transfers(frame).collect()
    assert {tuple(r)[:-1]: r.staff for r in found} == moved and len(found) == len(moved)


def test_cross_tenant_access(spark):
    at = lambda m: dt.datetime(2025, 1, 1, 0, m)
    log = [(1, at(1), 7, "/api/v1/jobs/10/", " 2\t", 200), (1, at(1), 7, "/api/v1/jobs/10/", " 2\t", 200), (2, at(5), 7, "/api/v1/jobs/11/x", "2", 403),
           (3, at(2), 7, "/api/v1/jobs/010/", "2", 200), (4, at(2), 7, "/API/v1/jobs/10/", "2", 200), (5, at(2), 7, "/api/v1/jobs/10/", "1", 200),
           (6, at(2), 7, "/api/v1/jobs/10/", "02", 200), (7, at(2), None, "/api/v1/jobs/10/", "2", 500), (8, at(2), 7, "/api/v1/jobs/10", "2", 200), (9, at(2), 7, "/api/v1/jobs/10/", None, 200)]
    found = isolation.cross_tenant_access(
        spark.createDataFrame(log, "request_id bigint, ts timestamp, user_id bigint, path string, tenant_header string, status_code int"),
        spark.createDataFrame([(10, 1), (11, 1)], "job_id bigint, tenant_id bigint"), spark.createDataFrame([(1,), (2,)], "tenant_id bigint"))
    assert {tuple(r) for r in found.collect()} == {(7, 2, 1, 2, 1, 2, at(1), at(5)), (None, 2, 1, 1, 0, 1, at(2), at(2))}
