"""Job bookkeeping on made-up job rows: latest job, periods, lists, snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from cuadra.operators import jobs as J
from cuadra.operators import periods
from rows import JOBS_SCHEMA


@pytest.fixture(scope="module")
def jobs(spark):
    d = dt.datetime
    rows = [
        # two jobs in one month: older succeeded, newer queued; a re-run that succeeded later
        (1, 10, dt.date(2025, 1, 1), "succeeded", "api", d(2025, 1, 5), d(2025, 1, 5), None, "", "a", "p"),
        (2, 10, dt.date(2025, 1, 1), "queued", "api", d(2025, 1, 9), d(2025, 1, 9), None, "", "a", "p"),
        (3, 10, dt.date(2025, 2, 1), "succeeded", "api", d(2025, 2, 3), d(2025, 2, 3), None, "", "a", "p"),
        (4, 10, dt.date(2025, 2, 1), "succeeded", "api", d(2025, 2, 3), d(2025, 2, 3), None, "", "a", "p"),
        # job without period: its month comes from created_at
        (5, 10, None, "succeeded", "api", d(2025, 3, 31, 23, 59), d(2025, 4, 1), None, "", "a", "p"),
        (6, 10, dt.date(2025, 4, 1), "failed", "api", d(2025, 4, 2), d(2025, 4, 2), None, "boom", "a", "p"),
        (7, 11, dt.date(2025, 1, 1), "running", "api", d(2025, 1, 2), d(2025, 1, 2), None, "", "a", "p"),
    ]
    return spark.createDataFrame(rows, JOBS_SCHEMA)


def test_latest_job(jobs):
    got = {(r["tenant_id"], r["period_month"]): r["job_id"] for r in J.latest_job(jobs).collect()}
    assert got == {(10, dt.date(2025, 1, 1)): 1, (10, dt.date(2025, 2, 1)): 4, (10, None): 5}


def test_chosen_jobs_and_periods(jobs):
    chosen = {(r["tenant_id"], r["period"]): r["job_id"] for r in J.chosen_jobs(jobs).collect()}
    assert chosen == {(10, dt.date(2025, 1, 1)): 1, (10, dt.date(2025, 2, 1)): 4, (10, dt.date(2025, 3, 1)): 5}
    labels = {r["job_id"]: (r["value"], r["label"], r["from_created"]) for r in J.period_labels(jobs).collect()}
    assert labels[5] == ("2025-03", "Marzo 2025", True)
    assert labels[1] == ("2025-01", "Enero 2025", False)


def test_recent_periods_and_jobs_by_period(jobs):
    recent = [(r["pos"], r["value"]) for r in J.recent_periods(jobs).filter("tenant_id = 10").orderBy("pos").collect()]
    assert recent == [(1, "2025-02"), (2, "2025-01")]
    by = {r["value"]: r for r in J.jobs_by_period(jobs).filter("tenant_id = 10").collect()}
    assert by["2025-01"]["job_ids"] == [2, 1] and by["2025-01"]["job_id"] == 1
    assert by["2025-04"]["pos"] == 1 and by["2025-04"]["job_id"] == 6
    assert by["2025-03"]["n_jobs"] == 1


def test_job_list_page_and_counts(spark, jobs):
    page = J.job_list_page(jobs, "succeeded", limit=2, offset=1).filter("tenant_id = 10").collect()
    assert sorted((r["pos"], r["job_id"], r["total"]) for r in page) == [(2, 4, 4), (3, 3, 4)]
    tenants = spark.createDataFrame([(10,), (11,), (12,)], "tenant_id bigint")
    counts = {r["tenant_id"]: r for r in J.job_counts(tenants, jobs).collect()}
    assert counts[10]["n_jobs"] == 6 and counts[10]["n_snapshots"] == 3 and counts[10]["n_failed"] == 1
    assert counts[11]["n_pending"] == 1 and counts[12]["n_jobs"] == 0 and counts[12]["last_job_at"] is None


def test_compare_and_trend(spark):
    snaps = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 7, 10, 8.0, 3, 2.0, 125.0, 25.0, 4),
         (1, dt.date(2025, 2, 1), 8, 12, 0.0, 0, 12.0, 0.0, 0.0, 5),
         (1, dt.date(2025, 4, 1), 9, 6, 6.0, 2, 0.0, 100.0, 0.0, 3)],
        "tenant_id bigint, period date, job_id bigint, total_personal_asignado bigint, total_servicio_vivo double, "
        "coincidencias bigint, diferencia_total double, cobertura_porcentaje double, cobertura_diferencial double, "
        "total_servicios bigint")
    cmp = {r["metric"]: r for r in periods.compare_periods(snaps).collect()}
    assert set(cmp) == set(periods.COMPARED_METRICS)
    assert cmp["total_personal_asignado"]["diff"] == 2.0 and cmp["total_personal_asignado"]["pct_change"] == 20.0
    trend = {r["period"]: r for r in periods.tenant_period_trend(snaps).collect()}
    assert trend[dt.date(2025, 4, 1)]["prev_period"] == dt.date(2025, 2, 1)
    assert trend[dt.date(2025, 4, 1)]["delta_real"] == -6
    assert trend[dt.date(2025, 1, 1)]["delta_real"] is None
