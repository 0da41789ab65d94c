"""Stored runs: what is reconciled again, what is written, and what dashboards read. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cuadra.operators import breadth, merge, sides
from cuadra.plans import analysis_job, dashboard, periods, run_store
from cuadra.session import materialize
from rows import JOBS_SCHEMA, actual, planned


def job(number, month=1, status="succeeded", tenant=1):
    at = dt.datetime(2025, month, 2, number)
    return (number, tenant, dt.date(2025, month, 1), status, "api", at, at, None, "", "a", "p")


def staff_row(number, job_id, client="C1", unit="U"):
    return {"row_id": number, "job_id": job_id, "row_no": number, "estado": "ACTIVO", "cod_cliente": client, "cod_unid": unit, "cod_servicio": "S"}


def plan_row(number, job_id, quantity, client="C1"):
    return {"row_id": number, "job_id": job_id, "row_no": number, "estado": "Aprobado", "cliente": client, "unidad": "U", "servicio": "S", "required_qty": quantity}


STAFF = [staff_row(1, 1), staff_row(2, 1), staff_row(3, 2), staff_row(4, 3, "C2")]
PLAN = [plan_row(1, 1, 2.0), plan_row(2, 2, 5.0), plan_row(3, 2, 1.0, "C9")]
JOBS = [job(1), job(2, 2), job(3, 2, tenant=2), job(4, 3), job(5, 3, "failed")]


def files(folder) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


def actions(rows) -> dict[int, str]:
    return {r.job_id: r.action for r in rows.collect()}


def test_only_changed_jobs_are_reconciled(spark, tmp_path):
    root, jobs = str(tmp_path / "store"), spark.createDataFrame(JOBS, JOBS_SCHEMA)
    first = run_store.refresh(jobs, actual(spark, STAFF), planned(spark, PLAN), root)
    assert actions(first) == {1: "new", 2: "new", 3: "new", 4: "new"}
    assert {r.job_id: r.n_keys for r in first.collect()} == {1: 1, 2: 2, 3: 1, 4: 0}

    written = files(tmp_path)
    again = run_store.refresh(jobs, actual(spark, [*STAFF[::-1], STAFF[0]]), planned(spark, PLAN[::-1]), root)  # another order, one row twice
    assert set(actions(again).values()) == {"unchanged"} and files(tmp_path) == written

    runs = {r.job_id: r.run for r in again.collect()}
    edited = [PLAN[0], PLAN[1], plan_row(3, 2, None, "C9")]
    third = run_store.refresh(jobs, actual(spark, STAFF), planned(spark, edited), root)
    assert actions(third) == {1: "unchanged", 2: "changed", 3: "unchanged", 4: "unchanged"}
    assert {r.job_id for r in third.collect() if r.run != runs[r.job_id]} == {2}
    fresh = merge.merged_result(sides.side_actual(actual(spark, STAFF)), sides.side_planned(planned(spark, edited)))
    stored = run_store.stored_merged(spark, root).select(fresh.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))


def test_nulls_in_different_columns_are_different_rows(spark):
    rows = [{"row_id": 1, "job_id": 1, "cliente": "x"}, {"row_id": 1, "job_id": 2, "unidad": "x"}]
    versions = run_store.input_versions(actual(spark, rows).withColumn("job_id", F.lit(1)).limit(0), planned(spark, [rows[0]]))
    other = run_store.input_versions(actual(spark, []), planned(spark, [{**rows[1], "job_id": 1}]))
    assert versions.first().version != other.first().version


def test_refresh_that_stops_halfway_keeps_earlier_runs(spark, tmp_path, monkeypatch):
    root, jobs = str(tmp_path / "store"), spark.createDataFrame(JOBS, JOBS_SCHEMA)
    run_store.refresh(jobs, actual(spark, STAFF), planned(spark, PLAN), root)
    before = sorted(map(str, run_store.stored_merged(spark, root).collect()))
    with monkeypatch.context() as m:
        m.setattr(run_store, "job_summaries", lambda *_: 1 / 0)  # after the merged rows are written
        with pytest.raises(ZeroDivisionError):
            run_store.refresh(jobs, actual(spark, STAFF[1:]), planned(spark, PLAN), root)
    assert sorted(map(str, run_store.stored_merged(spark, root).collect())) == before
    assert actions(run_store.refresh(jobs, actual(spark, STAFF[1:]), planned(spark, PLAN), root))[1] == "changed"


@pytest.fixture
def base(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame(JOBS, JOBS_SCHEMA).write.parquet(f"{folder}/analysis_jobs.parquet")
    actual(spark, STAFF).write.parquet(f"{folder}/assigned_staff.parquet")
    planned(spark, PLAN).write.parquet(f"{folder}/planned_services.parquet")
    return folder


def test_repeated_analysis_job_writes_nothing(spark, base, tmp_path):
    root = str(tmp_path / "out")
    first = analysis_job.reconcile_job(spark, base, root)
    written = files(root)
    assert sorted(analysis_job.reconcile_job(spark, base, root).collect()) == sorted(first.collect())
    assert files(root) == written
    paths = [r.file_path for r in spark.read.parquet(f"{root}/artifacts").where("kind = 'parquet' and job_id = 2").collect()]
    assert spark.read.parquet(paths[0]).count() == 2


def test_any_error_is_recorded_and_mended(spark, base, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    with monkeypatch.context() as m:
        m.setattr(analysis_job, "write_report", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            analysis_job.reconcile_job(spark, base, root)
    status = lambda: {r.job_id: (r.status, r.error_message) for r in spark.read.parquet(f"{root}/status").collect()}
    assert status() == dict.fromkeys((1, 2, 3, 4), ("failed", "division by zero"))
    analysis_job.reconcile_job(spark, base, root)
    assert status() == dict.fromkeys((1, 2, 3, 4), ("succeeded", ""))


def test_dashboards_answer_from_the_store(spark, base, monkeypatch):
    assert {r.source for r in periods.period_metrics_fallback(spark, base).collect()} == {"recomputed"}
    served = analysis_job.stored_results(spark, base)
    assert {r.job_id for r in served.collect()} == {3}  # the newest job of tenant 1 has no rows
    assert {r.job_id for r in analysis_job.stored_results(spark, base, tenant=1, month="2025-02-01").collect()} == {2}
    assert analysis_job.stored_results(spark, base, tenant=1, job_id=3).count() == 0
    none = dashboard.dash.Filters()
    document = sorted(map(str, dashboard.filtered_metrics(spark, base, none).collect()))
    assert len(document) == 3

    monkeypatch.setattr(run_store, "merged_of", lambda *_: 1 / 0)  # nothing is reconciled from here on
    assert sorted(map(str, dashboard.filtered_metrics(spark, base, none).collect())) == document
    assert analysis_job.stored_results(spark, base, job_id=2, refresh=False).count() == 2
    found = {(r.tenant_id, r.period.month): (r.source, r.total_personal_asignado) for r in periods.period_metrics_fallback(spark, base).collect()}
    assert found == {(1, 1): ("snapshot", 2), (1, 2): ("snapshot", 1), (2, 2): ("snapshot", 1), (1, 3): ("snapshot", 0)}


def test_breadth_comes_from_sketches(spark, base, monkeypatch):
    counts = lambda rows, *keys: {tuple(r[k] for k in keys): (r.clients, r.units, r.services, r.n_jobs) for r in rows.collect()}
    assert counts(analysis_job.tenant_breadth(spark, base), "tenant_id") == {(1,): (1, 1, 1, 2), (2,): (1, 1, 1, 1)}
    monkeypatch.setattr(run_store, "stored_merged", lambda *_: 1 / 0)  # no stored row is read from here on
    found = counts(analysis_job.trailing_breadth(spark, base, months=2, refresh=False), "tenant_id", "period")
    assert {(t, p.month): n for (t, p), n in found.items()} == {(1, 1): (1, 1, 1, 1), (1, 2): (1, 1, 1, 2), (1, 3): (1, 1, 1, 1), (2, 2): (1, 1, 1, 1)}


def test_sketches_stay_within_five_percent(spark):
    rows = spark.range(60_000).selectExpr(
        "id % 6 as job_id", "concat('C', id % 5000) as cliente_final", "concat('U', id % 20000) as cod_unid", "concat('S', id % 7) as servicio_limpio", "1L as personal_real")
    jobs = spark.range(6).selectExpr("id as job_id", "id % 2 as tenant_id")
    exact = rows.join(jobs, "job_id").groupBy("tenant_id").agg(*[F.count_distinct(*keys).alias(n) for n, keys in breadth.LEVELS.items()])
    exact = {r.tenant_id: r for r in exact.collect()}
    found = breadth.tenant_breadth(jobs, breadth.job_sketches(rows)).collect()
    assert len(found) == 2
    assert all(abs(r[n] / exact[r.tenant_id][n] - 1) < 0.05 for r in found for n in breadth.LEVELS)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_staff_rows_are_shuffled_once(spark):
    jobs = materialize(spark.createDataFrame([(1,), (2,)], "job_id bigint"))
    staff, plan = actual(spark, STAFF), planned(spark, PLAN)
    alone = merge.merged_result(sides.side_actual(staff), sides.side_planned(plan))
    merged = run_store.merged_of(staff, plan, jobs)
    assert shuffles(merged) == 1 + shuffles(sides.side_planned(plan)) + 1  # staff, planned lines, planned keys for the join
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, alone.where("job_id in (1, 2)").collect()))
