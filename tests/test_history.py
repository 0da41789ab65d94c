"""Snapshots over time, lasting shortages, causes of missing keys, intake and alerts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cuadra.operators import alerts, causes, dashboard, history, jobs, merge, metrics, sides
from cuadra.sources import files
from rows import JOBS_SCHEMA, actual, planned


def job(number, month, created, finished, status="succeeded", tenant=1):
    day = dt.datetime(2025, 6, 1)
    return (number, tenant, dt.date(2025, month, 1), status, "api", day + dt.timedelta(hours=created),
            day + dt.timedelta(hours=finished), None, "", "a", "p")


def staff_row(number, client, unit, service, status="ACTIVO", job_id=1):
    return {"row_id": number, "job_id": job_id, "row_no": number, "estado": status, "cod_cliente": client, "cod_unid": unit,
            "cod_servicio": service}


def plan_row(number, client, unit, service, quantity, status="Aprobado", job_id=1):
    return {"row_id": number, "job_id": job_id, "row_no": number, "estado": status, "cliente": client, "unidad": unit,
            "servicio": service, "required_qty": quantity}


def test_older_job_that_finishes_late_never_becomes_the_snapshot(spark):
    table = spark.createDataFrame([
        job(1, 1, created=0, finished=1), job(2, 1, created=5, finished=6), job(3, 1, created=2, finished=9),
        job(4, 1, created=7, finished=10), job(5, 1, created=8, finished=10), job(6, 1, created=9, finished=11, status="failed"),
    ], JOBS_SCHEMA)
    got = [(r.job_id, r.seq, r.replaced_by) for r in history.snapshot_succession(table).orderBy("seq").collect()]
    assert got == [(1, 1, 2), (2, 2, 5), (5, 3, None)]


def test_shortage_needs_unbroken_months(spark):
    months = {1: 2.0, 2: 5.0, 3: 0.0, 4: 1.0, 6: 1.5, 7: 1.5}
    table = spark.createDataFrame([job(m, m, m, m) for m in (1, 2, 3, 4, 5, 6, 7)], JOBS_SCHEMA)
    rows = spark.createDataFrame([(m, "C", "U", 1, 1 + gap) for m, gap in months.items()],
                                 "job_id bigint, cliente string, unidad string, personal_real bigint, personal_estimado double")
    got = [tuple(r)[3:] for r in history.persistent_shortages(table, rows).orderBy("first_month").collect()]
    day = lambda m: dt.date(2025, m, 1)
    assert got == [(day(1), day(2), 2, 7.0, day(2), False), (day(6), day(7), 2, 3.0, day(6), True)]


def test_each_missing_key_has_its_first_cause(spark):
    staff = actual(spark, [
        staff_row(1, "A", "1", "S"), staff_row(2, "B", "1", "S"), staff_row(3, "C", "1.0", "S"), staff_row(4, "D", "1", "S"),
        staff_row(5, "E", "1", "S"), staff_row(6, "F", "1", "S", status="ACTIVO - PARA BAJA")])
    plan = planned(spark, [
        plan_row(1, "A", "1", "S", 0.0), plan_row(2, "B", "1", "S", 2.0, status="Borrador"), plan_row(3, "C", "1", "S", 2.0),
        plan_row(4, "D", "1", "T", 2.0), plan_row(5, "D", "1", "R", 2.0), plan_row(6, "F", "1", "S", 3.0)])
    a, p = sides.side_actual(staff), sides.side_planned(plan)
    out = causes.missing_causes(merge.merged_result(a, p), a, p, sides.clean_actual_rows(staff).where("not status_ok"),
                                sides.clean_planned_rows(plan).where("not approved"))
    got = {(r.missing_in, r.cliente, r.servicio): (r.headcount, r.cause, r.candidates) for r in out.collect()}
    assert got == {
        ("planned", "A", "S"): (1.0, "zero_plan", []), ("planned", "B", "S"): (1.0, "status", []),
        ("planned", "C", "S"): (1.0, "unit_format", []), ("planned", "D", "S"): (1.0, "service_code", ["R", "T"]),
        ("planned", "E", "S"): (1.0, "absent", []), ("actual", "C", "S"): (2.0, "unit_format", []),
        ("actual", "D", "T"): (2.0, "service_code", ["S"]), ("actual", "D", "R"): (2.0, "service_code", ["S"]),
        ("actual", "F", "S"): (3.0, "status", []),
    }


def test_only_sheets_without_any_status_count_unapproved_lines(spark):
    plan = planned(spark, [
        plan_row(1, "A", "1", "S", 1.0, status=None), plan_row(2, "A", "1", "S", 2.5, status=None),
        plan_row(3, "A", "1", "S", 1.0, status=None, job_id=2), plan_row(4, "-", "1", "S", 2.0, status="Borrador", job_id=2),
        plan_row(5, "B", "1", "S", 4.0, job_id=2)])
    got = {(r.job_id, r.cliente_final): r.personal_estimado for r in sides.side_planned(plan).collect()}
    assert got == {(1, "A"): 3.5, (2, "B"): 4.0}


def test_units_page_counts_and_totals(spark):
    units = spark.createDataFrame(
        [(1, None, "none", 1, 0.0, 1.0), (1, "a", "A", 3, 4.0, -1.0), (1, "b", "B", 3, 2.0, 1.0), (2, "a", "A", 1, 1.0, 0.0)],
        "job_id bigint, unidad_str string, nombre string, pa bigint, sv double, diferencia double")
    first = dashboard.units_page(units, "pa", "desc", 1, 2).where("job_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.unidad_str, r.total, r.total_pages, r.page_pa, r.page_cobertura) for r in first] == [
        (1, "a", 3, 2, 6, 100.0), (2, "b", 3, 2, 6, 100.0)]
    last = dashboard.units_page(units, "pa", "desc", 2, 2).collect()
    assert [(r.job_id, r.pos, r.unidad_str, r.page_cobertura) for r in last] == [(1, 3, None, None)]


@pytest.mark.parametrize("choice, served", [
    ({}, [2, 3]), ({"tenant": 1}, [2]), ({"month": "2025-01-01"}, [1, 3]), ({"job_id": 1}, [1]), ({"job_id": 1, "tenant": 2}, []),
    ({"job_id": 4}, []), ({"month": "2024-01-01"}, [])])
def test_served_jobs(spark, choice, served):
    table = spark.createDataFrame([job(1, 1, 0, 1), job(2, 2, 1, 2), job(3, 1, 0, 1, tenant=2), job(4, 2, 5, 6, status="failed")], JOBS_SCHEMA)
    assert sorted(r.job_id for r in jobs.served_jobs(table, **choice).collect()) == served


def test_filtered_document_keeps_jobs_without_passing_rows(spark):
    plan = planned(spark, [plan_row(1, "A", "1", "S", 2.0) | {"zona": "NORTE"}, plan_row(2, "B", "1", "S", 3.0) | {"zona": "SUR"},
                           plan_row(3, "A", "1", "S", 1.0, job_id=2) | {"zona": "SUR"}])
    merged = merge.merged_result(sides.side_actual(actual(spark, [staff_row(1, "A", "1", "S")])), sides.side_planned(plan))
    got = {r.job_id: r for r in metrics.filtered_document(merged, dashboard.Filters({"zona": "NORTE"})).collect()}
    assert (got[1].total_servicios, got[1].by_estado[0]["estado"], got[1].by_zona[0]["sv"]) == (1, "FALTA", 2.0)
    assert (got[2].total_servicios, got[2].by_estado, got[2].by_cliente_top10) == (0, [], [])
    assert got[2].filtros_disponibles["zona"] == ["SUR"]


def test_intake_names_and_folders(spark):
    head = bytes.fromhex("504B0304")
    uploads = spark.createDataFrame(
        [(255, 1, "Plan ñ.v2.XLSX", 10, head), (256, 9, "a.xlsx", 10, head), (257, None, "a.xlsx", 10, head), (258, 1, "a.exe", 10, head)],
        "file_id bigint, job_id bigint, original_name string, size_bytes bigint, head binary")
    tenants = spark.createDataFrame([(1, "acme")], "tenant_id bigint, slug string")
    got = {r.file_id: r for r in files.intake(uploads, spark.createDataFrame([job(1, 1, 0, 1)], JOBS_SCHEMA), tenants).collect()}
    assert (got[255].safe_name, got[255].folder) == ("0000000000ff_Plan___v2.xlsx", "tenants/acme/jobs/1/inputs/")
    assert got[256].folder == "tenants/default/jobs/9/inputs/" and got[257].folder is None and got[257].valid
    assert (got[258].reason, got[258].safe_name, got[258].folder) == ("extension", None, None)
    assert got[258].sha256 == hashlib.sha256(head).hexdigest()


def test_alerts_count_copies_once_and_name_the_busiest_address(spark):
    start = dt.datetime(2025, 1, 1, 10, 0, 30)
    rows = [(i, start, "GET", "/x", None, 500, "10.0.0.2" if i % 2 else "10.0.0.1") for i in range(12)]
    rows += rows[:3] + [(90, start, "POST", "/dashboard/login/", "q=%3Cscript%3E", 401, "10.0.0.3")]
    log = spark.createDataFrame(
        rows, "request_id bigint, ts timestamp, method string, path string, query_string string, status_code int, client_ip string")
    got = {r.metric: r for r in alerts.security_alerts(log).collect()}
    assert set(got) == {"server_errors", "login_failures", "content_blocks", "auth_errors"}
    worst = got["server_errors"]
    assert (worst.n, worst.alert, worst.top_ip, worst.window_start) == (12, True, "10.0.0.1", start.replace(second=0))
    assert (got["auth_errors"].n, got["auth_errors"].alert) == (1, False)
