"""Report sheets, run summary, metrics fallback and latency quantiles."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from cuadra.operators import investigate, periods, rollups
from cuadra.plans import periods as period_plans
from cuadra.plans import reconciliation as rec


def test_run_summary_matches_status_rollup(spark, sf0001):
    merged = rec.merged_result(spark, sf0001)
    status = {}
    for r in rollups.by_status(merged).collect():
        status.setdefault(r["job_id"], {})[r["estado"]] = r["count"]
    for r in investigate.run_summary(merged).collect():
        assert r["status_counts"] == status[r["job_id"]]
        assert sum(r["status_counts"].values()) == r["total_services"]


def test_investigation_sheet_matches_its_sources(spark, sf0001):
    merged = rec.merged_result(spark, sf0001)
    client, unit = rec.most_frequent_client(spark, sf0001)
    sheet = {(r["job_id"], r["seccion"], r["campo"]): r["valor"]
             for r in investigate.investigation_report(merged, client, unit).collect()}
    ent = {r["job_id"]: r for r in investigate.entity_investigation(merged, client, unit).collect()}
    summ = {r["job_id"]: r for r in investigate.missing_summary(merged).collect()}
    assert len(sheet) == 10 * len(summ)
    for job, e in ent.items():
        assert sheet[(job, "Entity Analysis", "Total de Registros")] == str(e["total_records"])
        assert sheet[(job, "Entity Analysis", "Unidad Encontrada")] == str(e["unit_found"])
        s = summ[job]
        assert sheet[(job, "Resumen General", "Faltantes en PA")] == str(s["missing_in_pa_count"])
        assert sheet[(job, "Resumen General", "Porcentaje de Completitud")] == repr(s["completeness_percentage"]) + "%"


def test_metrics_fallback_prefers_stored_snapshots(spark, sf0001):
    jobs = period_plans.analysis_jobs(spark, sf0001)
    merged = period_plans.chosen_merged_input(spark, sf0001)
    fresh = periods.snapshot_rows(jobs, merged)
    first = fresh.orderBy("tenant_id", "period").limit(1)
    stored = first.withColumn("total_servicios", F.lit(-1).cast("bigint"))
    out = periods.period_metrics_fallback(jobs, merged, stored).collect()
    key = tuple(first.select("tenant_id", "period").first())
    by = {(r["tenant_id"], r["period"]): r for r in out}
    assert by[key]["source"] == "snapshot" and by[key]["total_servicios"] == -1
    assert {r["source"] for k, r in by.items() if k != key} <= {"recomputed", "none"}
    assert all((r["job_id"] is None) == (r["source"] == "none") for r in out)


def access_class(path: str) -> str:
    if path.startswith(("/static/", "/favicon.ico")):
        return "static"
    if path == "/panel-gestion/login/" or path.startswith(("/api/v1/auth/login/", "/api/v1/auth/refresh/",
                                                          "/dashboard/login/")):
        return "auth"
    if path.startswith(("/api/v1/jobs/", "/api/v1/upload/", "/dashboard/upload/")):
        return "upload"
    if path.startswith("/dashboard/"):
        return "dashboard"
    return "api"
