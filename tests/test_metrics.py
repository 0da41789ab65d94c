"""Nested metrics document and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadra.operators import metrics, rollups
from cuadra.plans import periods, reconciliation as rec


def test_metrics_document_parts_agree_with_rollups(spark, sf0001):
    merged = rec.merged_result(spark, sf0001)
    doc = {r["job_id"]: r for r in metrics.metrics_document(merged).collect()}
    k = {r["job_id"]: r for r in rollups.kpis(merged).collect()}
    assert set(doc) == set(k)
    for job, d in doc.items():
        assert d["kpis"]["total_personal_asignado"] == k[job]["total_personal_asignado"]
        assert sum(s["count"] for s in d["by_status"]) == k[job]["total_servicios"]
        assert len(d["top_clients"]) <= 10 and len(d["by_zone"]) <= 10
        assert [c["pa"] for c in d["top_clients"]] == sorted((c["pa"] for c in d["top_clients"]), reverse=True)
        assert set(d["filters"]) == {"macrozona", "zona", "compania", "grupo", "sector", "gerente"}


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r["tenant_id"]: r for r in periods.approx_distinct_clients(spark, sf001).collect()}
    side = rec.side_actual(spark, sf001).join(
        periods.analysis_jobs(spark, sf001).select("job_id", "tenant_id"), "job_id")
    exact = side.groupBy("tenant_id").agg(
        F.count_distinct("cliente_final").alias("c"),
        F.count_distinct("cliente_final", "cod_unid").alias("u"),
        F.count_distinct("cliente_final", "cod_unid", "servicio_limpio").alias("s"),
        F.count_distinct("job_id").alias("j"),
    ).collect()
    assert {r["tenant_id"] for r in exact} == set(approx)
    for r in exact:
        a = approx[r["tenant_id"]]
        for got, want in ((a["clients"], r["c"]), (a["units"], r["u"]), (a["services"], r["s"])):
            assert abs(got - want) <= 0.05 * want
        assert a["n_jobs"] == r["j"]
