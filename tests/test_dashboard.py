"""Dashboard filters, facets, pages and search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuadra.operators import dashboard as dash
from cuadra.operators import rollups
from cuadra.plans import reconciliation as rec


@pytest.fixture(scope="module")
def merged(spark, sf0001):
    return rec.merged_result(spark, sf0001).cache()


def test_blank_filters_equal_kpis(merged):
    blank = dash.Filters({"sector": "", "macrozona": None})
    a = sorted(map(tuple, dash.filtered_kpis(merged, blank).collect()))
    b = sorted(map(tuple, rollups.kpis(merged).collect()))
    assert a == b


def test_filtered_kpis_match_filtered_rows(merged):
    f = dash.Filters({"sector": "MINERIA", "macrozona": "MACRO NORTE"})
    rows = dash.filter_rows(merged, f)
    direct = {r["job_id"]: r for r in rollups.kpis(rows).collect()}
    for r in dash.filtered_kpis(merged, f).collect():
        if r["job_id"] in direct:
            assert r["total_personal_asignado"] == direct[r["job_id"]]["total_personal_asignado"]
            assert r["total_servicios"] == direct[r["job_id"]]["total_servicios"]
        else:
            assert r["total_servicios"] == 0 and r["total_servicio_vivo"] == 0.0


def test_facets_independent_contains_selection(merged):
    f = dash.Filters({"sector": "MINERIA", "macrozona": "MACRO NORTE"})
    blank = {(r["job_id"], r["facet"]): r["values"] for r in dash.facet_values(merged).collect()}
    same = {(r["job_id"], r["facet"]): r["values"] for r in dash.facets_independent(merged, dash.Filters()).collect()}
    assert blank == same
    indep = {(r["job_id"], r["facet"]): r["values"] for r in dash.facets_independent(merged, f).collect()}
    sector_ok = merged.filter(dash.filter_condition(f, skip="sector") & dash.passes("sector", "MINERIA"))
    for (job,) in sector_ok.select("job_id").distinct().collect():
        assert "MINERIA" in indep[(job, "sector")]
    for values in blank.values():
        assert values == sorted(values) and "" not in values


def test_pages_concatenate_to_the_sorted_list(merged):
    pages = [dash.detail_page(merged, "diferencia", "desc", p, 7) for p in range(1, 5)]
    got = []
    for p in pages:
        got += [(r["job_id"], r["pos"], r["clave"]) for r in p.collect()]
    per_job = {}
    for job, pos, clave in sorted(got):
        per_job.setdefault(job, []).append(pos)
    for positions in per_job.values():
        assert positions == list(range(1, len(positions) + 1))
    first = dash.detail_page(merged, "diferencia", "bogus-direction", 1, 500).collect()
    assert all(r["total_pages"] == -(-r["total"] // 100) for r in first)


def test_search_rejects_malformed_pattern(merged):
    with pytest.raises(ValueError):
        dash.search_detail(merged, "sede(")
    hits = dash.search_detail(merged, "SEDE|2010").collect()
    assert all(
        "sede" in (r["cliente_final"] or "").lower() or "sede" in (r["nombre_cliente_pa"] or "").lower()
        or "sede" in (r["unidad_str"] or "").lower() or "2010" in (r["cliente_final"] or "") + (r["unidad_str"] or "")
        + (r["nombre_cliente_pa"] or "")
        for r in hits
    )


def test_page_totals_sum_the_page(merged):
    clients = rollups.entity_table(merged, "clients")
    totals = {r["job_id"]: r for r in dash.page_totals(clients, 1, 20).collect()}
    for job, r in totals.items():
        assert r["rows"] == min(20, clients.filter(F.col("job_id") == job).count())


def test_facet_counts_cover_facet_values(merged):
    counts = dash.facet_counts(merged)
    per = {}
    for r in counts.collect():
        per.setdefault((r["job_id"], r["facet"]), set()).add(r["value"])
    for r in dash.facet_values(merged).collect():
        assert set(r["values"]) <= per.get((r["job_id"], r["facet"]), set())
    zona = counts.filter(F.col("facet") == "zona").groupBy("job_id").agg(F.sum("rows").alias("n"))
    direct = merged.filter(F.col("zona_sv").isNotNull() & (F.col("zona_sv") != "")).groupBy("job_id").count()
    assert sorted(map(tuple, zona.collect())) == sorted(map(tuple, direct.collect()))
