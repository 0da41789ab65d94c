"""Spark results equal the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cuadra.operators import reconciliation_sql as rsql
from cuadra.plans import dashboard as dash
from cuadra.plans import investigation as inv
from cuadra.plans import reconciliation as rec
from frames import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("side_actual", rec.side_actual, rsql.SIDE_ACTUAL_SQL),
    ("side_planned", rec.side_planned, rsql.SIDE_PLANNED_SQL),
    ("merged_result", rec.merged_result, rsql.MERGED_RESULT_SQL),
    ("merged_result_coalesced", rec.merged_result_coalesced, rsql.MERGED_COALESCED_SQL),
    ("kpis", rec.kpis, rsql.KPIS_SQL),
    ("by_status", rec.by_status, rsql.BY_STATUS_SQL),
    ("status_distribution", rec.status_distribution, rsql.STATUS_DISTRIBUTION_SQL),
    ("by_zone", rec.by_zone, rsql.BY_ZONE_SQL),
    ("by_macrozone", rec.by_macrozone, rsql.BY_MACROZONE_SQL),
    ("by_group", rec.by_group, rsql.BY_GROUP_SQL),
    ("top_clients", rec.top_clients, rsql.TOP_CLIENTS_SQL),
    ("top_units", rec.top_units, rsql.TOP_UNITS_SQL),
    ("top_services", rec.top_services, rsql.TOP_SERVICES_SQL),
    ("entity_clients", rec.entity_clients, rsql.ENTITY_CLIENTS_SQL),
    ("entity_units", rec.entity_units, rsql.ENTITY_UNITS_SQL),
    ("entity_services", rec.entity_services, rsql.ENTITY_SERVICES_SQL),
    ("distinct_counts", rec.distinct_counts, rsql.DISTINCT_COUNTS_SQL),
    ("client_group_summary", rec.client_group_summary, rsql.CLIENT_GROUP_SUMMARY_SQL),
    ("merged_result_safe_key", rec.merged_result_safe_key, rsql.SAFE_KEY_SQL),
    ("filtered_detail", dash.filtered_detail, rsql.FILTERED_DETAIL_SQL),
    ("filtered_kpis", dash.filtered_kpis, rsql.FILTERED_KPIS_SQL),
    ("facet_values", dash.facet_values, rsql.FACET_VALUES_SQL),
    ("facets_independent", dash.facets_independent, rsql.FACETS_INDEPENDENT_SQL),
    ("detail_page", dash.detail_page, rsql.DETAIL_PAGE_SQL),
    ("page_totals", dash.page_totals, rsql.PAGE_TOTALS_SQL),
    ("entity_rates", rec.entity_rates, rsql.ENTITY_RATES_SQL),
    ("search_detail", dash.search_detail, rsql.SEARCH_DETAIL_SQL),
    ("search_entity", dash.search_entity, rsql.SEARCH_ENTITY_SQL),
    ("missing_in_planned", inv.missing_in_planned, rsql.MISSING_IN_PLANNED_SQL),
    ("missing_in_actual", inv.missing_in_actual, rsql.MISSING_IN_ACTUAL_SQL),
    ("missing_summary", inv.missing_summary, rsql.MISSING_SUMMARY_SQL),
    ("run_totals", inv.run_totals, rsql.RUN_TOTALS_SQL),
    ("discrepancies", inv.discrepancies, rsql.DISCREPANCIES_SQL),
    ("top_differences", inv.top_differences, rsql.TOP_DIFFERENCES_SQL),
    ("entity_investigation", inv.entity_investigation, rsql.ENTITY_INVESTIGATION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, tables, name, query, sql):
    base = request.getfixturevalue(tables)
    df = query(spark, base)
    assert_same(spark_rows(df), duck_rows(duck(base), sql, df.columns))
