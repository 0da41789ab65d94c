"""Runnable dashboard queries over a folder of tables.

Defaults are the dashboard's own: first page of 20, detail sorted by
difference, and example filter and search values a caller overrides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators import dashboard as dash
from cuadra.operators import metrics
from cuadra.plans import run_store
from cuadra.plans.analysis_job import refresh_store, store_root
from cuadra.plans.reconciliation import entity_clients, entity_units, merged_result
from cuadra.session import materialize

# Example selection used when a caller gives none: a sector and a macro-zone.
DEFAULT_FILTERS = dash.Filters({"sector": "MINERIA", "macrozona": "MACRO NORTE"})
DEFAULT_DETAIL_SEARCH = "sede|2010"
DEFAULT_ENTITY_SEARCH = "tavro|s.a.c"


def filtered_detail(spark: SparkSession, base: str, filters: dash.Filters = DEFAULT_FILTERS) -> DataFrame:
    """Merged rows passing the six dimension filters."""
    return dash.filter_rows(merged_result(spark, base), filters).select(
        "job_id", "clave", "cliente_final", "unidad_str", "servicio_limpio", "personal_real", "personal_estimado",
        "diferencia", "estado",
    )


def filtered_kpis(spark: SparkSession, base: str, filters: dash.Filters = DEFAULT_FILTERS) -> DataFrame:
    """KPIs per job under the dimension filters, zeros when nothing passes."""
    return dash.filtered_kpis(merged_result(spark, base), filters)


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct values offered for each dashboard filter, per job."""
    return dash.facet_values(merged_result(spark, base))


def facets_independent(spark: SparkSession, base: str, filters: dash.Filters = DEFAULT_FILTERS) -> DataFrame:
    """Values still available per filter given all the other selected filters."""
    return dash.facets_independent(merged_result(spark, base), filters)


def detail_page(spark: SparkSession, base: str, sort: str = "diferencia", direction: str = "desc", page=2,
                per_page=20) -> DataFrame:
    """One sorted page of each job's merged rows with totals for paging."""
    return dash.detail_page(merged_result(spark, base), sort, direction, page, per_page)


def page_totals(spark: SparkSession, base: str, page=1, per_page=20) -> DataFrame:
    """Totals of one page of each job's client table."""
    return dash.page_totals(entity_clients(spark, base), page, per_page)


def search_detail(spark: SparkSession, base: str, q: str = DEFAULT_DETAIL_SEARCH) -> DataFrame:
    """Merged rows matching a regular-expression search."""
    return dash.search_detail(merged_result(spark, base), q)


def search_entity(spark: SparkSession, base: str, q: str = DEFAULT_ENTITY_SEARCH) -> DataFrame:
    """Client-table rows matching a regular-expression search."""
    return dash.search_entity(entity_clients(spark, base), q)


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keys and head-count behind every value of every dashboard filter, per job."""
    return dash.facet_counts(merged_result(spark, base))


def entity_units_page(spark: SparkSession, base: str, sort: str = "diferencia", direction: str = "asc", page=2,
                      per_page=20) -> DataFrame:
    """One sorted page of each job's unit table with rates and page totals."""
    return dash.units_page(entity_units(spark, base), sort, direction, page, per_page)


def filtered_metrics(spark: SparkSession, base: str, filters: dash.Filters = DEFAULT_FILTERS) -> DataFrame:
    """The dashboard's whole metrics document per job under the dimension filters.

    Without filters, each job's stored document answers; the store reconciles
    only jobs that are new or changed, and makes only missing documents.
    """
    if dash.use_snapshot(filters, True):
        refresh_store(spark, base)
        return run_store.stored_documents(spark, store_root(spark, base))
    return metrics.filtered_document(materialize(merged_result(spark, base)), filters)
