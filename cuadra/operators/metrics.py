"""The nested metrics document a dashboard loads for one job.

One row per job: KPI struct, status list, zone / macro-zone lists, top
client, unit, service and group lists, and the filter value lists as a map.
Each part is a bounded per-job aggregate (at most six statuses, ten entries
per top list, the distinct values of a dimension), gathered with
``collect_list`` over already-reduced rows and joined on job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators import dashboard, rollups


def _as_list(df: DataFrame, name: str, order: str, fields: list[str]) -> DataFrame:
    """Collect a per-job reduced frame into a sorted array of structs."""
    return df.groupBy("job_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(f) for f in fields]))),
            lambda s: s.dropFields("_o"),
        ).alias(name)
    )


def metrics_document(merged: DataFrame) -> DataFrame:
    kpis = rollups.kpis(merged)
    doc = kpis.select("job_id", F.struct(*rollups.KPI_NAMES).alias("kpis"))
    status = rollups.by_status(merged)
    parts = [
        status.groupBy("job_id").agg(
            F.sort_array(F.collect_list(F.struct(F.col("count"), F.col("estado"), F.col("pa"), F.col("sv"))), False)
            .alias("by_status")),
        _as_list(rollups.by_zone(merged), "by_zone", "rank", ["zona_display", "pa", "sv", "count"]),
        _as_list(rollups.by_macrozone(merged), "by_macrozone", "macrozona_sv", ["macrozona_sv", "pa", "sv", "count"]),
        _as_list(rollups.top_entities(merged, "clients"), "top_clients", "rank",
                 ["cliente_final", "nombre", "pa", "sv", "diferencia", "servicios"]),
        _as_list(rollups.top_entities(merged, "units"), "top_units", "rank",
                 ["unidad_str", "nombre", "pa", "sv", "diferencia", "servicios"]),
        _as_list(rollups.top_entities(merged, "services", count_name="registros"), "top_services", "rank",
                 ["servicio_limpio", "nombre", "pa", "sv", "diferencia", "registros"]),
        _as_list(rollups.by_group(merged), "by_group", "rank", ["nombre_grupo_sv", "pa", "sv", "count"]),
        dashboard.facet_values(merged).groupBy("job_id").agg(
            F.map_from_entries(F.collect_list(F.struct("facet", "values"))).alias("filters")),
    ]
    for p in parts:
        doc = doc.join(p, "job_id", "left")
    empty = {c: F.coalesce(F.col(c), F.array()) for c in
             ["by_zone", "by_macrozone", "top_clients", "top_units", "top_services", "by_group"]}
    return doc.withColumns(empty)


def _ranked(df: DataFrame, name: str, order: list, fields: list[str]) -> DataFrame:
    """Collect a per-job reduced frame into an array in ``order``, amounts rounded to cents."""
    row = F.struct(*[F.round(f, 2).alias(f) if f in ("sv", "diferencia") else F.col(f) for f in fields])
    entries = F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("place"), row.alias("row"))))
    return df.groupBy("job_id").agg(F.transform(entries, lambda e: e["row"]).alias(name))


def filtered_document(merged: DataFrame, filters: dashboard.Filters) -> DataFrame:
    """The dashboard's figures, chart lists and remaining filter values per job, under dimension filters.

    Jobs without a passing row keep their row, with zeros and empty lists.
    """
    kept = dashboard.filter_rows(merged, filters)
    rank, sums = [F.col("rank")], ["pa", "sv", "count"]
    entity = ["nombre", "pa", "sv", "diferencia"]
    lists = {
        "by_estado": (rollups.by_status(kept), [-F.col("count"), F.col("estado")], ["estado", *sums]),
        "by_zona": (rollups.by_zone(kept), rank, ["zona_display", *sums]),
        "by_macrozona": (rollups.by_macrozone(kept), [-F.col("pa"), F.col("macrozona_sv")], ["macrozona_sv", *sums]),
        "by_cliente_top10": (rollups.top_entities(kept, "clients"), rank, ["cliente_final", *entity, "servicios"]),
        "by_unidad_top10": (rollups.top_entities(kept, "units"), rank, ["unidad_str", *entity, "servicios"]),
        "by_servicio_top10": (rollups.top_entities(kept, "services", count_name="registros"), rank,
                              ["servicio_limpio", *entity, "registros"]),
        "by_grupo": (rollups.by_group(kept), rank, ["nombre_grupo_sv", *sums]),
    }
    doc = dashboard.filtered_kpis(merged, filters)
    for name, (rows, order, fields) in lists.items():
        doc = doc.join(_ranked(rows, name, order, fields), "job_id", "left").withColumn(name, F.coalesce(name, F.array()))
    available = dashboard.facets_independent(merged, filters).groupBy("job_id").agg(
        F.map_from_entries(F.collect_list(F.struct("facet", "values"))).alias("filtros_disponibles"))
    return doc.join(available, "job_id", "left")
