"""Dashboard queries over the reconciliation result.

Dimension filters, facet value lists, filtered KPIs, sorted pages and
search. Facets and filtered KPIs are computed in a single aggregate pass
with per-row filter flags instead of one scan per facet. Pages use
``row_number`` with a rank bound, which Spark plans as a per-partition group
limit before the shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.measures import diff_pct, ratio_pct
from cuadra.functions.text import is_blank
from cuadra.operators.rollups import kpi_columns

# Facet -> merged columns that carry it (planned side first).
FACETS = (
    ("macrozona", ("macrozona_sv",)),
    ("zona", ("zona_sv",)),
    ("compania", ("compania_sv", "compania_pa")),
    ("grupo", ("nombre_grupo_sv", "nombre_grupo_pa")),
    ("sector", ("sector_sv", "sector_pa")),
    ("gerente", ("gerencia_sv", "gerencia_pa")),
)

# Columns a detail page may be sorted by.
DETAIL_SORT_COLUMNS = ("personal_real", "personal_estimado", "diferencia", "cliente_final", "unidad_str",
                       "servicio_limpio", "estado")


@dataclass(frozen=True)
class Filters:
    """Selected value per dashboard dimension; blank or None means no filter."""

    values: dict = field(default_factory=dict)

    def selected(self) -> dict[str, str]:
        return {k: v for k, v in self.values.items() if v is not None and str(v).strip() != ""}


def passes(facet: str, value: str) -> Column:
    """A row passes when any column of the facet equals the value (null is unknown)."""
    cols = dict(FACETS)[facet]
    cond = None
    for c in cols:
        e = F.col(c) == F.lit(value)
        cond = e if cond is None else (cond | e)
    return F.coalesce(cond, F.lit(False))


def filter_condition(filters: Filters, skip: str | None = None) -> Column:
    cond = F.lit(True)
    for facet, value in filters.selected().items():
        if facet != skip:
            cond = cond & passes(facet, value)
    return cond


def filter_rows(merged: DataFrame, filters: Filters) -> DataFrame:
    """Rows passing every non-blank dimension filter."""
    return merged.filter(filter_condition(filters))


def filtered_kpis(merged: DataFrame, filters: Filters) -> DataFrame:
    """KPIs over passing rows, one row per job with merged rows (zeros when none pass)."""
    ok = filter_condition(filters)
    both = (F.col("personal_real") > 0) & (F.col("personal_estimado") > 0)
    sums = merged.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(ok, F.col("personal_real"))), F.lit(0)).alias("_r"),
        F.coalesce(F.sum(F.when(ok, F.col("personal_estimado"))), F.lit(0.0)).alias("_p"),
        F.count_if(ok & both).alias("_b"),
        F.count_if(ok).alias("_n"),
    )
    return sums.select("job_id", *kpi_columns(F.col("_r"), F.col("_p"), F.col("_b"), F.col("_n")))


def _values_set(col: str, cond: Column | None = None) -> Column:
    keep = ~is_blank(col)
    if cond is not None:
        keep = keep & cond
    return F.array_sort(F.collect_set(F.when(keep, F.col(col))))


def _facet_rows(merged: DataFrame, conditions: dict[str, Column | None]) -> DataFrame:
    """Six rows per job: each facet's values from its first column that has any.

    ``collect_set`` de-duplicates on the map side, so each job's sets hold at
    most the distinct values of a dimension, whatever the row count.
    """
    aggs = []
    for facet, cols in FACETS:
        for i, c in enumerate(cols):
            aggs.append(_values_set(c, conditions.get(facet)).alias(f"{facet}__{i}"))
    sets = merged.groupBy("job_id").agg(*aggs)
    entries = []
    for facet, cols in FACETS:
        chosen = F.col(f"{facet}__{len(cols) - 1}")
        for i in reversed(range(len(cols) - 1)):
            c = F.col(f"{facet}__{i}")
            chosen = F.when(F.size(c) > 0, c).otherwise(chosen)
        entries.append(F.struct(F.lit(facet).alias("facet"), chosen.alias("values")))
    return sets.select("job_id", F.inline(F.array(*entries)))


def facet_values(merged: DataFrame) -> DataFrame:
    return _facet_rows(merged, {})


def facets_independent(merged: DataFrame, filters: Filters) -> DataFrame:
    """Per facet, values over rows passing every other selected filter."""
    return _facet_rows(merged, {facet: filter_condition(filters, skip=facet) for facet, _ in FACETS})


def clamp_page(page, per_page, default_per_page: int = 20, max_per_page: int = 100) -> tuple[int, int]:
    """Page >= 1 (default 1); per_page within 1..max (default 20)."""
    try:
        p = int(page)
    except (TypeError, ValueError):
        p = 1
    try:
        n = int(per_page)
    except (TypeError, ValueError):
        n = default_per_page
    return max(p, 1), min(max(n, 1), max_per_page)


def sort_order(sort: str | None, direction: str | None) -> list[Column]:
    """Whitelisted sort column with nulls first in both directions; ties by clave."""
    tail = [F.col("clave").asc(), F.col("cliente_final").asc_nulls_first(), F.col("unidad_str").asc_nulls_first()]
    if sort not in DETAIL_SORT_COLUMNS:
        return tail
    c = F.col(sort)
    head = c.asc_nulls_first() if direction == "asc" else c.desc_nulls_first()
    return [head] + tail


def _job_totals(df: DataFrame, name: str = "total") -> DataFrame:
    return df.groupBy("job_id").agg(F.count(F.lit(1)).alias(name))


def detail_page(merged: DataFrame, sort: str | None = None, direction: str | None = "desc", page=1,
                per_page=20) -> DataFrame:
    """One page of each job's merged rows with total rows and page count."""
    p, n = clamp_page(page, per_page)
    lo, hi = (p - 1) * n, p * n
    w = Window.partitionBy("job_id").orderBy(*sort_order(sort, direction))
    ranked = merged.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= hi).filter(F.col("pos") > lo)
    totals = _job_totals(merged)
    return ranked.join(totals, "job_id").select(
        "job_id", F.col("pos").cast("bigint"), "clave", "cliente_final", "unidad_str", "servicio_limpio",
        "personal_real", "personal_estimado", "diferencia", "cobertura_pct", "estado", "total",
        F.ceil(F.col("total") / F.lit(n)).cast("bigint").alias("total_pages"),
    )


def page_totals(clients: DataFrame, page=1, per_page=20) -> DataFrame:
    """Totals of one page of each job's client table."""
    p, n = clamp_page(page, per_page)
    lo, hi = (p - 1) * n, p * n
    w = Window.partitionBy("job_id").orderBy(F.col("pa").desc(), F.col("cliente_final").asc_nulls_first())
    ranked = clients.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= hi).filter(F.col("_pos") > lo)
    g = ranked.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pa").cast("bigint").alias("pa"), F.sum("sv").alias("sv")
    )
    null = F.lit(None).cast("double")
    return g.select(
        "job_id", "rows", "pa", "sv", (F.col("pa") - F.col("sv")).alias("diferencia"),
        ratio_pct(F.col("pa"), F.col("sv"), null).alias("cobertura"),
        diff_pct(F.col("pa"), F.col("sv"), null).alias("diferencial_pct"),
    )


ENTITY_SORT_COLUMNS = ("pa", "sv", "diferencia", "nombre")


def units_page(units: DataFrame, sort: str | None = "pa", direction: str | None = "desc", page=1, per_page=20) -> DataFrame:
    """One page of each job's unit table with each unit's rates and the page's totals."""
    p, n = clamp_page(page, per_page)
    c = F.col(sort if sort in ENTITY_SORT_COLUMNS else "pa")
    null = F.lit(None).cast("double")
    order = Window.partitionBy("job_id").orderBy(
        c.asc_nulls_first() if direction == "asc" else c.desc_nulls_first(), F.col("unidad_str").asc_nulls_first())
    rows = units.select(
        "job_id", "unidad_str", "nombre", "pa", F.round("sv", 2).alias("sv"), F.round("diferencia", 2).alias("diferencia"),
        ratio_pct(F.col("pa"), F.col("sv"), null).alias("cobertura"), diff_pct(F.col("pa"), F.col("sv"), null).alias("diferencial_pct"))
    shown = rows.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= p * n).filter(F.col("pos") > (p - 1) * n)
    # At most one page of rows per job is left here.
    whole = Window.partitionBy("job_id")
    shown = shown.withColumns({
        "page_pa": F.sum("pa").over(whole), "page_sv": F.round(F.sum("sv").over(whole), 2),
        "page_diferencia": F.round(F.sum("diferencia").over(whole), 2)})
    planned = F.col("page_sv") > 0
    return shown.join(_job_totals(units), "job_id").select(
        "job_id", F.col("pos").cast("bigint"), "unidad_str", "nombre", "pa", "sv", "diferencia", "cobertura", "diferencial_pct",
        "total", F.ceil(F.col("total") / F.lit(n)).cast("bigint").alias("total_pages"), "page_pa", "page_sv", "page_diferencia",
        F.when(planned, F.round(F.col("page_pa") / F.col("page_sv") * 100, 2)).alias("page_cobertura"),
        F.when(planned, F.round(F.col("page_diferencia") / F.col("page_sv") * 100, 2)).alias("page_diferencial_pct"),
    )


def check_pattern(q: str) -> str:
    """Lower-case a search pattern and reject malformed regular expressions early."""
    pattern = (q or "").lower()
    try:
        re.compile(pattern)
    except re.error as exc:
        raise ValueError(f"invalid search pattern {q!r}: {exc}") from exc
    return pattern


def matches(c: Column, q: str, literal: bool = False) -> Column:
    """lower(c) contains lower(q): as a regular expression, or as plain text when ``literal``."""
    if literal:
        return F.contains(F.lower(c), F.lit((q or "").lower()))
    return F.lower(c).rlike(check_pattern(q))


def search_detail(merged: DataFrame, q: str, literal: bool = False) -> DataFrame:
    """Merged rows whose client code, actual client name or planned unit matches ``q``."""
    hit = (
        matches(F.col("cliente_final"), q, literal)
        | matches(F.coalesce(F.col("nombre_cliente_pa"), F.lit("")), q, literal)
        | matches(F.col("unidad_str"), q, literal)
    )
    return merged.filter(hit).select(
        "job_id", "clave", "cliente_final", "nombre_cliente_pa", "unidad_str", "personal_real",
        "personal_estimado", "estado",
    )


def search_entity(clients: DataFrame, q: str, literal: bool = False) -> DataFrame:
    """Client-table rows whose code or display name matches ``q``, with the job's match count."""
    kept = clients.filter(matches(F.col("cliente_final"), q, literal) | matches(F.col("nombre"), q, literal))
    return kept.join(_job_totals(kept), "job_id").select(
        "job_id", "cliente_final", "nombre", "pa", "sv", "diferencia", "servicios", "total"
    )


def use_snapshot(filters: Filters, snapshot_has_facets: bool) -> bool:
    """Serve metrics from the stored snapshot unless a filter is set or it lacks facet lists."""
    return not filters.selected() and snapshot_has_facets


def facet_counts(merged: DataFrame) -> DataFrame:
    """Per job, filter and value: merged rows, actual and planned head-count carrying that value.

    A row's value for a filter is its first non-blank column in the filter's
    column list (planned side first); rows without one are not counted for
    that filter. One pass: each row emits up to six (filter, value) entries
    and a partial-then-final aggregate sums them.
    """
    entries = []
    for facet, cols in FACETS:
        value = F.coalesce(*[F.when(~is_blank(c), F.col(c)) for c in cols])
        entries.append(F.struct(F.lit(facet).alias("facet"), value.alias("value")))
    exploded = merged.select("job_id", "personal_real", "personal_estimado", F.inline(F.array(*entries)))
    return exploded.filter(F.col("value").isNotNull()).groupBy("job_id", "facet", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
    )
