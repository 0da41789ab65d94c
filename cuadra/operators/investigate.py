"""Missing-record investigation and run reports over the reconciliation result.

Everything here is a filter or one grouped aggregate per job; report sheets
are the same aggregates unpivoted with ``stack`` into (name, value) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.operators.rollups import top_n



def _r() -> Column:
    return F.col("personal_real")


def _p() -> Column:
    return F.col("personal_estimado")


def missing_in_planned(merged: DataFrame) -> DataFrame:
    """Keys with staff but no positive plan (includes plans summing to 0)."""
    return merged.filter((_r() > 0) & (_p() == 0)).select(
        "job_id", "clave", "cliente_final", "cod_unid", "servicio_limpio", "personal_real", "estado"
    )


def missing_in_actual(merged: DataFrame) -> DataFrame:
    """Keys with positive plan but no assigned staff."""
    return merged.filter((_r() == 0) & (_p() > 0)).select(
        "job_id", "clave", "cliente_final_right", "unidad_str", "servicio_limpio_right", "personal_estimado", "estado"
    )


def job_summary(merged: DataFrame, client: str | None = None, unit: str | None = None) -> DataFrame:
    """Every per-job count and total the reports need, in one aggregate pass.

    Columns: missing-record classes, run totals and, when a client is given,
    the client drill-down counts.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if((_r() > 0) & (_p() > 0)).alias("complete_records"),
        F.count_if((_r() > 0) & (_p() == 0)).alias("missing_in_sv_count"),
        F.count_if((_r() == 0) & (_p() > 0)).alias("missing_in_pa_count"),
        F.count_if((_r() == 0) & (_p() == 0)).alias("completely_missing"),
        F.sum(_r()).cast("bigint").alias("total_personal_real"),
        F.round(F.sum(_p()), 2).alias("total_personal_estimado"),
        F.round(F.sum("diferencia"), 2).alias("total_diferencia"),
    ]
    if client is not None:
        mine = F.coalesce(F.col("cliente_final") == F.lit(client), F.lit(False))
        unit_hit = F.coalesce((F.col("cod_unid") == F.lit(unit)) | (F.col("unidad_str") == F.lit(unit)), F.lit(False))
        aggs += [
            F.count_if(mine).alias("entity_records"),
            F.count_if(mine & (_r() > 0)).alias("records_with_personal_real"),
            F.count_if(mine & (_p() > 0)).alias("records_with_personal_estimado"),
            F.count_if(mine & (_r() == 0) & (_p() == 0)).alias("missing_records"),
            F.coalesce(F.max(mine & unit_hit), F.lit(False)).alias("unit_found"),
        ]
    g = merged.groupBy("job_id").agg(*aggs)
    return g.withColumn(
        "completeness_percentage", F.round(F.col("complete_records") / F.col("total_records") * 100, 2)
    )


def missing_summary(merged: DataFrame) -> DataFrame:
    return job_summary(merged).select(
        "job_id", "total_records", "complete_records", "missing_in_sv_count", "missing_in_pa_count",
        "completely_missing", "completeness_percentage",
    )


def run_totals(merged: DataFrame) -> DataFrame:
    return job_summary(merged).select(
        "job_id", F.col("total_records").alias("total_services_analyzed"), "total_personal_real",
        "total_personal_estimado", "total_diferencia",
    )


def run_summary(merged: DataFrame) -> DataFrame:
    """One-shot analysis answer per job: totals, completeness and keys per status.

    The status map is built from a (job, status) aggregate, so it holds at
    most the six statuses per job.
    """
    per_status = merged.groupBy("job_id", "estado").agg(F.count(F.lit(1)).alias("_n"))
    maps = per_status.groupBy("job_id").agg(F.map_from_entries(F.collect_list(F.struct("estado", "_n"))).alias("status_counts"))
    totals = merged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total_services"),
        F.sum(_r()).cast("bigint").alias("total_real"),
        F.round(F.sum(_p()), 2).alias("total_estimado"),
        F.round(F.sum("diferencia"), 2).alias("total_diferencia"),
        F.round(F.count_if((_r() > 0) & (_p() > 0)) / F.count(F.lit(1)) * 100, 2).alias("completeness_pct"),
    )
    return totals.join(maps, "job_id").select(
        "job_id", "total_services", "total_real", "total_estimado", "total_diferencia", "completeness_pct",
        "status_counts",
    )


def entity_investigation(merged: DataFrame, client: str | None, unit: str | None) -> DataFrame:
    """Drill-down on one actual-side client (and one of its units) in every job."""
    return job_summary(merged, client or "", unit).select(
        "job_id", F.col("entity_records").alias("total_records"), "records_with_personal_real",
        "records_with_personal_estimado", "missing_records", "unit_found",
    )


def discrepancies(merged: DataFrame, threshold: float = 50) -> DataFrame:
    """Keys whose absolute difference exceeds ``threshold`` (strictly)."""
    return merged.filter(F.abs("diferencia") > threshold).select(
        "job_id", "clave", "cliente_final", "unidad_str", "servicio_limpio", "personal_real", "personal_estimado",
        "diferencia", "cobertura_pct", "estado",
    )


def top_differences(merged: DataFrame, n: int = 40) -> DataFrame:
    order = [F.col("diferencia").desc(), F.col("clave").asc(), F.col("cliente_final").asc_nulls_first(),
             F.col("unidad_str").asc_nulls_first()]
    ranked = top_n(merged, ["job_id"], order, n)
    return ranked.select(
        "job_id", F.col("rank").cast("int"), "clave", "cliente_final", "nombre_cliente_pa", "cod_unid",
        "servicio_limpio", "personal_real", "personal_estimado", "diferencia", "cobertura_pct", "estado",
    )


def number_text(c: Column, integral: bool) -> Column:
    """Report text of a number: integers plain; 2-decimal doubles as their shortest form.

    Doubles here are already rounded to two decimals, so '%.2f' is exact and
    dropping one trailing zero gives the shortest text with at least one
    fractional digit (12.0, 85.3, 85.33), never scientific notation.
    """
    if integral:
        return c.cast("bigint").cast("string")
    return F.regexp_replace(F.format_string("%.2f", c), r"(\.\d)0$", "$1")


def _stack(df: DataFrame, keys: list[str], name_col: str, value_col: str, items: list[tuple]) -> DataFrame:
    """Unpivot (label, text column) pairs into rows."""
    entries = [F.struct(*[F.lit(v).alias(k) for k, v in label.items()], expr.alias(value_col)) for label, expr in items]
    return df.select(*keys, F.inline(F.array(*entries)))


def stats_report(merged: DataFrame) -> DataFrame:
    """The statistics sheet: ten named metrics per job, values as text."""
    s = job_summary(merged)
    items = [
        ({"metrica": "Total de Registros"}, number_text(F.col("total_records"), True)),
        ({"metrica": "Registros Completos"}, number_text(F.col("complete_records"), True)),
        ({"metrica": "Faltantes en PA"}, number_text(F.col("missing_in_pa_count"), True)),
        ({"metrica": "Faltantes en SV"}, number_text(F.col("missing_in_sv_count"), True)),
        ({"metrica": "Completamente Faltantes"}, number_text(F.col("completely_missing"), True)),
        ({"metrica": "Porcentaje de Completitud"},
         F.concat(number_text(F.col("completeness_percentage"), False), F.lit("%"))),
        ({"metrica": "Total Personal Real"}, number_text(F.col("total_personal_real"), True)),
        ({"metrica": "Total Personal Estimado"}, number_text(F.col("total_personal_estimado"), False)),
        ({"metrica": "Total Diferencia"}, number_text(F.col("total_diferencia"), False)),
        ({"metrica": "Servicios Analizados"}, number_text(F.col("total_records"), True)),
    ]
    return _stack(s, ["job_id"], "metrica", "valor", items)


def investigation_report(merged: DataFrame, client: str | None, unit: str | None) -> DataFrame:
    """The investigation sheet: client drill-down and missing-record summary rows."""
    s = job_summary(merged, client or "", unit)
    ea, rg = "Entity Analysis", "Resumen General"
    items = [
        ({"seccion": ea, "campo": "Total de Registros"}, number_text(F.col("entity_records"), True)),
        ({"seccion": ea, "campo": "Registros con Personal Real"}, number_text(F.col("records_with_personal_real"), True)),
        ({"seccion": ea, "campo": "Registros con Personal Estimado"},
         number_text(F.col("records_with_personal_estimado"), True)),
        ({"seccion": ea, "campo": "Registros Faltantes"}, number_text(F.col("missing_records"), True)),
        ({"seccion": ea, "campo": "Unidad Encontrada"},
         F.when(F.col("unit_found"), F.lit("True")).otherwise(F.lit("False"))),
        ({"seccion": rg, "campo": "Total de Registros"}, number_text(F.col("total_records"), True)),
        ({"seccion": rg, "campo": "Registros Completos"}, number_text(F.col("complete_records"), True)),
        ({"seccion": rg, "campo": "Faltantes en PA"}, number_text(F.col("missing_in_pa_count"), True)),
        ({"seccion": rg, "campo": "Faltantes en SV"}, number_text(F.col("missing_in_sv_count"), True)),
        ({"seccion": rg, "campo": "Porcentaje de Completitud"},
         F.concat(number_text(F.col("completeness_percentage"), False), F.lit("%"))),
    ]
    return _stack(s, ["job_id"], "campo", "valor", items)


def sample_records(df: DataFrame, n: int = 10, order: tuple[str, ...] = ("clave",)) -> DataFrame:
    """The first ``n`` rows of each job in ``order``, as a report sample."""
    ranked = top_n(df, ["job_id"], [F.col(c).asc_nulls_first() for c in order], n, rank_col="_sample")
    return ranked.drop("_sample")
