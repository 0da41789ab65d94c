"""Roll-ups of the reconciliation result: KPIs, status, zones, entities, top-N.

Every roll-up is one grouped aggregate (partial on the map side, final after
one shuffle of partial rows). Top-N lists use ``row_number`` with a rank
filter, which Spark turns into a per-partition group limit before the
shuffle, so no job ever ships more than N candidates per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.measures import diff_pct, ratio_pct, status
from cuadra.functions.text import is_blank
from cuadra.session import materialize

SIN_ZONA = "Sin Zona"

# Entity dimension -> (group column, display-name columns in preference order)
ENTITY_DIMENSIONS = {
    "clients": ("cliente_final", ("nombre_cliente_sv", "nombre_cliente_pa")),
    "units": ("unidad_str", ("nombre_unidad_sv", "nombre_unidad_pa")),
    "services": ("servicio_limpio", ("nombre_servicio_sv", "nombre_servicio_pa")),
}


def kpi_columns(real: Column, planned: Column, both: Column, rows: Column) -> list[Column]:
    """KPI expressions from the four raw sums of a group."""
    return [
        real.cast("bigint").alias("total_personal_asignado"),
        F.round(planned, 2).alias("total_servicio_vivo"),
        both.cast("bigint").alias("coincidencias"),
        F.round(real - planned, 2).alias("diferencia_total"),
        ratio_pct(real, planned).alias("cobertura_porcentaje"),
        diff_pct(real, planned).alias("cobertura_diferencial"),
        rows.cast("bigint").alias("total_servicios"),
    ]


KPI_NAMES = ["total_personal_asignado", "total_servicio_vivo", "coincidencias", "diferencia_total",
             "cobertura_porcentaje", "cobertura_diferencial", "total_servicios"]


def kpis(merged: DataFrame) -> DataFrame:
    """Headline figures per job: totals, matched keys, difference and coverage."""
    sums = merged.groupBy("job_id").agg(
        F.sum("personal_real").alias("_r"),
        F.sum("personal_estimado").alias("_p"),
        F.count_if((F.col("personal_real") > 0) & (F.col("personal_estimado") > 0)).alias("_b"),
        F.count(F.lit(1)).alias("_n"),
    )
    return sums.select("job_id", *kpi_columns(F.col("_r"), F.col("_p"), F.col("_b"), F.col("_n")))


def by_status(merged: DataFrame) -> DataFrame:
    return merged.groupBy("job_id", "estado").agg(
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
        F.count(F.lit(1)).alias("count"),
    )


def status_distribution(merged: DataFrame) -> DataFrame:
    """Keys per status and their percent of the job's keys.

    Job totals come from a second small aggregate joined on job_id rather
    than an unpartitioned window, so no task sees a whole job.
    """
    counts = merged.groupBy("job_id", "estado").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("job_id").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "job_id").select(
        "job_id", "estado", "n", F.round(F.col("n") / F.col("_total") * 100, 2).alias("pct")
    )


def zone_display(merged: DataFrame) -> Column:
    z = F.col("zona_sv")
    return F.when(is_blank(z), F.lit(SIN_ZONA)).otherwise(z)


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows per partition in ``order`` with their 1-based rank."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def full_rank(df: DataFrame, key: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row's 1-based place within its key, without a task that sorts a whole key.

    Rows are dealt by range of key and order, numbered within each range, and moved up by
    the number of rows in the key's earlier ranges. The order must tell all rows apart.
    """
    dealt = materialize(df.repartitionByRange(F.col(key), *order).withColumn("_range", F.spark_partition_id()))
    ranges = dealt.groupBy(key, "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col(key).alias("_key"), F.col("_range").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)))
    placed = within.join(ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
    return placed.withColumn(rank_col, F.col("_before") + F.col("_place")).select(*df.columns, rank_col)


def _sums(df: DataFrame, keys: list, count_name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
        F.count(F.lit(1)).alias(count_name),
    )


def by_zone(merged: DataFrame, n: int = 10) -> DataFrame:
    grouped = _sums(merged.withColumn("zona_display", zone_display(merged)), ["job_id", "zona_display"])
    ranked = top_n(grouped, ["job_id"], [F.col("pa").desc(), F.col("zona_display").asc()], n)
    return ranked.select("job_id", "rank", "zona_display", "pa", "sv", "count")


def by_macrozone(merged: DataFrame) -> DataFrame:
    grouped = _sums(merged, ["job_id", "macrozona_sv"])
    return grouped.filter(~is_blank("macrozona_sv")).select("job_id", "macrozona_sv", "pa", "sv", "count")


def by_group(merged: DataFrame, n: int = 10) -> DataFrame:
    grouped = _sums(merged, ["job_id", "nombre_grupo_sv"]).filter(~is_blank("nombre_grupo_sv"))
    ranked = top_n(grouped, ["job_id"], [F.col("pa").desc(), F.col("nombre_grupo_sv").asc()], n)
    return ranked.select("job_id", "rank", "nombre_grupo_sv", "pa", "sv", "count")


def entity_table(merged: DataFrame, dimension: str, count_name: str = "servicios") -> DataFrame:
    """Every group of one entity dimension with sums, key count and display name.

    The display name is coalesce(planned name, actual name, code) of the
    group's row with the smallest ``clave``; ``min(struct(clave, name))``
    finds it in the same aggregate, null names kept.
    """
    key, names = ENTITY_DIMENSIONS[dimension]
    display = F.coalesce(*[F.col(c) for c in names], F.col(key))
    grouped = merged.groupBy("job_id", key).agg(
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
        F.count(F.lit(1)).alias(count_name),
        F.min(F.struct(F.col("clave"), display.alias("nombre"))).alias("_first"),
    )
    return grouped.select(
        "job_id", key, F.col("_first.nombre").alias("nombre"), "pa", "sv",
        (F.col("pa") - F.col("sv")).alias("diferencia"), count_name,
    )


def top_entities(merged: DataFrame, dimension: str, n: int = 10, count_name: str = "servicios") -> DataFrame:
    key, _ = ENTITY_DIMENSIONS[dimension]
    table = entity_table(merged, dimension, count_name)
    ranked = top_n(table, ["job_id"], [F.col("pa").desc(), F.col(key).asc_nulls_first()], n)
    return ranked.select("job_id", F.col("rank").cast("int"), key, "nombre", "pa", "sv", "diferencia", count_name)


def entity_rates(clients: DataFrame) -> DataFrame:
    """Client-table rates: coverage and percent differential, undefined without plan."""
    pa, sv = F.col("pa"), F.col("sv")
    null = F.lit(None).cast("double")
    return clients.select(
        "job_id", "cliente_final", "pa", "sv",
        ratio_pct(pa, sv, null).alias("cobertura"),
        diff_pct(pa, sv, null).alias("diferencial_pct"),
        F.when(sv <= 0, F.lit("Infinito")).alias("label"),
        status(pa, sv).alias("estado_entidad"),
    )


def client_group_summary(merged: DataFrame) -> DataFrame:
    """Totals by client and its actual and planned group names, largest difference first."""
    g = merged.groupBy("job_id", "cliente_final", "nombre_grupo_pa", "nombre_grupo_sv").agg(
        F.sum("personal_real").cast("bigint").alias("total_real"),
        F.sum("personal_estimado").alias("_p"),
        F.count(F.lit(1)).alias("servicios"),
    )
    g = g.select(
        "job_id", "cliente_final", "nombre_grupo_pa", "nombre_grupo_sv", "total_real",
        F.round("_p", 2).alias("total_estimado"), "servicios",
        F.round(F.col("total_real") - F.col("_p"), 2).alias("diferencia"),
        ratio_pct(F.col("total_real"), F.col("_p")).alias("cobertura"),
    )
    order = [F.col("diferencia").desc(), *[F.col(c).asc_nulls_first() for c in ("cliente_final", "nombre_grupo_pa", "nombre_grupo_sv")]]
    return full_rank(g, "job_id", order).select(
        "job_id", "rank", "cliente_final", "nombre_grupo_pa", "nombre_grupo_sv", "total_real",
        "total_estimado", "servicios", "diferencia", "cobertura",
    )


def _n_unique(c: str) -> Column:
    """Distinct values with null counted as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def distinct_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("job_id").agg(
        _n_unique("cliente_final").alias("n_clientes"),
        _n_unique("unidad_str").alias("n_unidades"),
        _n_unique("servicio_limpio").alias("n_servicios"),
        _n_unique("estado").alias("n_estados"),
    )
