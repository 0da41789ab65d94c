"""Month-level views: snapshots per (tenant, month), trends and re-run checks.

A month's figures come from its *chosen* job, the newest succeeded job of
that tenant and month. Chosen jobs are few (one per tenant-month), so the
inputs are restricted to them with a semi join before any aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.measures import ratio_pct
from cuadra.functions.periods import previous_month
from cuadra.operators.jobs import chosen_jobs, with_period
from cuadra.operators.rollups import KPI_NAMES, kpis, zone_display

# Metrics compared month over month.
COMPARED_METRICS = ("total_personal_asignado", "total_servicio_vivo", "coincidencias", "diferencia_total",
                    "cobertura_porcentaje")


def snapshot_rows(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per (tenant, period): the chosen job and its KPIs (zeros without merged rows)."""
    chosen = chosen_jobs(jobs)
    figures = kpis(merged.join(chosen.select("job_id"), "job_id", "left_semi"))
    out = chosen.join(figures, "job_id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0.0 if c in ("total_servicio_vivo", "diferencia_total",
                                                       "cobertura_porcentaje", "cobertura_diferencial") else 0))
            for c in KPI_NAMES}
    out = out.withColumns(zero)
    return out.select("tenant_id", "period", "job_id", *[
        F.col(c).cast("double" if c in ("total_servicio_vivo", "diferencia_total", "cobertura_porcentaje",
                                        "cobertura_diferencial") else "bigint").alias(c) for c in KPI_NAMES])


def compare_periods(snapshots: DataFrame) -> DataFrame:
    """Five headline metrics of each month against the previous calendar month."""
    cur = snapshots.select("tenant_id", "period", *COMPARED_METRICS)
    prev = snapshots.select(
        "tenant_id", F.col("period").alias("previous_period"),
        *[F.col(m).alias(f"prev__{m}") for m in COMPARED_METRICS],
    )
    pairs = cur.withColumn("previous_period", previous_month("period")).join(prev, ["tenant_id", "previous_period"])
    entries = [
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("current"),
                 F.coalesce(F.col(f"prev__{m}").cast("double"), F.lit(0.0)).alias("previous"))
        for m in COMPARED_METRICS
    ]
    long = pairs.select("tenant_id", "period", "previous_period", F.inline(F.array(*entries)))
    diff = F.round(F.col("current") - F.col("previous"), 2)
    return long.select(
        "tenant_id", "period", "previous_period", "metric", "current", "previous", diff.alias("diff"),
        F.when(F.col("previous") != 0, F.round(diff / F.col("previous") * 100, 2)).otherwise(F.lit(0.0))
        .alias("pct_change"),
    )


def tenant_period_trend(snapshots: DataFrame) -> DataFrame:
    """Monthly series per tenant with change against the previous month that has data."""
    w = Window.partitionBy("tenant_id").orderBy("period")
    s = snapshots.select(
        "tenant_id", "period", "total_personal_asignado", "total_servicio_vivo", "cobertura_porcentaje",
        F.lag("period").over(w).alias("prev_period"),
        F.lag("total_personal_asignado").over(w).alias("_prev_real"),
        F.lag("cobertura_porcentaje").over(w).alias("_prev_cov"),
    )
    return s.select(
        "tenant_id", "period", "total_personal_asignado", "total_servicio_vivo", "cobertura_porcentaje",
        "prev_period",
        (F.col("total_personal_asignado") - F.col("_prev_real")).cast("bigint").alias("delta_real"),
        F.round(F.col("cobertura_porcentaje") - F.col("_prev_cov"), 2).alias("delta_cobertura"),
    )


def chosen_merged(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    """Merged rows of chosen jobs, tagged with tenant and period."""
    chosen = chosen_jobs(jobs)
    return merged.join(chosen, "job_id")


def restrict_to_chosen(jobs: DataFrame, rows: DataFrame) -> DataFrame:
    """Input rows of chosen jobs only (semi join on a one-row-per-month table)."""
    return rows.join(chosen_jobs(jobs).select("job_id"), "job_id", "left_semi")


def status_trend(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    m = chosen_merged(jobs, merged)
    return m.groupBy("tenant_id", "period", "estado", "job_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
    )


def zone_month_summary(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    m = chosen_merged(jobs, merged)
    g = m.withColumn("zona_display", zone_display(m)).groupBy("tenant_id", "period", "zona_display").agg(
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
        F.count(F.lit(1)).alias("count"),
    )
    return g.withColumn("cobertura", ratio_pct(F.col("pa"), F.col("sv")))


def client_period_changes(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    """Per tenant, month and client: head-count against the previous calendar month."""
    chosen = chosen_jobs(jobs)
    m = merged.join(chosen, "job_id").filter(F.col("cliente_final").isNotNull())
    cur = m.groupBy("tenant_id", "period", "cliente_final").agg(
        F.sum("personal_real").cast("bigint").alias("pa"), F.sum("personal_estimado").alias("sv")
    )
    prev = cur.select(
        "tenant_id", F.col("period").alias("_pp"), "cliente_final",
        F.col("pa").alias("_ppa"), F.col("sv").alias("_psv"),
    )
    months = chosen.select("tenant_id", F.col("period").alias("_pp"), F.lit(True).alias("_has_prev"))
    out = (
        cur.withColumn("_pp", previous_month("period"))
        .join(prev, ["tenant_id", "_pp", "cliente_final"], "left")
        .join(months, ["tenant_id", "_pp"], "left")
    )
    has_prev = F.col("_has_prev").isNotNull()
    prev_pa = F.when(has_prev, F.coalesce(F.col("_ppa"), F.lit(0))).cast("bigint")
    prev_sv = F.when(has_prev, F.coalesce(F.col("_psv"), F.lit(0.0)))
    return out.select(
        "tenant_id", "period", "cliente_final", "pa", "sv", prev_pa.alias("prev_pa"), prev_sv.alias("prev_sv"),
        (F.col("pa") - prev_pa).alias("delta_pa"),
    )


def tenant_coverage_ranking(snapshots: DataFrame) -> DataFrame:
    w = Window.partitionBy("period").orderBy(F.col("cobertura_porcentaje").desc(), F.col("tenant_id").asc())
    counts = snapshots.groupBy("period").agg(F.count(F.lit(1)).alias("n_tenants"))
    return snapshots.join(counts, "period").select(
        "period", "tenant_id", F.row_number().over(w).cast("int").alias("rank"), "cobertura_porcentaje",
        "total_personal_asignado", "n_tenants",
    )


def cross_tenant_client_totals(jobs: DataFrame, coalesced: DataFrame) -> DataFrame:
    """Per month and client code: head-count over all tenants' chosen jobs."""
    m = coalesced.join(chosen_jobs(jobs), "job_id")
    g = m.groupBy("period", "cliente").agg(
        F.sum("personal_real").cast("bigint").alias("pa"),
        F.sum("personal_estimado").alias("sv"),
        F.count_distinct("tenant_id").alias("n_tenants"),
    )
    return g.withColumn("cobertura", ratio_pct(F.col("pa"), F.col("sv")))


def approx_distinct_clients(jobs: DataFrame, actual_side: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients, units and services staffed per tenant (HyperLogLog++)."""
    s = actual_side.join(jobs.select("job_id", "tenant_id"), "job_id")
    return s.groupBy("tenant_id").agg(
        F.approx_count_distinct("cliente_final", rsd).cast("double").alias("clients"),
        F.approx_count_distinct(F.xxhash64("cliente_final", "cod_unid"), rsd).cast("double").alias("units"),
        F.approx_count_distinct(F.xxhash64("cliente_final", "cod_unid", "servicio_limpio"), rsd).cast("double")
        .alias("services"),
        F.count_distinct("job_id").alias("n_jobs"),
    )


def rerun_pairs(jobs: DataFrame, job_ids_with_rows: DataFrame) -> DataFrame:
    """(job_id, prev_job_id) for each re-run of a tenant's month, oldest first."""
    j = with_period(jobs).join(job_ids_with_rows, "job_id", "left_semi")
    w = Window.partitionBy("tenant_id", "period").orderBy("created_at", "job_id")
    return j.select("job_id", F.lag("job_id").over(w).alias("prev_job_id")).filter(F.col("prev_job_id").isNotNull())


def _per_key(merged: DataFrame) -> DataFrame:
    return merged.groupBy("job_id", "clave").agg(
        F.sum("personal_real").cast("bigint").alias("real"), F.sum("personal_estimado").alias("estimado")
    )


def run_diff(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    """Keys added, removed or changed by each re-run against its predecessor."""
    keys = _per_key(merged)
    pairs = rerun_pairs(jobs, keys.select("job_id").distinct())
    new = keys.join(pairs, "job_id").select("job_id", "prev_job_id", "clave",
                                            F.col("real").alias("new_real"), F.col("estimado").alias("new_estimado"))
    old = keys.withColumnRenamed("job_id", "prev_job_id").join(pairs, "prev_job_id").select(
        "job_id", "prev_job_id", "clave", F.col("real").alias("old_real"), F.col("estimado").alias("old_estimado"))
    both = new.join(old, ["job_id", "prev_job_id", "clave"], "full")
    change = (
        F.when(F.col("old_real").isNull(), F.lit("added"))
        .when(F.col("new_real").isNull(), F.lit("removed"))
        .when((F.col("old_real") != F.col("new_real")) | (F.col("old_estimado") != F.col("new_estimado")),
              F.lit("changed"))
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "job_id", "prev_job_id", "clave", "change", "old_real", "new_real", "old_estimado", "new_estimado"
    )


def run_equivalence(jobs: DataFrame, merged: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Whether each re-run's totals and status distribution match its predecessor's."""
    totals = merged.groupBy("job_id").agg(
        F.sum("personal_real").cast("bigint").alias("real"), F.sum("personal_estimado").alias("est"),
        F.count(F.lit(1)).alias("keys"),
    )
    pairs = rerun_pairs(jobs, totals.select("job_id"))
    status = merged.groupBy("job_id", "estado").agg(F.count(F.lit(1)).alias("n"))
    new_s = status.join(pairs, "job_id").select("job_id", "estado", F.col("n").alias("n_new"))
    old_s = status.withColumnRenamed("job_id", "prev_job_id").join(pairs, "prev_job_id").select(
        "job_id", "estado", F.col("n").alias("n_old"))
    same = new_s.join(old_s, ["job_id", "estado"], "full").groupBy("job_id").agg(
        F.bool_and(F.coalesce(F.col("n_new"), F.lit(0)) == F.coalesce(F.col("n_old"), F.lit(0))).alias("same_status")
    )
    t_new = totals.select("job_id", F.col("real").alias("r1"), F.col("est").alias("e1"), F.col("keys").alias("k1"))
    t_old = totals.select(F.col("job_id").alias("prev_job_id"), F.col("real").alias("r0"), F.col("est").alias("e0"),
                          F.col("keys").alias("k0"))
    out = pairs.join(t_new, "job_id").join(t_old, "prev_job_id").join(same, "job_id", "left")
    d_real = (F.col("r1") - F.col("r0")).cast("bigint")
    d_est = F.round(F.col("e1") - F.col("e0"), 2)
    d_keys = (F.col("k1") - F.col("k0")).cast("bigint")
    same_status = F.coalesce(F.col("same_status"), F.lit(True))
    return out.select(
        "job_id", "prev_job_id", d_real.alias("delta_real"), d_est.alias("delta_estimado"), d_keys.alias("delta_keys"),
        same_status.alias("same_status"),
        ((F.abs(d_real) <= tolerance) & (F.abs(d_est) <= tolerance) & (d_keys == 0) & same_status).alias("equivalent"),
    )


def period_metrics_fallback(jobs: DataFrame, merged: DataFrame, stored: DataFrame | None = None, missing: DataFrame | None = None) -> DataFrame:
    """Metrics per (tenant, month): stored snapshot, else recomputed from the chosen job, else none.

    ``merged`` need only hold the chosen jobs of months without a snapshot; ``missing`` are these months' jobs.

    Every (tenant, month) with any job gets a row; ``source`` says where its
    figures came from ('snapshot', 'recomputed' or 'none', metrics null).
    """
    months = with_period(jobs).groupBy("tenant_id", "period").agg(F.count(F.lit(1)).alias("n_jobs"))
    fresh = snapshot_rows(jobs if missing is None else missing, merged)
    cols = ["job_id", *KPI_NAMES]
    if stored is not None:
        st = stored.select("tenant_id", "period", *[F.col(c).alias(f"s__{c}") for c in cols],
                           F.lit(True).alias("_stored"))
    out = months.join(fresh.select("tenant_id", "period", *[F.col(c).alias(f"r__{c}") for c in cols]),
                      ["tenant_id", "period"], "left")
    if stored is not None:
        out = out.join(st, ["tenant_id", "period"], "left")
        has_stored: Column = F.col("_stored").isNotNull()
    else:
        has_stored = F.lit(False)
    has_fresh = F.col("r__job_id").isNotNull()
    picked = []
    for c in cols:
        fresh_c = F.col(f"r__{c}")
        expr = F.when(has_stored, F.col(f"s__{c}")).otherwise(fresh_c) if stored is not None else fresh_c
        picked.append(expr.alias(c))
    source = F.when(has_stored, F.lit("snapshot")).when(has_fresh, F.lit("recomputed")).otherwise(F.lit("none"))
    return out.select("tenant_id", "period", source.alias("source"), *picked)
