"""Reference SQL (DuckDB dialect) for job bookkeeping and month-level queries.

Tests run these in DuckDB (session time zone UTC) and compare them with the
Spark results; the library never executes them.
"""

from __future__ import annotations

from cuadra.operators.reconciliation_sql import MERGED_CTES

# Spanish month names, January to December.
_MONTHS = "['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre'," \
          "'Diciembre']"

# A job's month: period_month, else the UTC month of created_at.
_PERIOD = "coalesce(period_month, date_trunc('month', timezone('UTC', created_at))::DATE)"


def _label(d: str) -> str:
    return f"list_extract({_MONTHS}, month({d})) || ' ' || year({d})::VARCHAR"


PERIOD_LABELS_SQL = f"""
SELECT job_id, {_PERIOD} AS period_date, strftime({_PERIOD}, '%Y-%m') AS value, {_label(_PERIOD)} AS label,
       period_month IS NULL AS from_created
FROM analysis_jobs"""

LATEST_JOB_SQL = """
SELECT tenant_id, period_month, arg_max(job_id, (created_at, job_id)) AS job_id, max(created_at) AS created_at
FROM analysis_jobs WHERE status = 'succeeded' AND period_month IS NOT NULL GROUP BY tenant_id, period_month
UNION ALL
SELECT tenant_id, NULL::DATE, arg_max(job_id, (created_at, job_id)), max(created_at)
FROM analysis_jobs WHERE status = 'succeeded' GROUP BY tenant_id"""

RECENT_PERIODS_SQL = f"""
WITH recent AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, job_id DESC) AS rn
  FROM analysis_jobs WHERE status = 'succeeded'
  QUALIFY rn <= 12
), firsts AS (
  SELECT tenant_id, period_month, min(rn) AS first_rn FROM recent WHERE period_month IS NOT NULL
  GROUP BY tenant_id, period_month
)
SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY first_rn)::INTEGER AS pos,
       strftime(period_month, '%Y-%m') AS value, {_label('period_month')} AS label
FROM firsts"""

JOBS_BY_PERIOD_SQL = f"""
WITH j AS (
  SELECT *, {_PERIOD} AS period,
         row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, job_id DESC) AS rn
  FROM analysis_jobs
), g AS (
  SELECT tenant_id, period, min(rn) AS first_rn, list(job_id ORDER BY rn) AS job_ids,
         arg_min(job_id, rn) FILTER (WHERE status = 'succeeded') AS ok_job, arg_min(job_id, rn) AS first_job,
         count(*) AS n_jobs
  FROM j GROUP BY tenant_id, period
)
SELECT tenant_id, strftime(period, '%Y-%m') AS value, {_label('period')} AS label,
       row_number() OVER (PARTITION BY tenant_id ORDER BY first_rn)::INTEGER AS pos,
       coalesce(ok_job, first_job) AS job_id, job_ids, n_jobs
FROM g"""

JOB_LIST_PAGE_SQL = """
SELECT tenant_id, pos, job_id, status, period_month, created_at, total FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, job_id DESC) AS pos,
         count(*) OVER (PARTITION BY tenant_id) AS total
  FROM analysis_jobs WHERE status = 'succeeded')
WHERE pos > 5 AND pos <= 15"""

JOB_LATEST_ARTIFACT_SQL = """
SELECT a.job_id, a.kind, j.tenant_id, j.status, arg_max(a.artifact_id, (a.created_at, a.artifact_id)) AS artifact_id,
       arg_max(a.file_path, (a.created_at, a.artifact_id)) AS file_path, count(*) AS n_artifacts
FROM job_artifacts a JOIN analysis_jobs j USING (job_id)
GROUP BY a.job_id, a.kind, j.tenant_id, j.status"""

JOB_COUNTS_SQL = f"""
SELECT t.tenant_id, count(j.job_id) AS n_jobs,
       count(*) FILTER (WHERE j.status = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE j.status = 'failed') AS n_failed,
       count(*) FILTER (WHERE j.status IN ('queued', 'running')) AS n_pending,
       count(DISTINCT CASE WHEN j.status = 'succeeded'
                           THEN coalesce(j.period_month, date_trunc('month', timezone('UTC', j.created_at))::DATE) END)
         AS n_snapshots,
       max(j.created_at) AS last_job_at
FROM tenants t LEFT JOIN analysis_jobs j USING (tenant_id) GROUP BY t.tenant_id"""

# Chosen job per (tenant, month): the newest succeeded job of that month.
_CHOSEN = f""",
chosen AS (
  SELECT tenant_id, {_PERIOD} AS period, arg_max(job_id, (created_at, job_id)) AS job_id
  FROM analysis_jobs WHERE status = 'succeeded' GROUP BY tenant_id, 2
),
snap AS (
  SELECT c.tenant_id, c.period, c.job_id,
         coalesce(sum(m.personal_real), 0)::BIGINT AS total_personal_asignado,
         round(coalesce(sum(m.personal_estimado), 0), 2) AS total_servicio_vivo,
         count(m.job_id) FILTER (WHERE m.personal_real > 0 AND m.personal_estimado > 0) AS coincidencias,
         round(coalesce(sum(m.personal_real), 0) - coalesce(sum(m.personal_estimado), 0), 2) AS diferencia_total,
         CASE WHEN sum(m.personal_estimado) > 0 THEN round(sum(m.personal_real) / sum(m.personal_estimado) * 100, 2)
              ELSE 0.0 END AS cobertura_porcentaje,
         CASE WHEN sum(m.personal_estimado) > 0
              THEN round((sum(m.personal_real) - sum(m.personal_estimado)) / sum(m.personal_estimado) * 100, 2)
              ELSE 0.0 END AS cobertura_diferencial,
         count(m.job_id) AS total_servicios
  FROM chosen c LEFT JOIN merged_result m USING (job_id) GROUP BY c.tenant_id, c.period, c.job_id
)"""


def over_snapshots(select: str) -> str:
    return "WITH " + MERGED_CTES.strip() + _CHOSEN + "\n" + select


SNAPSHOT_UPSERT_SQL = over_snapshots("SELECT * FROM snap")

COMPARE_PERIODS_SQL = over_snapshots("""
SELECT c.tenant_id, c.period, p.period AS previous_period, u.metric, u.cur AS current, u.prev AS previous,
       round(u.cur - u.prev, 2) AS diff,
       CASE WHEN u.prev <> 0 THEN round(round(u.cur - u.prev, 2) / u.prev * 100, 2) ELSE 0.0 END AS pct_change
FROM snap c JOIN snap p ON p.tenant_id = c.tenant_id AND p.period = (c.period - INTERVAL 1 MONTH)::DATE,
LATERAL (VALUES
  ('total_personal_asignado', c.total_personal_asignado::DOUBLE, p.total_personal_asignado::DOUBLE),
  ('total_servicio_vivo', c.total_servicio_vivo, p.total_servicio_vivo),
  ('coincidencias', c.coincidencias::DOUBLE, p.coincidencias::DOUBLE),
  ('diferencia_total', c.diferencia_total, p.diferencia_total),
  ('cobertura_porcentaje', c.cobertura_porcentaje, p.cobertura_porcentaje)) AS u(metric, cur, prev)""")

TENANT_PERIOD_TREND_SQL = over_snapshots("""
SELECT tenant_id, period, total_personal_asignado, total_servicio_vivo, cobertura_porcentaje,
       lag(period) OVER w AS prev_period,
       total_personal_asignado - lag(total_personal_asignado) OVER w AS delta_real,
       round(cobertura_porcentaje - lag(cobertura_porcentaje) OVER w, 2) AS delta_cobertura
FROM snap WINDOW w AS (PARTITION BY tenant_id ORDER BY period)""")

TENANT_COVERAGE_RANKING_SQL = over_snapshots("""
SELECT period, tenant_id,
       row_number() OVER (PARTITION BY period ORDER BY cobertura_porcentaje DESC, tenant_id)::INTEGER AS rank,
       cobertura_porcentaje, total_personal_asignado, count(*) OVER (PARTITION BY period) AS n_tenants
FROM snap""")

STATUS_TREND_SQL = over_snapshots("""
SELECT c.tenant_id, c.period, m.estado, c.job_id, count(*) AS count, sum(m.personal_real)::BIGINT AS pa,
       sum(m.personal_estimado) AS sv
FROM chosen c JOIN merged_result m USING (job_id) GROUP BY ALL""")

ZONE_MONTH_SUMMARY_SQL = over_snapshots("""
SELECT tenant_id, period, zona_display, pa, sv, count,
       CASE WHEN sv > 0 THEN round(pa / sv * 100, 2) ELSE 0.0 END AS cobertura
FROM (
  SELECT c.tenant_id, c.period,
         CASE WHEN m.zona_sv IS NULL OR m.zona_sv = '' THEN 'Sin Zona' ELSE m.zona_sv END AS zona_display,
         sum(m.personal_real)::BIGINT AS pa, sum(m.personal_estimado) AS sv, count(*) AS count
  FROM chosen c JOIN merged_result m USING (job_id) GROUP BY ALL)""")

CROSS_TENANT_CLIENT_TOTALS_SQL = over_snapshots("""
SELECT period, cliente, pa, sv, n_tenants, CASE WHEN sv > 0 THEN round(pa / sv * 100, 2) ELSE 0.0 END AS cobertura
FROM (
  SELECT c.period, coalesce(m.cliente_final, m.cliente_final_right) AS cliente,
         sum(m.personal_real)::BIGINT AS pa, sum(m.personal_estimado) AS sv, count(DISTINCT c.tenant_id) AS n_tenants
  FROM chosen c JOIN merged_result m USING (job_id) GROUP BY ALL)""")

CLIENT_PERIOD_CHANGES_SQL = over_snapshots("""
, cur AS (
  SELECT c.tenant_id, c.period, m.cliente_final, sum(m.personal_real)::BIGINT AS pa, sum(m.personal_estimado) AS sv
  FROM chosen c JOIN merged_result m USING (job_id) WHERE m.cliente_final IS NOT NULL GROUP BY ALL
)
SELECT a.tenant_id, a.period, a.cliente_final, a.pa, a.sv,
       CASE WHEN pc.job_id IS NOT NULL THEN coalesce(b.pa, 0) END::BIGINT AS prev_pa,
       CASE WHEN pc.job_id IS NOT NULL THEN coalesce(b.sv, 0.0) END AS prev_sv,
       a.pa - CASE WHEN pc.job_id IS NOT NULL THEN coalesce(b.pa, 0) END AS delta_pa
FROM cur a
LEFT JOIN chosen pc ON pc.tenant_id = a.tenant_id AND pc.period = (a.period - INTERVAL 1 MONTH)::DATE
LEFT JOIN cur b ON b.tenant_id = a.tenant_id AND b.cliente_final = a.cliente_final
               AND b.period = (a.period - INTERVAL 1 MONTH)::DATE""")

# Re-runs: each job with merged rows against the previous job of its tenant and month.
_PAIRS = f""",
pairs AS (
  SELECT job_id, prev_job_id FROM (
    SELECT job_id, lag(job_id) OVER (PARTITION BY tenant_id, {_PERIOD} ORDER BY created_at, job_id) AS prev_job_id
    FROM analysis_jobs WHERE job_id IN (SELECT job_id FROM merged_result))
  WHERE prev_job_id IS NOT NULL
)"""

RUN_DIFF_SQL = "WITH " + MERGED_CTES.strip() + _PAIRS + """,
keys AS (
  SELECT job_id, clave, sum(personal_real) AS r, sum(personal_estimado) AS e FROM merged_result GROUP BY ALL
),
new AS (SELECT p.job_id, p.prev_job_id, k.clave, k.r, k.e FROM pairs p JOIN keys k ON k.job_id = p.job_id),
old AS (SELECT p.job_id, p.prev_job_id, k.clave, k.r, k.e FROM pairs p JOIN keys k ON k.job_id = p.prev_job_id)
SELECT coalesce(n.job_id, o.job_id) AS job_id, coalesce(n.prev_job_id, o.prev_job_id) AS prev_job_id,
       coalesce(n.clave, o.clave) AS clave,
       CASE WHEN o.clave IS NULL THEN 'added' WHEN n.clave IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.r::BIGINT AS old_real, n.r::BIGINT AS new_real, o.e AS old_estimado, n.e AS new_estimado
FROM new n FULL OUTER JOIN old o ON n.job_id = o.job_id AND n.clave = o.clave
WHERE o.clave IS NULL OR n.clave IS NULL OR n.r <> o.r OR n.e <> o.e"""

RUN_EQUIVALENCE_SQL = "WITH " + MERGED_CTES.strip() + _PAIRS + """,
tot AS (
  SELECT job_id, sum(personal_real) AS r, sum(personal_estimado) AS e, count(*) AS k FROM merged_result GROUP BY job_id
),
st AS (
  SELECT job_id, list((estado, n) ORDER BY estado) AS l
  FROM (SELECT job_id, estado, count(*) AS n FROM merged_result GROUP BY ALL) GROUP BY job_id
)
SELECT p.job_id, p.prev_job_id, (t1.r - t0.r)::BIGINT AS delta_real, round(t1.e - t0.e, 2) AS delta_estimado,
       t1.k - t0.k AS delta_keys, s1.l = s0.l AS same_status,
       abs(t1.r - t0.r) <= 0.01 AND abs(round(t1.e - t0.e, 2)) <= 0.01 AND t1.k = t0.k AND s1.l = s0.l AS equivalent
FROM pairs p JOIN tot t1 ON t1.job_id = p.job_id JOIN tot t0 ON t0.job_id = p.prev_job_id
JOIN st s1 ON s1.job_id = p.job_id JOIN st s0 ON s0.job_id = p.prev_job_id"""

RECONCILE_JOB_SQL = "WITH " + MERGED_CTES.strip() + f"""
SELECT j.job_id, j.tenant_id, {_PERIOD} AS period, count(m.job_id) AS n_keys,
       coalesce(sum(m.personal_real), 0)::BIGINT AS total_real,
       round(coalesce(sum(m.personal_estimado), 0), 2) AS total_estimado,
       count(m.job_id) FILTER (WHERE m.personal_real > 0 AND m.personal_estimado > 0) AS coincidencias
FROM analysis_jobs j LEFT JOIN merged_result m USING (job_id)
WHERE j.status IN ('succeeded', 'running')
GROUP BY j.job_id, j.tenant_id, period"""
