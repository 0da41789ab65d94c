"""The analysis job and its outputs: merged table, report datasets, snapshots.

Writes go to folders under a job root (by default inside the cluster's
checkpoint folder). Every write is idempotent: tables are partitioned so a
re-run replaces exactly the partitions it owns (dynamic partition
overwrite), and later steps read the written table back instead of
recomputing it, which also cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import investigate as inv
from cuadra.operators import jobs as J
from cuadra.operators import breadth, history, merge, rollups, sides
from cuadra.plans import run_store
from cuadra.plans.periods import chosen_merged_input
from cuadra.plans.reconciliation import most_frequent_client
from cuadra.session import materialize
from cuadra.sources.tables import by_copy_key, read_table
from cuadra.streaming.sources import run_folder

# Columns each input table must carry for the job to run.
REQUIRED_ACTUAL = ("row_id", "job_id", "row_no", "estado", "cod_cliente", "cod_unid", "cod_servicio", "cod_grupo",
                   "tipo_compania", "cliente", "unidad", "tipo_servicio", "grupo", "gerente_regional", "sector")
REQUIRED_PLANNED = ("row_id", "job_id", "row_no", "estado", "cliente", "unidad", "servicio", "nombre_servicio",
                    "grupo", "required_qty", "tipo_planilla", "nombre_cliente", "nombre_unidad", "zona", "macrozona",
                    "nombre_grupo", "gerente", "sector")


class MissingColumnsError(ValueError):
    """An input lacks required columns; lists the missing and the found ones."""

    def __init__(self, what: str, missing: list[str], found: list[str]):
        super().__init__(f"{what}: missing columns {missing}; found {found}")
        self.missing = missing
        self.found = found


def require_columns(df: DataFrame, required, what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(what, missing, list(df.columns))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def job_root(spark: SparkSession, base: str) -> str:
    return run_folder(spark, "analysis-job", base)


# ----------------------------------------------------------------- reports

def write_report(datasets: dict[str, DataFrame], root: str, some_jobs: bool = False) -> DataFrame:
    """Write each named dataset by job and return the manifest (job_id, sheet, rows, path).

    With ``some_jobs`` the manifest keeps its entries for jobs that the datasets do not hold.

    Every run writes a folder of its own with one folder per job, which holds
    the job's sheets: ``<root>/<run>/job_id=<id>/sheet=<name>/``. A sheet
    without rows is not written. The manifest next to the runs is replaced
    last and lists only the newest run, so sheets that a re-run no longer has
    are gone for its readers.
    """
    spark = next(iter(datasets.values())).sparkSession
    folder = f"{root}/{uuid.uuid4()}"
    for sheet, df in datasets.items():
        # One job's rows go to few files, however many tasks and jobs there are; large jobs are still split.
        df.withColumn("sheet", F.lit(sheet)).hint("rebalance", "job_id").write.mode("append").partitionBy("job_id", "sheet").parquet(folder)
    # Rows are counted from the written files, which are listed once for all sheets.
    keys = next(iter(datasets.values())).select("job_id").schema.add("sheet", "string")
    manifest = spark.read.schema(keys).parquet(folder).groupBy("job_id", "sheet").agg(F.count(F.lit(1)).alias("rows"))
    manifest = manifest.repartition(spark.sparkContext.defaultParallelism, "job_id")
    path = F.concat(F.lit(f"{folder}/job_id="), F.col("job_id").cast("string"), F.lit("/sheet="), "sheet")
    overwrite = "dynamic" if some_jobs else "static"
    manifest.select("job_id", "sheet", "rows", path.alias("path")).write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("job_id").parquet(f"{root}/_manifest")
    return spark.read.schema("sheet string, rows bigint, path string, job_id bigint").parquet(f"{root}/_manifest")


def analysis_report_datasets(merged: DataFrame, client: str | None, unit: str | None) -> dict[str, DataFrame]:
    return {
        "Resultado_Final": merged,
        "Estadisticas": inv.stats_report(merged),
        "Investigacion": inv.investigation_report(merged, client, unit),
    }


def notebook_report_datasets(merged: DataFrame, client: str | None, threshold: float = 50) -> dict[str, DataFrame]:
    entity = merged.filter(F.coalesce(F.col("cliente_final") == F.lit(client), F.lit(False)))
    return {
        "Resultado_Completo": merged,
        "Analisis_Entidad": entity,
        "Discrepancias_Mayores": inv.discrepancies(merged, threshold),
        "Resumen_por_Cliente": rollups.client_group_summary(merged),
        "Top_Diferencias": inv.top_differences(merged),
    }


def _merged_for_reports(spark: SparkSession, base: str) -> DataFrame:
    """Merged rows of all jobs, written once and read back for the report writers."""
    folder = f"{run_folder(spark, 'report-input', base)}/{uuid.uuid4()}"
    staff, planned = read_table(spark, base, "assigned_staff"), read_table(spark, base, "planned_services")
    merged = merge.merged_result(sides.side_actual(staff, by_key=True), sides.side_planned(planned))
    merged.write.parquet(folder)
    return spark.read.schema(merged.schema).parquet(folder)


def analysis_report(spark: SparkSession, base: str) -> DataFrame:
    """Write each job's result, statistics and investigation datasets; return the manifest."""
    merged = _merged_for_reports(spark, base)
    client, unit = most_frequent_client(spark, base)
    root = run_folder(spark, "analysis-report", base)
    manifest = write_report(analysis_report_datasets(merged, client, unit), root)
    return manifest.select(F.col("job_id").cast("bigint"), "sheet", "rows")


def notebook_report(spark: SparkSession, base: str, threshold: float = 50) -> DataFrame:
    """Write the five-part analysis report per job (empty parts skipped); return the manifest."""
    merged = _merged_for_reports(spark, base)
    client, _ = most_frequent_client(spark, base)
    root = run_folder(spark, "notebook-report", base)
    manifest = write_report(notebook_report_datasets(merged, client, threshold), root)
    return manifest.select(F.col("job_id").cast("bigint"), "sheet", "rows")


# --------------------------------------------------------------- snapshots

SNAPSHOT_KEY = ["tenant_id", "period"]


def snapshot_candidates(jobs: DataFrame, merged: DataFrame) -> DataFrame:
    """Snapshot rows for every succeeded job, newest per (tenant, period) chosen later."""
    ok = J.with_period(jobs).filter(F.col("status") == J.SUCCEEDED).select(
        "job_id", "tenant_id", "period", F.col("created_at").alias("job_created_at"))
    figures = rollups.kpis(merged.join(ok.select("job_id"), "job_id", "left_semi"))
    out = ok.join(figures, "job_id", "left")
    doubles = ("total_servicio_vivo", "diferencia_total", "cobertura_porcentaje", "cobertura_diferencial")
    return out.select(
        "tenant_id", "period", "job_id", "job_created_at",
        *[F.coalesce(F.col(c), F.lit(0.0 if c in doubles else 0)).cast("double" if c in doubles else "bigint")
          .alias(c) for c in rollups.KPI_NAMES],
    )


def newest_per_period(rows: DataFrame) -> DataFrame:
    g = rows.groupBy(*SNAPSHOT_KEY).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in SNAPSHOT_KEY]),
                                                 F.struct("job_created_at", "job_id")).alias("_s"))
    return g.select(*SNAPSHOT_KEY, "_s.*")


def upsert_snapshots(spark: SparkSession, candidates: DataFrame, table: str) -> DataFrame:
    """Merge new snapshot rows into the table keyed by (tenant, period); newest job wins.

    Only the (tenant, period) partitions touched by the candidates are
    rewritten. Existing rows of those partitions are read and combined with
    the candidates; the combination is checkpointed to the shared checkpoint
    folder before the overwrite, so the write never reads what it replaces.
    The result does not depend on batch order or on repeated runs.
    """
    existing = _read_if_exists(spark, table)
    if existing is None:
        combined = candidates
    else:
        touched = candidates.select(*SNAPSHOT_KEY).distinct()
        old = existing.join(touched, SNAPSHOT_KEY, "left_semi").select(
            *[F.col(f.name).cast(f.dataType) for f in candidates.schema.fields])
        old = old.join(candidates.select("job_id"), "job_id", "left_anti")  # a re-run replaces its own figures
        combined = candidates.unionByName(old)
    final = newest_per_period(combined).checkpoint(eager=True)
    _overwrite_partitions(final, table, SNAPSHOT_KEY)
    return spark.read.schema(final.schema).parquet(table)


def snapshot_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Maintain one metrics snapshot per tenant and month from the newest succeeded job."""
    jobs = read_table(spark, base, "analysis_jobs")
    table = f"{run_folder(spark, 'snapshots', base)}/snapshots"
    out = upsert_snapshots(spark, snapshot_candidates(jobs, chosen_merged_input(spark, base)), table)
    return out.select(F.col("tenant_id").cast("bigint"), F.col("period").cast("date"), "job_id", *rollups.KPI_NAMES)


def snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    """Every job that was ever a month's snapshot, with its figures and its successor, kept as a table."""
    jobs = read_table(spark, base, "analysis_jobs")
    past = history.snapshot_succession(jobs)
    ids = past.select("job_id")
    staff = read_table(spark, base, "assigned_staff").join(ids, "job_id", "left_semi")
    planned = read_table(spark, base, "planned_services").join(ids, "job_id", "left_semi")
    merged = merge.merged_result(sides.side_actual(by_copy_key(staff, "assigned_staff")), sides.side_planned(planned))
    figures = snapshot_candidates(jobs, merged).select("job_id", *rollups.KPI_NAMES)
    rows = past.join(figures, "job_id").select(*past.columns, *rollups.KPI_NAMES)
    table = f"{run_folder(spark, 'snapshot-history', base)}/history"
    _overwrite_partitions(rows, table, SNAPSHOT_KEY)
    return spark.read.schema(rows.schema).parquet(table).select(rows.columns)


def store_root(spark: SparkSession, base: str) -> str:
    """The store of reconciliations that all queries over one folder of tables share."""
    return run_folder(spark, "runs", base)


def refresh_store(spark: SparkSession, base: str, jobs: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Brings the store up to date for all jobs, or for the given ones (see ``run_store.refresh``)."""
    staff, planned = read_table(spark, base, "assigned_staff"), read_table(spark, base, "planned_services")
    require_columns(staff, REQUIRED_ACTUAL, "assigned_staff")
    require_columns(planned, REQUIRED_PLANNED, "planned_services")
    jobs = read_table(spark, base, "analysis_jobs") if jobs is None else jobs
    return run_store.refresh(jobs, staff, planned, root or store_root(spark, base))


def stored_results(spark: SparkSession, base: str, tenant: int | None = None, month: str | None = None,
                   job_id: int | None = None, refresh: bool = True) -> DataFrame:
    """Stored merged rows of the jobs that a dashboard shows (see ``jobs.served_jobs``).

    First the store is brought up to date for these jobs, which reconciles only
    new and changed ones. Without ``refresh`` the stored rows are served as
    they are, and no input is read.
    """
    jobs = read_table(spark, base, "analysis_jobs")
    served = J.served_jobs(jobs, tenant, month, job_id)
    if refresh:
        refresh_store(spark, base, jobs.join(served, "job_id", "left_semi"))
    return run_store.stored_merged(spark, store_root(spark, base), served)


def tenant_breadth(spark: SparkSession, base: str, refresh: bool = True) -> DataFrame:
    """Distinct clients, units and services that each tenant staffed in all its stored jobs, to about 1 %."""
    if refresh:
        refresh_store(spark, base)
    return breadth.tenant_breadth(read_table(spark, base, "analysis_jobs"), run_store.stored_sketches(spark, store_root(spark, base)))


def trailing_breadth(spark: SparkSession, base: str, months: int = 3, refresh: bool = True) -> DataFrame:
    """The same over each month and the two before it, from the job that stands for each month."""
    if refresh:
        refresh_store(spark, base)
    chosen = J.chosen_jobs(read_table(spark, base, "analysis_jobs"))
    return breadth.trailing_breadth(chosen, run_store.stored_sketches(spark, store_root(spark, base)), months)


# ------------------------------------------------------------ the analysis job

STATUS = "run string, status string, error_message string, job_id bigint"


def record_status(rows: DataFrame, root: str) -> None:
    _overwrite_partitions(rows.select("run", "status", "error_message", "job_id"), f"{root}/status", ["job_id"])


def reconcile_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the analysis job for every ingested job and report one summary row per job.

    Steps: check inputs, bring the stored runs up to date, then publish each
    run that was not published before: report datasets, the (tenant, period)
    snapshot, artifacts and, last, the job's final status. Repeated for the
    same inputs, it writes nothing. Any error is recorded as the jobs' status
    with its text, and raised; the next call publishes these jobs again.
    """
    root = root or job_root(spark, base)
    jobs = read_table(spark, base, "analysis_jobs")
    try:
        done = materialize(refresh_store(spark, base, jobs, f"{root}/store"))
        published = run_store.read_or_empty(spark, f"{root}/status", STATUS).where(F.col("status") == J.SUCCEEDED)
        new = materialize(done.join(published, ["job_id", "run"], "left_anti"))
        if not new.isEmpty():
            publish_runs(spark, base, root, jobs, new)
    except Exception as exc:
        failed = run_store.runnable_jobs(jobs).select("job_id", F.lit(None).cast("string").alias("run"), F.lit("failed").alias("status"), F.lit(str(exc)).alias("error_message"))
        record_status(failed, root)
        raise
    return done.select("job_id", "tenant_id", "period", *run_store.SUMMARY)


def publish_runs(spark: SparkSession, base: str, root: str, jobs: DataFrame, new: DataFrame) -> None:
    """Report, snapshot, artifacts and status of the runs in ``new``; other jobs' outputs stay as they are."""
    merged = run_store.stored_merged(spark, f"{root}/store", new).drop("tenant_id", "period")
    client, unit = most_frequent_client(spark, base)
    write_report(analysis_report_datasets(merged, client, unit), f"{root}/report", some_jobs=True)

    candidates = new.join(jobs.select("job_id", F.col("created_at").alias("job_created_at")), "job_id")
    upsert_snapshots(spark, candidates.select("tenant_id", "period", "job_id", "job_created_at", "figures.*"), f"{root}/snapshots")

    folder = F.concat_ws("/", F.lit(f"{root}/store/merged"), F.concat(F.lit("run="), "run"), F.concat(F.lit("tenant_id="), "tenant_id"),
                         F.concat(F.lit("period="), "period"), F.concat(F.lit("job_id="), "job_id"))
    artifacts = new.select("job_id", F.inline(F.array(
        F.struct(F.lit("parquet").alias("kind"), folder.alias("file_path")),
        F.struct(F.lit("report").alias("kind"), F.lit(f"{root}/report").alias("file_path")))))
    _overwrite_partitions(artifacts, f"{root}/artifacts", ["job_id"])
    record_status(new.select("job_id", "run", F.lit(J.SUCCEEDED).alias("status"), F.lit("").alias("error_message")), root)
