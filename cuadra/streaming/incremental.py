"""Incremental reconciliation of uploaded sheets as they arrive.

The upload grids are read as a file stream. Each micro-batch lands its rows,
then re-processes only the jobs it touched, from all landed rows of those
jobs: validate sheets, ingest typed rows, reconcile, and record the job's
outcome and snapshot. Every write replaces the touched jobs' partitions
(dynamic partition overwrite), so a restart, a retried batch or a
re-delivered sheet leaves the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import merge, sides
from cuadra.operators.jobs import with_period
from cuadra.plans.analysis_job import newest_per_period, snapshot_candidates
from cuadra.sources import grids as G
from cuadra.session import materialize
from cuadra.sources.tables import read_or_empty, read_table
from cuadra.streaming.sources import read_batches, read_stream, run_folder


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Ingested rows carry no row id; (file, sheet row) identifies each one."""
    return rows.withColumn("row_id", F.xxhash64("file_id", "row_no"))


def sheet_outcomes(report: DataFrame) -> DataFrame:
    """Per job: whether both sheets are ok, else the reason of the first failing one."""
    order = F.when(F.col("side") == G.ACTUAL_SIDE, F.lit(0)).otherwise(F.lit(1))
    failing = F.when(~F.col("ok"), F.struct(order.alias("o"), F.col("file_id"), F.col("reason")))
    g = report.groupBy("job_id").agg(
        F.min(failing).alias("_first_fail"),
        F.max((F.col("side") == G.ACTUAL_SIDE).cast("int")).alias("_has_actual"),
        F.max((F.col("side") == G.PLANNED_SIDE).cast("int")).alias("_has_planned"),
    )
    reason = (
        F.when(F.col("_first_fail").isNotNull(), F.col("_first_fail.reason"))
        .when(F.col("_has_actual") == 0, F.lit("missing_actual"))
        .when(F.col("_has_planned") == 0, F.lit("missing_planned"))
    )
    return g.select("job_id", reason.alias("reason"))


def reconcile_grids(grids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validation report and typed actual and planned rows of the given sheets."""
    headers = G.header_rows(grids)
    names = G.column_names(grids, headers)
    report = G.validation_report(grids, headers, names)
    actual = _with_row_id(G.ingest_actual(grids, report, names))
    planned = _with_row_id(G.ingest_planned(grids, report, headers, names))
    return report, actual, planned


def job_outcomes(report: DataFrame, merged: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per job of the report: outcome, reason and reconciliation totals."""
    status = sheet_outcomes(report)
    sums = merged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("personal_real").cast("bigint").alias("total_real"),
        F.round(F.sum("personal_estimado"), 2).alias("total_estimado"),
        F.count_if((F.col("personal_real") > 0) & (F.col("personal_estimado") > 0)).alias("coincidencias"),
    )
    info = with_period(jobs).select("job_id", "tenant_id", "period")
    out = status.join(sums, "job_id", "left").join(info, "job_id", "left")
    ok = F.col("reason").isNull()
    measure = {
        "n_keys": F.coalesce("n_keys", F.lit(0)).cast("bigint"),
        "total_real": F.coalesce("total_real", F.lit(0)).cast("bigint"),
        "total_estimado": F.coalesce("total_estimado", F.lit(0.0)),
        "coincidencias": F.coalesce("coincidencias", F.lit(0)).cast("bigint"),
    }
    return out.select(
        "job_id", "tenant_id", "period",
        F.when(ok, F.lit("succeeded")).otherwise(F.lit("failed")).alias("outcome"), "reason",
        *[F.when(ok, e).alias(k) for k, e in measure.items()],
    )


def _overwrite_jobs(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("job_id").parquet(path))


def process_jobs(spark: SparkSession, grids: DataFrame, jobs: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Validate, ingest, reconcile and record the jobs whose sheets are in ``grids``.

    Each batch writes the whole table of snapshots, one row for a tenant's
    month, from the figures of jobs that succeed as of now: a job that fails
    after all gives its month back to the job before it.
    """
    report, actual, planned = map(materialize, reconcile_grids(grids))
    _overwrite_jobs(report, f"{folder}/sheet_status")
    _overwrite_jobs(actual, f"{folder}/actual_rows")
    _overwrite_jobs(planned, f"{folder}/planned_rows")
    merged = materialize(merge.merged_result(sides.side_actual(actual), sides.side_planned(planned)))
    _overwrite_jobs(merged, f"{folder}/merged")
    done = materialize(job_outcomes(report, merged, jobs))
    _overwrite_jobs(done, f"{folder}/outcomes")
    succeeded = done.filter(F.col("outcome") == "succeeded").select("job_id")
    reconciled_jobs = jobs.join(succeeded, "job_id", "left_semi").withColumn("status", F.lit("succeeded"))
    figures = snapshot_candidates(reconciled_jobs, merged)
    _overwrite_jobs(figures, f"{folder}/figures")
    outcomes = spark.read.schema(done.schema).parquet(f"{folder}/outcomes").where(F.col("outcome") == "succeeded")
    current = read_or_empty(spark, f"{folder}/figures", figures.schema).join(outcomes.select("job_id"), "job_id", "left_semi")
    newest_per_period(current).write.mode("overwrite").parquet(f"{folder}/snapshots/batch_id={batch_id}")


def current_results(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of the jobs that succeed as of now, from a table by job such as ``merged`` or ``actual_rows``."""
    outcomes = spark.read.parquet(f"{folder}/outcomes").where(F.col("outcome") == "succeeded")
    return spark.read.parquet(f"{folder}/{table}").join(outcomes.select("job_id"), "job_id", "left_semi")


def current_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot of each tenant's month after the newest batch."""
    batches = spark.read.parquet(f"{folder}/snapshots")
    return batches.join(F.broadcast(batches.agg(F.max("batch_id").alias("batch_id"))), "batch_id", "left_semi").drop("batch_id")


def run_incremental_stream(spark: SparkSession, base: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> str:
    """Process all available upload-grid files; return the run folder."""
    folder = folder or run_folder(spark, "incremental-reconcile", base)
    jobs = read_table(spark, base, "analysis_jobs")
    landing = f"{folder}/landing"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("job_id").parquet(f"{landing}/batch_id={batch_id}")
        touched = [r.job_id for r in batch.select("job_id").distinct().collect()]  # a list of jobs prunes the landed files
        rows = read_batches(batch, landing).where(F.col("job_id").isin(touched)).select(batch.columns).dropDuplicates(["line_id"])
        process_jobs(spark, rows, jobs, folder, batch_id)

    query = (
        read_stream(spark, base, "upload_grids", max_files_per_trigger).writeStream
        .foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return folder


OUTCOME_COLUMNS = ["job_id", "tenant_id", "period", "outcome", "reason", "n_keys", "total_real", "total_estimado",
                   "coincidencias"]


def incremental_reconcile_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final outcome per uploaded job after the stream has processed every sheet."""
    folder = run_incremental_stream(spark, base)
    out = spark.read.parquet(f"{folder}/outcomes")
    return out.select(F.col("job_id").cast("bigint"), *OUTCOME_COLUMNS[1:])


def batch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The same outcomes computed in one batch over the whole grid table."""
    grids = read_table(spark, base, "upload_grids")
    report, actual, planned = reconcile_grids(grids)
    merged = merge.merged_result(sides.side_actual(actual), sides.side_planned(planned))
    return job_outcomes(report, merged, read_table(spark, base, "analysis_jobs")).select(*OUTCOME_COLUMNS)
