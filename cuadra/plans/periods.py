"""Runnable job, period and snapshot queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators import jobs as J
from cuadra.operators import history, merge, periods, sides
from cuadra.plans import run_store
from cuadra.plans.reconciliation import actual_rows, merged_figures
from cuadra.sources.tables import by_copy_key, read_table
from cuadra.streaming.sources import run_folder


def analysis_jobs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "analysis_jobs")


def period_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each job's effective month as value, date and Spanish label."""
    return J.period_labels(analysis_jobs(spark, base))


def latest_job(spark: SparkSession, base: str) -> DataFrame:
    """Newest succeeded job per tenant and month, and per tenant overall."""
    return J.latest_job(analysis_jobs(spark, base))


def recent_periods(spark: SparkSession, base: str) -> DataFrame:
    return J.recent_periods(analysis_jobs(spark, base))


def jobs_by_period(spark: SparkSession, base: str) -> DataFrame:
    return J.jobs_by_period(analysis_jobs(spark, base))


def job_list_page(spark: SparkSession, base: str, status: str = "succeeded", limit: int = 10,
                  offset: int = 5) -> DataFrame:
    return J.job_list_page(analysis_jobs(spark, base), status, limit, offset)


def job_latest_artifact(spark: SparkSession, base: str) -> DataFrame:
    return J.job_latest_artifact(analysis_jobs(spark, base), read_table(spark, base, "job_artifacts"))


def job_counts(spark: SparkSession, base: str) -> DataFrame:
    return J.job_counts(read_table(spark, base, "tenants"), analysis_jobs(spark, base))


def chosen_merged_input(spark: SparkSession, base: str) -> DataFrame:
    """Merged rows of the jobs chosen for monthly snapshots only, without the actual side's names.

    The input rows are cut to those jobs with a semi join before cleaning and
    aggregation, so months not shown cost nothing downstream.
    """
    jobs = analysis_jobs(spark, base)
    staff = periods.restrict_to_chosen(jobs, read_table(spark, base, "assigned_staff"))
    planned = periods.restrict_to_chosen(jobs, read_table(spark, base, "planned_services"))
    staff = by_copy_key(staff, "assigned_staff")
    return merge.merged_result(sides.side_actual(staff, attributes=()), sides.side_planned(planned))


def snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """One snapshot row per (tenant, month) from the month's newest succeeded job."""
    return periods.snapshot_rows(analysis_jobs(spark, base), chosen_merged_input(spark, base))


def compare_periods(spark: SparkSession, base: str) -> DataFrame:
    return periods.compare_periods(snapshot_rows(spark, base))


def tenant_period_trend(spark: SparkSession, base: str) -> DataFrame:
    return periods.tenant_period_trend(snapshot_rows(spark, base))


def tenant_coverage_ranking(spark: SparkSession, base: str) -> DataFrame:
    return periods.tenant_coverage_ranking(snapshot_rows(spark, base))


def status_trend(spark: SparkSession, base: str) -> DataFrame:
    return periods.status_trend(analysis_jobs(spark, base), chosen_merged_input(spark, base))


def zone_month_summary(spark: SparkSession, base: str) -> DataFrame:
    return periods.zone_month_summary(analysis_jobs(spark, base), chosen_merged_input(spark, base))


def client_period_changes(spark: SparkSession, base: str) -> DataFrame:
    return periods.client_period_changes(analysis_jobs(spark, base), chosen_merged_input(spark, base))


def cross_tenant_client_totals(spark: SparkSession, base: str) -> DataFrame:
    coalesced = merge.coalesce_keys(chosen_merged_input(spark, base))
    return periods.cross_tenant_client_totals(analysis_jobs(spark, base), coalesced)


def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    return periods.approx_distinct_clients(analysis_jobs(spark, base), sides.side_actual(actual_rows(spark, base)))


def run_diff(spark: SparkSession, base: str) -> DataFrame:
    return periods.run_diff(analysis_jobs(spark, base), merged_figures(spark, base))


def run_equivalence(spark: SparkSession, base: str) -> DataFrame:
    return periods.run_equivalence(analysis_jobs(spark, base), merged_figures(spark, base))


def period_metrics_fallback(spark: SparkSession, base: str, stored: DataFrame | None = None) -> DataFrame:
    """Metrics per tenant and month from stored snapshots, else recomputed, else none.

    ``stored`` has tenant_id, period, job_id and the headline figures; by default the
    figures of runs in the store serve, as they are. Only months without a snapshot are reconciled.
    """
    jobs = analysis_jobs(spark, base)
    if stored is None:
        runs = run_store.valid_runs(spark, run_folder(spark, "runs", base)).select("job_id", "figures.*")
        stored = J.chosen_jobs(jobs).join(runs, "job_id")
    missing = J.with_period(jobs).join(stored, ["tenant_id", "period"], "left_anti").select(jobs.columns)
    ids = J.chosen_jobs(missing).select("job_id")
    staff, planned = (read_table(spark, base, t).join(ids, "job_id", "left_semi") for t in ("assigned_staff", "planned_services"))
    merged = merge.merged_result(sides.side_actual(by_copy_key(staff, "assigned_staff"), attributes=()), sides.side_planned(planned))
    return periods.period_metrics_fallback(jobs, merged, stored, missing)


def persistent_shortages(spark: SparkSession, base: str) -> DataFrame:
    """Client sites short of planned staff for two or more months in a row."""
    coalesced = merge.coalesce_keys(chosen_merged_input(spark, base))
    return history.persistent_shortages(analysis_jobs(spark, base), coalesced)
