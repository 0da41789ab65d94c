"""Analysis-job bookkeeping: periods, latest jobs, job lists and artifacts.

The jobs table holds one row per analysis run (tenant, month, status,
timestamps). Windows here partition by tenant over job rows, which are one
per uploaded pair of sheets, not per data row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.periods import effective_period, period_label, period_value

SUCCEEDED = "succeeded"
FAILED = "failed"
PENDING = ("queued", "running")


def newest_first() -> list[Column]:
    """Newest created_at first, ties by larger job_id."""
    return [F.col("created_at").desc(), F.col("job_id").desc()]


def with_period(jobs: DataFrame) -> DataFrame:
    """Add ``period``: period_month, or the first day of created_at's UTC month."""
    return jobs.withColumn("period", effective_period("period_month", "created_at"))


def period_labels(jobs: DataFrame) -> DataFrame:
    p = with_period(jobs)
    return p.select(
        "job_id", F.col("period").alias("period_date"), period_value("period").alias("value"),
        period_label("period").alias("label"), F.col("period_month").isNull().alias("from_created"),
    )


def latest_job(jobs: DataFrame) -> DataFrame:
    """Newest succeeded job per (tenant, month) and per tenant overall (month null).

    ``max_by`` over a (created_at, job_id) struct gives the newest job in one
    hash-partitioned aggregate instead of a sort.
    """
    ok = jobs.filter(F.col("status") == SUCCEEDED)
    order = F.struct("created_at", "job_id")
    newest = F.max_by(F.struct("job_id", "created_at"), order).alias("_j")
    by_month = ok.filter(F.col("period_month").isNotNull()).groupBy("tenant_id", "period_month").agg(newest)
    overall = ok.groupBy("tenant_id").agg(newest).withColumn("period_month", F.lit(None).cast("date"))
    both = by_month.unionByName(overall)
    return both.select("tenant_id", "period_month", F.col("_j.job_id").alias("job_id"),
                       F.col("_j.created_at").alias("created_at"))


def recent_periods(jobs: DataFrame, last: int = 12) -> DataFrame:
    """Distinct months of each tenant's ``last`` newest succeeded jobs, newest first."""
    ok = jobs.filter(F.col("status") == SUCCEEDED)
    w = Window.partitionBy("tenant_id").orderBy(*newest_first())
    recent = ok.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last)
    firsts = recent.filter(F.col("period_month").isNotNull()).groupBy("tenant_id", "period_month").agg(
        F.min("_rn").alias("_first")
    )
    w2 = Window.partitionBy("tenant_id").orderBy("_first")
    return firsts.select(
        "tenant_id", F.row_number().over(w2).cast("int").alias("pos"),
        period_value("period_month").alias("value"), period_label("period_month").alias("label"),
    )


def jobs_by_period(jobs: DataFrame) -> DataFrame:
    """Each tenant's jobs grouped by month with the job the dashboard shows."""
    p = with_period(jobs)
    w = Window.partitionBy("tenant_id").orderBy(*newest_first())
    ranked = p.withColumn("_rn", F.row_number().over(w))
    g = ranked.groupBy("tenant_id", "period").agg(
        F.min("_rn").alias("_first"),
        F.sort_array(F.collect_list(F.struct("_rn", "job_id"))).alias("_jobs"),
        F.min(F.when(F.col("status") == SUCCEEDED, F.struct("_rn", "job_id"))).alias("_ok"),
        F.count(F.lit(1)).alias("n_jobs"),
    )
    w2 = Window.partitionBy("tenant_id").orderBy("_first")
    return g.select(
        "tenant_id", period_value("period").alias("value"), period_label("period").alias("label"),
        F.row_number().over(w2).cast("int").alias("pos"),
        F.coalesce(F.col("_ok.job_id"), F.col("_jobs")[0]["job_id"]).alias("job_id"),
        F.transform("_jobs", lambda s: s["job_id"]).alias("job_ids"),
        "n_jobs",
    )


def job_list_page(jobs: DataFrame, status: str | None = None, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of each tenant's job list, newest first, with the matching total."""
    limit = min(max(int(limit), 1), 100)
    offset = max(int(offset), 0)
    sel = jobs if not status or not status.strip() else jobs.filter(F.col("status") == status)
    w = Window.partitionBy("tenant_id").orderBy(*newest_first())
    totals = sel.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("total"))
    ranked = sel.withColumn("pos", F.row_number().over(w))
    page = ranked.filter(F.col("pos") <= offset + limit).filter(F.col("pos") > offset)
    return page.join(totals, "tenant_id").select(
        "tenant_id", F.col("pos").cast("bigint"), "job_id", "status", "period_month", "created_at", "total"
    )


def job_latest_artifact(jobs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Newest artifact of each kind per job, with the number of artifacts of that kind."""
    g = artifacts.groupBy("job_id", "kind").agg(
        F.max_by(F.struct("artifact_id", "file_path"), F.struct("created_at", "artifact_id")).alias("_a"),
        F.count(F.lit(1)).alias("n_artifacts"),
    )
    return g.join(jobs.select("job_id", "tenant_id", "status"), "job_id").select(
        "job_id", "kind", "tenant_id", "status", F.col("_a.artifact_id").alias("artifact_id"),
        F.col("_a.file_path").alias("file_path"), "n_artifacts",
    )


def job_counts(tenants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per tenant: jobs by status, months with a snapshot and the latest job time."""
    p = with_period(jobs)
    g = p.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(F.col("status") == SUCCEEDED).alias("n_succeeded"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
        F.count_if(F.col("status").isin(*PENDING)).alias("n_pending"),
        F.count_distinct(F.when(F.col("status") == SUCCEEDED, F.col("period"))).alias("n_snapshots"),
        F.max("created_at").alias("last_job_at"),
    )
    counts = ["n_jobs", "n_succeeded", "n_failed", "n_pending", "n_snapshots"]
    return tenants.select("tenant_id").join(g, "tenant_id", "left").select(
        "tenant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "last_job_at"
    )


def chosen_jobs(jobs: DataFrame) -> DataFrame:
    """The job each (tenant, period) snapshot comes from: its newest succeeded job."""
    ok = with_period(jobs).filter(F.col("status") == SUCCEEDED)
    g = ok.groupBy("tenant_id", "period").agg(
        F.max_by("job_id", F.struct("created_at", "job_id")).alias("job_id")
    )
    return g.select("tenant_id", "period", "job_id")


def served_jobs(jobs: DataFrame, tenant: int | None = None, month: str | None = None, job_id: int | None = None) -> DataFrame:
    """The succeeded jobs whose results a dashboard shows: one job, each tenant's for a month, or each tenant's newest.

    With a tenant only its own jobs count. ``month`` is a first-of-month date.
    """
    if job_id is not None:
        served = jobs.filter((F.col("status") == SUCCEEDED) & (F.col("job_id") == job_id))
    else:
        newest = latest_job(jobs)
        served = newest.filter(F.col("period_month").isNull() if month is None else F.col("period_month") == F.lit(month).cast("date"))
    return (served if tenant is None else served.filter(F.col("tenant_id") == tenant)).select("job_id")
