"""What lasts over months: sites that stay short of staff, and past snapshots.

Windows here run over the months of one site or the jobs of one tenant's
month, never over data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.jobs import SUCCEEDED, chosen_jobs, with_period


def persistent_shortages(jobs: DataFrame, coalesced: DataFrame, least: int = 2) -> DataFrame:
    """Runs of ``least`` or more consecutive months in which a client's unit had less staff than planned."""
    chosen = chosen_jobs(jobs)
    sites = coalesced.join(chosen, "job_id").groupBy("tenant_id", "period", "cliente", "unidad").agg(
        F.round(F.sum("personal_estimado") - F.sum("personal_real"), 2).alias("gap"))
    site = ["tenant_id", "cliente", "unidad"]
    month = F.year("period") * 12 + F.month("period")
    # Month number minus position is the same throughout an unbroken run of months.
    short = sites.where("gap > 0").withColumn("run", month - F.row_number().over(Window.partitionBy(*site).orderBy("period")))
    runs = short.groupBy(*site, "run").agg(
        F.min("period").alias("first_month"), F.max("period").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.round(F.sum("gap"), 2).alias("shortfall"), F.min_by("period", F.struct(-F.col("gap"), "period")).alias("worst_month"),
    )
    latest = chosen.groupBy("tenant_id").agg(F.max("period").alias("latest"))
    return runs.where(F.col("months") >= least).join(latest, "tenant_id").select(
        *site, "first_month", "last_month", "months", "shortfall", "worst_month",
        (F.col("last_month") == F.col("latest")).alias("ongoing"),
    )


def snapshot_succession(jobs: DataFrame) -> DataFrame:
    """Every job that was its tenant's snapshot of a month, in order, with its successor.

    A job becomes the snapshot when it finishes, unless a newer job (created
    later) has finished by then.
    """
    month = Window.partitionBy("tenant_id", "period").orderBy("updated_at")
    age = F.struct("created_at", "job_id")
    # The default frame of an ordered window includes jobs that finish at the same instant.
    done = with_period(jobs).where(F.col("status") == SUCCEEDED).withColumn("newest", F.max(age).over(month))
    chosen = done.where(F.col("newest.job_id") == F.col("job_id"))
    return chosen.select(
        "tenant_id", "period", "job_id", F.row_number().over(month).alias("seq"), F.col("updated_at").alias("chosen_at"),
        F.lead("updated_at").over(month).alias("replaced_at"), F.lead("job_id").over(month).alias("replaced_by"),
    )
