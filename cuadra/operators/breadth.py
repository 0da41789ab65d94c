"""Distinct clients, units and services over many jobs, from a small sketch of each job.

Distinct counts of jobs cannot be added up, as clients recur from month to month.
Their HyperLogLog sketches can be merged instead: any choice of jobs is
answered from a few kilobytes a job, without reading staff rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"clients": ["cliente_final"], "units": ["cliente_final", "cod_unid"], "services": ["cliente_final", "cod_unid", "servicio_limpio"]}
SIZE = 13  # 2 ** 13 registers, for a standard error of about 1 %


def job_sketches(merged: DataFrame) -> DataFrame:
    """A sketch of each job's staffed clients, units and services; empty ones for a job without staff."""
    staffed = lambda keys: F.when(F.col("personal_real") > 0, F.xxhash64(*keys))
    return merged.groupBy("job_id").agg(*[F.hll_sketch_agg(staffed(keys), SIZE).alias(name) for name, keys in LEVELS.items()])


def _merged_counts(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Counts over the sketches of each group; ``n_jobs`` is the number of jobs with staff."""
    staffed = sketches.where(F.hll_sketch_estimate("services") > 0)
    counts = [F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in LEVELS]
    return staffed.groupBy(*keys).agg(*counts, F.count("*").alias("n_jobs"))


def tenant_breadth(jobs: DataFrame, sketches: DataFrame) -> DataFrame:
    """What each tenant staffed in all its jobs: tenant_id, clients, units, services, n_jobs."""
    return _merged_counts(sketches.join(jobs.select("job_id", "tenant_id").distinct(), "job_id"), ["tenant_id"])


def trailing_breadth(chosen: DataFrame, sketches: DataFrame, months: int = 3) -> DataFrame:
    """What each tenant staffed in a month and those before it, ``months`` in all.

    ``chosen`` has one job (job_id, tenant_id, period) for each month. Returns a row
    for each of these months in whose span anything was staffed.
    """
    wanted = chosen.select("tenant_id", "period")
    later = F.explode(F.sequence(F.col("period"), F.add_months("period", months - 1), F.expr("interval 1 month")))
    spans = sketches.join(chosen.select("job_id", "tenant_id", "period"), "job_id").withColumn("period", later)
    return _merged_counts(spans.join(wanted, ["tenant_id", "period"], "left_semi"), ["tenant_id", "period"])
