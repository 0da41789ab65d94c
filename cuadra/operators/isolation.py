"""Audit of tenant isolation from the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import strip_ws
from cuadra.operators.access import unique_requests

JOB_PATH = r"^/api/v1/jobs/([0-9]+)/"


def cross_tenant_access(log: DataFrame, jobs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Users who requested jobs of a tenant other than the one they acted for, with how many requests were answered.

    The acting tenant is the one that the request's tenant header names; ids
    count only as written in plain digits. Requests without a user form groups
    of their own.
    """
    text = lambda c: F.col(c).cast("string")
    requests = unique_requests(log).select(
        "user_id", "status_code", "ts", F.regexp_extract("path", JOB_PATH, 1).alias("job"), strip_ws("tenant_header").alias("acting"))
    asked = requests.where("job <> ''").join(jobs.select(text("job_id").alias("job"), F.col("tenant_id").alias("job_tenant")), "job")
    asked = asked.join(tenants.select(text("tenant_id").alias("acting"), F.col("tenant_id").alias("acting_tenant")), "acting")
    return asked.where("acting_tenant <> job_tenant").groupBy("user_id", "acting_tenant", "job_tenant").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("status_code") < 400).alias("n_answered"),
        F.count_distinct("job").alias("n_jobs"), F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
