"""Stored reconciliations: one valid run for each job, renewed only when its input changes.

The store is a folder with

* ``merged/run=<id>/``: merged rows by tenant, month and job, never changed once written;
* ``runs/``: one row for each job of each refresh, with the run's id, the version of
  the input, and the job's figures. A job's newest row names its valid run;
* ``documents/`` and ``sketches/``: dashboard documents of runs and sketches of what they
  staffed, made when they are first asked for.

A refresh writes its row last, in one file: stopped halfway, it leaves the
earlier runs valid, and what it had written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators import breadth, dashboard, merge, metrics, rollups, sides
from cuadra.operators import jobs as J
from cuadra.session import materialize
from cuadra.sources.tables import read_or_empty

RUNNABLE_STATUSES = ("succeeded", "running")
SUMMARY = {"n_keys": "bigint", "total_real": "bigint", "total_estimado": "double", "coincidencias": "bigint"}
FIGURES = {c: "double" if c.startswith(("cobertura", "diferencia")) or c == "total_servicio_vivo" else "bigint" for c in rollups.KPI_NAMES}
RUNS = "refresh int, run string, job_id bigint, tenant_id bigint, period date, version string, " + ", ".join(
    f"{c} {t}" for c, t in SUMMARY.items()) + ", figures struct<" + ", ".join(f"{c}: {t}" for c, t in FIGURES.items()) + ">"


def runnable_jobs(jobs: DataFrame) -> DataFrame:
    return J.with_period(jobs).filter(F.col("status").isin(*RUNNABLE_STATUSES)).select("job_id", "tenant_id", "period", "created_at")


def row_digest(df: DataFrame) -> Column:
    """A hash of the whole row that tells nulls in different columns apart."""
    columns = [F.col(c) for c in sorted(df.columns)]
    return F.xxhash64(*columns, F.concat(*[c.isNull().cast("int").cast("string") for c in columns]))


def input_versions(staff: DataFrame, planned: DataFrame) -> DataFrame:
    """job_id and version: a digest of the job's set of distinct input rows, whatever their order."""
    rows = None
    for side, df in (("actual", staff), ("planned", planned)):
        some = df.select("job_id", F.lit(side).alias("side"), row_digest(df).alias("digest"))
        rows = some if rows is None else rows.union(some)
    rows = rows.distinct().groupBy("job_id")
    mixed = F.xxhash64("digest", "side")
    parts = [F.count("*"), F.sum(mixed.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(mixed))]
    return rows.agg(F.concat_ws(":", *[p.cast("string") for p in parts]).alias("version"))


def valid_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each job's newest run in the store."""
    rows = read_or_empty(spark, f"{root}/runs", RUNS)
    newest = rows.groupBy("job_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "job_id"]), F.struct("refresh", "run")).alias("r"))
    return newest.select("job_id", "r.*")


def merged_of(staff: DataFrame, planned: DataFrame, jobs: DataFrame) -> DataFrame:
    """Merged rows of the given jobs only. Their ids go to the rows, which stay where they are."""
    ids = F.broadcast(jobs.select("job_id"))
    return merge.merged_result(
        sides.side_actual(staff.join(ids, "job_id", "left_semi"), by_key=True),
        sides.side_planned(planned.join(ids, "job_id", "left_semi")))


def job_summaries(run: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per job of ``run``; a job without merged rows gets zeros."""
    sums = merged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("personal_real").alias("total_real"),
        F.round(F.sum("personal_estimado"), 2).alias("total_estimado"),
        F.count_if((F.col("personal_real") > 0) & (F.col("personal_estimado") > 0)).alias("coincidencias"),
    )
    filled = [F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in SUMMARY.items()]
    return run.join(sums, "job_id", "left").select("job_id", "tenant_id", "period", *filled)


def refresh(jobs: DataFrame, staff: DataFrame, planned: DataFrame, root: str) -> DataFrame:
    """Brings the store up to date for the succeeded and running ``jobs``; one row each.

    ``action`` is 'new' for a job without a run, 'changed' where its input rows,
    tenant or month are not those of its run, else 'unchanged'. Only new and
    changed jobs are reconciled; without any, nothing is written. Returns
    job_id, tenant_id, period, action, run and the figures of the valid run.
    """
    spark = jobs.sparkSession
    wanted = runnable_jobs(jobs)
    ids = wanted.select("job_id")
    versions = input_versions(staff.join(ids, "job_id", "left_semi"), planned.join(ids, "job_id", "left_semi"))
    held = valid_runs(spark, root).select("job_id", *[F.col(c).alias(f"held_{c}") for c in ("refresh", "version", "tenant_id", "period")])
    same = (F.col("version") == F.col("held_version")) & (F.col("tenant_id") == F.col("held_tenant_id")) & (F.col("period") == F.col("held_period"))
    action = F.when(F.col("held_version").isNull(), "new").when(same, "unchanged").otherwise("changed")
    plan = wanted.join(versions, "job_id", "left").withColumn("version", F.coalesce("version", F.lit("no rows"))).join(held, "job_id", "left")
    plan = materialize(plan.select("job_id", "tenant_id", "period", "version", "held_refresh", action.alias("action")))

    stale = plan.where("action <> 'unchanged'")
    if not stale.isEmpty():
        last = read_or_empty(spark, f"{root}/runs", RUNS).agg(F.max("refresh")).first()[0] or 0
        run = str(uuid.uuid4())
        rows = merged_of(staff, planned, stale).join(F.broadcast(stale.select("job_id", "tenant_id", "period")), "job_id")
        # One job's rows go to few files, however many tasks the join had; large jobs are still split.
        rows.hint("rebalance", "tenant_id", "period", "job_id").write.partitionBy("tenant_id", "period", "job_id").parquet(f"{root}/merged/run={run}")
        written = read_or_empty(spark, f"{root}/merged/run={run}", rows.schema)
        figures = rollups.kpis(written).select("job_id", F.struct(*[F.col(c).cast(t).alias(c) for c, t in FIGURES.items()]).alias("figures"))
        zeros = F.struct(*[F.lit(0).cast(t).alias(c) for c, t in FIGURES.items()])
        done = job_summaries(stale, written).join(stale.select("job_id", "version"), "job_id").join(figures, "job_id", "left")
        done = done.select(F.lit(last + 1).alias("refresh"), F.lit(run).alias("run"), "job_id", "tenant_id", "period", "version", *SUMMARY, F.coalesce("figures", zeros).alias("figures"))
        done.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    answers = valid_runs(spark, root).select("job_id", "run", *SUMMARY, "figures")
    return plan.select("job_id", "tenant_id", "period", "action").join(answers, "job_id")


def stored_merged(spark: SparkSession, root: str, jobs: DataFrame | None = None) -> DataFrame:
    """Merged rows of the valid runs, with tenant_id and period; of the given jobs only, if any are given.

    Only folders of those runs and jobs are read.
    """
    runs = valid_runs(spark, root).select("run", "job_id")
    runs = runs if jobs is None else runs.join(jobs.select("job_id"), "job_id", "left_semi")
    rows = read_or_empty(spark, f"{root}/merged", merged_schema(spark))
    return rows.join(F.broadcast(runs), ["run", "job_id"], "left_semi").select("tenant_id", "period", *merge.MERGED_COLUMNS)


def merged_schema(spark: SparkSession) -> T.StructType:
    """Columns of the stored merged rows, from the reconciliation of no rows."""
    text = lambda names: ", ".join(f"{n} string" for n in dict.fromkeys(["estado", *names]))
    staff = f"row_id bigint, job_id bigint, row_no int, {text(sides.ACTUAL_TEXT_COLUMNS)}"
    planned = f"row_id bigint, job_id bigint, row_no int, required_qty double, {text(sides.PLANNED_TEXT_COLUMNS)}"
    empty = merge.merged_result(sides.side_actual(spark.createDataFrame([], staff)), sides.side_planned(spark.createDataFrame([], planned)))
    keys = [T.StructField("run", T.StringType()), T.StructField("tenant_id", T.LongType()), T.StructField("period", T.DateType())]
    return T.StructType([*empty.schema.fields, *keys])


def made_once(spark: SparkSession, root: str, table: str, schema: T.StructType, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``make`` gives for each job's valid run, by job_id; kept in ``table`` and made from stored rows only for runs that lack it."""
    path, schema = f"{root}/{table}", T.StructType([T.StructField("run", T.StringType()), *schema.fields])
    runs = materialize(valid_runs(spark, root).where("n_keys > 0").select("run", "job_id"))
    missing = materialize(runs.join(read_or_empty(spark, path, schema), ["run", "job_id"], "left_anti"))
    if not missing.isEmpty():
        made = make(stored_merged(spark, root, missing))  # stored already: each pass reads only the columns it needs
        missing.join(made, "job_id").select(schema.names).write.mode("append").parquet(path)
    return read_or_empty(spark, path, schema).join(runs, ["run", "job_id"], "left_semi").drop("run").dropDuplicates(["job_id"])


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard document of each job's valid run."""
    make = lambda merged: metrics.filtered_document(merged, dashboard.Filters())
    return made_once(spark, root, "documents", make(spark.createDataFrame([], merged_schema(spark))).schema, make)


def stored_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Sketches of the clients, units and services that each job's valid run staffed."""
    schema = breadth.job_sketches(spark.createDataFrame([], merged_schema(spark))).schema
    return made_once(spark, root, "sketches", schema, breadth.job_sketches)
