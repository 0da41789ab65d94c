"""Tables that uploaded sheets are taken into: typed rows, and a quarantine for sheets that fail.

A sheet is judged once. Its rows go to the typed table of its side or, unchanged,
to the quarantine; then one row for it goes to the list of sheets. All sheets of a
call share a batch, which the list names: rows of a call that stopped before it
wrote the list are never read, and the next call takes these sheets in again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuadra.session import materialize
from cuadra.sources import grids as G
from cuadra.sources.tables import read_or_empty

SHEETS = ("batch string, file_id bigint, job_id bigint, side string, reason string, missing array<string>, "
          "found array<string>, n_rows bigint")
GRID = "line_id bigint, file_id bigint, job_id bigint, side string, sheet_name string, row_no int, cells array<string>"
PLANNED_FIELDS = ("estado", "cliente", "unidad", "servicio", "nombre_servicio", "grupo", "required_qty", "required_qty_text",
                  "tipo_planilla", "nombre_cliente", "nombre_unidad", "zona", "macrozona", "nombre_grupo", "lider_zonal",
                  "gerente", "jefe", "sector")
TYPED = {side: "file_id bigint, job_id bigint, row_no int, " + ", ".join(f"{f} {'double' if f == 'required_qty' else 'string'}" for f in fields)
         for side, fields in ((G.ACTUAL_SIDE, [f for _, f in G.ACTUAL_COLUMNS]), (G.PLANNED_SIDE, PLANNED_FIELDS))}


def sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each sheet taken in; ``reason`` is null for those that passed."""
    return read_or_empty(spark, f"{folder}/sheets", SHEETS)


def ingest_sheets(grids: DataFrame, folder: str) -> None:
    """Takes in the sheets of ``grids`` (one row per sheet row) that are not in the tables yet.

    A sheet that lacks required columns fails before any of its rows are
    typed; the list of sheets then holds the missing and the found columns.
    """
    spark = grids.sparkSession
    known = sheets(spark, folder).select("file_id")
    grids = grids.join(known, "file_id", "left_anti").select(*[c.split()[0] for c in GRID.split(", ")])
    headers = materialize(G.header_rows(grids))
    names = materialize(G.column_names(grids, headers))
    report = materialize(G.validation_report(grids, headers, names))
    if report.isEmpty():
        return
    batch = str(uuid.uuid4())

    def write(rows: DataFrame, table: str) -> None:
        rows.write.parquet(f"{folder}/{table}/batch={batch}")

    write(G.ingest_actual(grids, report, names), G.ACTUAL_SIDE)
    write(G.ingest_planned(grids, report, headers, names), G.PLANNED_SIDE)
    write(grids.join(report.where("not ok").select("file_id"), "file_id", "left_semi"), "quarantine")

    columns = names.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("pos", "canonical"))).alias("columns"))
    sizes = grids.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    judged = report.join(columns, "file_id", "left").join(sizes, "file_id")
    none, lacking = F.array().cast("array<string>"), F.col("reason") == "missing_columns"
    judged.select(
        F.lit(batch).alias("batch"), "file_id", "job_id", "side", "reason", F.when(lacking, F.col("missing")).otherwise(none).alias("missing"),
        F.when(lacking, F.col("columns.canonical")).otherwise(none).alias("found"), "n_rows",
    ).coalesce(1).write.mode("append").parquet(f"{folder}/sheets")


def of_listed_batches(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    rows = read_or_empty(spark, f"{folder}/{table}", f"{schema}, batch string")
    return rows.join(F.broadcast(sheets(spark, folder).select("batch").distinct()), "batch", "left_semi").drop("batch")


def ingested_rows(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Typed rows of the side's sheets that passed."""
    return of_listed_batches(spark, folder, side, TYPED[side])


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of failed sheets as they were uploaded."""
    return of_listed_batches(spark, folder, "quarantine", GRID)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sheets with their reason, and the next sheet of the same job and side that passed (``corrected_by``)."""
    later = Window.partitionBy("job_id", "side").orderBy("file_id").rowsBetween(1, Window.unboundedFollowing)
    corrected = F.min(F.when(F.col("reason").isNull(), F.col("file_id"))).over(later)
    return sheets(spark, folder).withColumn("corrected_by", corrected).where("reason is not null").drop("batch")
