"""Runnable ingestion queries over uploaded sheet grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources import files as F_
from cuadra.sources import grids as G
from cuadra.sources import sheet_store
from cuadra.sources.tables import read_table
from cuadra.streaming.sources import run_folder


def upload_grids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_grids")


def grid_header_rows(spark: SparkSession, base: str) -> DataFrame:
    """Detected header row of every uploaded planned sheet."""
    return G.header_rows(upload_grids(spark, base))


def grid_column_names(spark: SparkSession, base: str) -> DataFrame:
    """Unique and canonical column names of every sheet's header."""
    return G.column_names(upload_grids(spark, base)).drop("side")


def grid_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether each uploaded sheet can be ingested, and why not."""
    return G.validation_report(upload_grids(spark, base))


def ingest_uploads(spark: SparkSession, base: str) -> str:
    """Takes in all uploaded sheets that are not in the tables yet; returns the tables' folder."""
    folder = run_folder(spark, "sheets", base)
    sheet_store.ingest_sheets(upload_grids(spark, base), folder)
    return folder


def ingest_actual_grid(spark: SparkSession, base: str) -> DataFrame:
    """The actual-staff table after the uploaded sheets were taken in."""
    return sheet_store.ingested_rows(spark, ingest_uploads(spark, base), G.ACTUAL_SIDE)


def ingest_planned_grid(spark: SparkSession, base: str) -> DataFrame:
    """The planned-service table after the uploaded sheets were taken in."""
    return sheet_store.ingested_rows(spark, ingest_uploads(spark, base), G.PLANNED_SIDE)


def grid_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Sheets of all upload attempts that failed validation, with the reason and the attempt that corrected them."""
    folder = run_folder(spark, "attempts", base)
    sheet_store.ingest_sheets(read_table(spark, base, "grid_attempts"), folder)
    return sheet_store.quarantine(spark, folder)


def uploaded_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "uploaded_files")


def file_manifest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Safety audit of every uploaded file, with the first failed check."""
    return F_.manifest_audit(uploaded_files(spark, base))


def text_file_sanity(spark: SparkSession, base: str) -> DataFrame:
    """Table-shape and script-marker check of uploaded comma-separated files."""
    return F_.text_file_sanity(uploaded_files(spark, base))


def upload_intake(spark: SparkSession, base: str) -> DataFrame:
    """Admits uploaded files; rejected ones are also written to a quarantine table with their reason."""
    files = F_.intake(uploaded_files(spark, base), read_table(spark, base, "analysis_jobs"), read_table(spark, base, "tenants"))
    files.where("not valid").write.mode("overwrite").parquet(f"{run_folder(spark, 'quarantine', base)}/files")
    return files
