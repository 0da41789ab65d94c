"""Continuous access-log jobs: rate-limit violations and audit records.

Both read the access log as a file stream and keep their progress in a
checkpoint, so a stopped job resumes where it left off. What they have
written decides whether a row is new, not a watermark: files may step back in
time, and re-delivered rows never count twice. Tables are partitioned by day,
and each batch reads and writes only the days its rows fall on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.access import audit_rows, classify, rate_limit_windows, unique_requests
from cuadra.sources.tables import read_or_empty
from cuadra.streaming.sources import read_batches, read_stream, run_folder

LATENESS_BOUND_S = 10 * 60


def on_time(log: DataFrame, bound_s: int = LATENESS_BOUND_S) -> DataFrame:
    """Rows that arrived at most ``bound_s`` seconds after their request time."""
    return log.filter((F.unix_micros("logged_at") - F.unix_micros("ts")) <= bound_s * 1_000_000)


def on_days_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``table`` from the days that occur in ``rows``; other days' files are not read."""
    days = [r.day for r in rows.select("day").distinct().collect()]
    return table.where(F.col("day").isin(days)) if days else table.where("false")


def append_new(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Appends the requests that no other batch has written; returns what it wrote.

    A batch owns the folder ``batch_id=<n>``, which a retry overwrites.
    """
    rows = unique_requests(rows).withColumn("day", F.to_date("ts"))
    own = f"{table}/batch_id={batch_id}"
    rows.limit(0).write.mode("overwrite").partitionBy("day").parquet(own)  # the table exists, and a broken attempt's rows are gone
    written = read_batches(rows, table).where(F.col("batch_id") != batch_id)
    fresh = rows.join(on_days_of(written, rows).select("request_id"), "request_id", "left_anti").select(rows.columns)
    fresh.write.mode("overwrite").partitionBy("day").parquet(own)
    return rows.sparkSession.read.schema(rows.schema).parquet(own)


def run_batches(stream: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Process all files that have arrived, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


VIOLATIONS = "class string, client_ip string, window_start timestamp, window_end timestamp, n bigint, limit int, day date"


def run_rate_limit_stream(spark: SparkSession, base: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> str:
    """Process all available access-log files; return the table of violating windows.

    On-time requests are kept by day. After each batch the windows of its
    days are counted anew and replace those days in the table, so a window
    has one row with its count so far, whichever files its rows came in.

    Beside it, ``completed`` takes each violating window once and never changes
    it: as soon as rows have arrived that late that no on-time request of the
    window can follow.
    """
    folder = folder or run_folder(spark, "rate-limit-stream", base)
    table, completed = f"{folder}/violations", f"{folder}/completed"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = classify(on_time(batch)).filter(F.col("class") != "static").select("request_id", "ts", "client_ip", "path")
        fresh = append_new(rows, f"{folder}/requests", batch_id)
        kept = on_days_of(read_batches(fresh, f"{folder}/requests"), fresh)
        windows = rate_limit_windows(kept).withColumn("day", F.to_date("window_start"))
        (windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))

        past = read_or_empty(spark, completed, f"{VIOLATIONS}, batch_id bigint").where(F.col("batch_id") != batch_id)
        last = batch.agg(F.max("logged_at")).first()[0]
        until = F.lit(last).cast("timestamp") - F.expr(f"interval {LATENESS_BOUND_S} seconds")
        over = spark.read.schema(VIOLATIONS).parquet(table).where(F.col("window_end") <= until)
        new = over.join(past.select("class", "client_ip", "window_start"), ["class", "client_ip", "window_start"], "left_anti")
        new.select(*windows.columns).write.mode("overwrite").parquet(f"{completed}/batch_id={batch_id}")

    run_batches(read_stream(spark, base, "access_log", max_files_per_trigger), folder, write_batch)
    return table


def read_violations(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(VIOLATIONS).parquet(table).drop("day")


def rate_limit_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rate-limit violations detected continuously, with a ten-minute lateness bound."""
    return read_violations(spark, run_rate_limit_stream(spark, base))


def run_audit_stream(spark: SparkSession, base: str, folder: str | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    """Append audit records of newly arrived rows to the audit table; return its path."""
    folder = folder or run_folder(spark, "audit-stream", base)
    table = f"{folder}/audit"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(audit_rows(batch), table, batch_id)

    run_batches(read_stream(spark, base, "access_log", max_files_per_trigger), folder, write_batch)
    return table


def audit_log_stream(spark: SparkSession, base: str) -> DataFrame:
    """Audit records produced continuously, exactly once per request."""
    return spark.read.parquet(run_audit_stream(spark, base)).drop("batch_id", "day")
