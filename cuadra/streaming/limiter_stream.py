"""The application's rate limiter, run continuously over the arriving access log.

Files arrive in order of arrival time, and rows that took longer than the
lateness bound are ignored. So once a batch has brought rows up to some arrival
time, no request older than that time less the bound can still come: this mark
splits the requests into those that the limiter can take in order of their
own time, and those that wait for the next batch.

Each batch writes folders of its own, ``batch_id=<n>``: finished blocks, the
limiter's state of each address that still has one, waiting requests and, last,
the mark. It starts from the newest earlier batch, so a retry after a stop
repeats the same step, and a finished block is written once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value
from cuadra.operators.access import classify, unique_requests
from cuadra.session import materialize
from cuadra.streaming.access_streams import LATENESS_BOUND_S, on_time, run_batches
from cuadra.streaming.sources import read_stream, run_folder

KEY = ["class", "client_ip", "limit", "window_us", "block_us"]
REQUESTS = "class string, client_ip string, limit bigint, window_us bigint, block_us bigint, request_id bigint, ts_us bigint"
STATES = "class string, client_ip string, limit bigint, window_us bigint, block_us bigint, count bigint, start_us bigint, blocked_at bigint, blocked_until bigint, n_rejected bigint"
END = 1 << 62


def replay(batches: Iterator[pd.DataFrame], mark: int) -> Iterator[pd.DataFrame]:
    """Runs the limiter over requests in order, each address after its earlier state.

    Returns blocks that ended before the mark (``finished``), and the state of
    addresses where it can still matter for later requests. Only one
    address's state is held, never its requests.
    """
    key, count, start, block, out = None, 0, None, None, []

    def finish() -> None:
        """Hands over the address: its block if that is over, and its state unless a later request resets it."""
        nonlocal block
        if block and block[1] <= mark:
            out.append((*key, count, start, *block, True))
            block = None
        if block or (start is not None and mark - start <= key[3]):
            out.append((*key, count, start, *(block or (None, None, None)), False))

    def frame() -> pd.DataFrame:
        rows = pd.DataFrame(out, columns=[*KEY, "count", "start_us", "blocked_at", "blocked_until", "n_rejected", "finished"])
        out.clear()
        return rows.astype({c: "Int64" for c in ("start_us", "blocked_at", "blocked_until", "n_rejected")})

    for rows in batches:
        columns = [rows[c].astype(object).where(rows[c].notna(), None).tolist() for c in (*KEY, "ts_us", "count", "start_us", "blocked_at", "blocked_until", "n_rejected")]
        for *own, t, held, held_start, at, until, rejected in zip(*columns):
            if own != key:
                if key:
                    finish()
                key, count, start, block = own, 0, None, None
            if t is None:  # the state after earlier batches
                count, start, block = int(held), None if held_start is None else int(held_start), None if at is None else [int(at), int(until), int(rejected)]
                continue
            if block and t < block[1]:
                block[2] += 1
                continue
            if block:
                out.append((*key, count, start, *block, True))
                block = None
            if start is None or t - start > own[3]:
                count, start = 0, t
            count += 1
            if count > own[2]:
                block = [t, t + own[4], 1]
        yield frame()
    if key:
        finish()
    yield frame()


def limited(states: DataFrame, requests: DataFrame, mark: int) -> DataFrame:
    """States and blocks after the requests: the columns of STATES, and ``finished``."""
    rows = states.unionByName(requests.select(*KEY, "ts_us", "request_id"), allowMissingColumns=True)
    rows = rows.repartition("class", "client_ip").sortWithinPartitions("class", "client_ip", F.col("ts_us").asc_nulls_first(), "request_id")
    return rows.mapInPandas(lambda batches: replay(batches, mark), f"{STATES}, finished boolean")


def newest_batch(spark: SparkSession, folder: str, before: int) -> tuple[int | None, int]:
    """Number and mark of the newest batch earlier than ``before``."""
    marks = spark.read.schema("mark bigint, batch_id bigint").parquet(f"{folder}/marks").where(F.col("batch_id") < before)
    newest = marks.orderBy(F.desc("batch_id")).first()
    return (newest.batch_id, newest.mark) if newest else (None, -END)


def held(spark: SparkSession, folder: str, table: str, schema: str, batch_id: int | None) -> DataFrame:
    return spark.createDataFrame([], schema) if batch_id is None else spark.read.schema(schema).parquet(f"{folder}/{table}/batch_id={batch_id}")


def run_block_stream(spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Runs the limiter over all files that have arrived; returns the folder of its tables."""
    folder = folder or run_folder(spark, "block-stream", base)
    spark.createDataFrame([], "mark bigint").write.mode("overwrite").parquet(f"{folder}/marks/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")

        before, old_mark = newest_batch(spark, folder, batch_id)
        last = batch.agg(F.unix_micros(F.max("logged_at"))).first()[0]
        mark = max(old_mark, last - LATENESS_BOUND_S * 1_000_000) if last is not None else old_mark
        rows = classify(on_time(batch)).where("class <> 'static'").select(
            "class", "client_ip", F.col("limit").cast("bigint"), (F.col("window_s") * F.lit(1_000_000)).cast("bigint").alias("window_us"),
            (F.col("block_s") * F.lit(1_000_000)).cast("bigint").alias("block_us"), "request_id", F.unix_micros("ts").alias("ts_us"))
        # An on-time request older than the last mark was there before: it is delivered again.
        new = rows.where(F.col("ts_us") >= old_mark).unionByName(held(spark, folder, "waiting", REQUESTS, before))
        new = materialize(new.dropDuplicates(["request_id"]))
        done = materialize(limited(held(spark, folder, "states", STATES, before), new.where(F.col("ts_us") < mark), mark))
        write(done.where("finished").drop("finished"), "blocks")
        write(done.where("not finished").drop("finished"), "states")
        write(new.where(F.col("ts_us") >= mark), "waiting")
        write(spark.createDataFrame([(mark,)], "mark bigint"), "marks")

    run_batches(read_stream(spark, base, "access_log", max_files_per_trigger), folder, write_batch)
    return folder


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All finished blocks, and those that the requests so far leave running."""
    newest, _ = newest_batch(spark, folder, END)
    if newest is None:
        blocks = spark.createDataFrame([], STATES)
    else:
        running = limited(held(spark, folder, "states", STATES, newest), held(spark, folder, "waiting", REQUESTS, newest), END).where("finished")
        finished = spark.read.schema(f"{STATES}, batch_id bigint").parquet(f"{folder}/blocks").where(F.col("batch_id") <= newest)
        blocks = finished.drop("batch_id").unionByName(running.drop("finished"))
    times = [F.timestamp_micros(c).alias(c) for c in ("blocked_at", "blocked_until")]
    return blocks.select("class", "client_ip", *times, "n_rejected")


def rate_limit_block_stream(spark: SparkSession, base: str) -> DataFrame:
    """Blocks that the limiter imposes, found continuously, with a ten-minute lateness bound."""
    return read_blocks(spark, run_block_stream(spark, base))


ship_by_value(__name__)
