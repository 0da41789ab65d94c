"""Streaming jobs equal their batch twins and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from cuadra.plans import analysis_job as aj
from cuadra.sources import grids as G
from cuadra.streaming import access_streams, incremental
from rows import JOBS_SCHEMA


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_stream_equals_batch(spark, sf0001, tmp_path):
    folder = incremental.run_incremental_stream(spark, sf0001, str(tmp_path / "inc"))
    incremental.run_incremental_stream(spark, sf0001, folder)
    got = spark.read.parquet(os.path.join(folder, "outcomes")).withColumn("job_id", F.col("job_id").cast("bigint"))
    want = incremental.batch_outcomes(spark, sf0001)
    cols = incremental.OUTCOME_COLUMNS
    assert _rows(got.select(*cols), cols) == _rows(want, cols)


def test_snapshot_upsert_is_order_and_batch_independent(spark, sf0001, tmp_path):
    from cuadra.plans.periods import chosen_merged_input
    from cuadra.sources.tables import read_table
    jobs = read_table(spark, sf0001, "analysis_jobs")
    cands = aj.snapshot_candidates(jobs, chosen_merged_input(spark, sf0001)).cache()
    one = aj.upsert_snapshots(spark, cands, str(tmp_path / "one"))
    table = str(tmp_path / "batches")
    ids = sorted(r["job_id"] for r in cands.select("job_id").collect())
    for chunk in (ids[1::2], ids[0::2], ids):  # newest-last and repeated batches
        aj.upsert_snapshots(spark, cands.filter(F.col("job_id").isin(chunk)), table)
    cols = ["tenant_id", "period", "job_id", "total_personal_asignado", "total_servicios"]
    a = _rows(one.select(*cols).withColumn("tenant_id", F.col("tenant_id").cast("bigint")), cols)
    b = _rows(spark.read.parquet(table).select(*cols).withColumn("tenant_id", F.col("tenant_id").cast("bigint")),
              cols)
    assert a == b
    assert len(a) == len({(t, p) for t, p, *_ in a})


def test_reconcile_job_fails_listing_missing_columns(spark, sf0001, tmp_path):
    from cuadra.sources.tables import read_table
    staff = read_table(spark, sf0001, "assigned_staff").drop("cod_unid")
    try:
        aj.require_columns(staff, aj.REQUIRED_ACTUAL, "assigned_staff")
    except aj.MissingColumnsError as exc:
        assert exc.missing == ["cod_unid"] and "row_id" in exc.found
    else:
        raise AssertionError("missing column not reported")


def _in_files(df, folder, parts):
    """The table's rows in file order as several files, which arrive one by one."""
    for i, rows in enumerate(parts):
        rows.coalesce(1).write.parquet(str(folder / f"part-{i}"))
    target = folder / "table.parquet"
    target.mkdir()
    for i in range(len(parts)):
        (written,) = (folder / f"part-{i}").glob("part-*.parquet")
        (target / f"{i}.parquet").write_bytes(written.read_bytes())
        os.utime(target / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return target


def test_completed_windows_are_appended_once(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "access_log.parquet"))
    edges = log.approxQuantile("request_id", [0.3, 0.7], 0.0)
    parts = [log.where(F.col("request_id") <= edges[0]), log.where(F.col("request_id").between(edges[0] + 1, edges[1])), log.where(F.col("request_id") > edges[1])]
    base = tmp_path / "base"
    base.mkdir()
    _in_files(log, base, parts).rename(base / "access_log.parquet")
    table = access_streams.run_rate_limit_stream(spark, str(base), str(tmp_path / "limits"), 1)
    cols = ["class", "client_ip", "window_start", "n"]
    done = _rows(spark.read.schema(access_streams.VIOLATIONS).parquet(f"{tmp_path}/limits/completed"), cols)
    until = log.agg(F.max("logged_at") - F.expr("interval 10 minutes")).first()[0]
    assert done == _rows(access_streams.read_violations(spark, table).where(F.col("window_end") <= F.lit(until)), cols) and done


def test_job_that_fails_later_gives_back_its_snapshot(spark, tmp_path):
    header = [n for n, _ in G.PLANNED_REQUIRED]
    good = {"actual": [["title"], ["COD CLIENTE", "COD UNID", "COD SERVICIO", "ESTADO"], ["C", "U", "S", "ACTIVO"]],
            "planned": [header, ["C", "U", "S", "G", "2"]]}

    def sheets(job, file_id, content):
        return [(file_id * 100 + i, file_id + (side == "planned"), job, side, "S", i, cells) for side, rows in content.items() for i, cells in enumerate(rows, 10 * (side == "planned")) for i in [i % 10]]

    month, at = dt.date(2025, 5, 1), dt.datetime(2025, 5, 2)
    jobs = spark.createDataFrame([(j, 1, month, "queued", "api", at + dt.timedelta(hours=j), at, None, "", "a", "p") for j in (1, 2)], JOBS_SCHEMA)
    number = lambda rows, start: [(start + i, *r[1:]) for i, r in enumerate(rows)]
    frame = lambda rows: spark.createDataFrame(rows, G.GRID_SCHEMA)
    first, second = number(sheets(1, 10, good), 0), number(sheets(2, 20, good), 100)
    folder = str(tmp_path / "run")
    incremental.process_jobs(spark, frame(first + second), jobs, folder, 0)
    assert [r.job_id for r in incremental.current_snapshots(spark, folder).collect()] == [2]
    broken = number(sheets(2, 30, {"planned": [["nothing"]]}), 200)
    incremental.process_jobs(spark, frame(second + broken), jobs, folder, 1)
    assert [r.job_id for r in incremental.current_snapshots(spark, folder).collect()] == [1]
    assert {r.job_id for r in incremental.current_results(spark, folder, "merged").collect()} == {1}


def test_sheets_of_one_side_may_arrive_first(spark, sf0001, tmp_path):
    grids = spark.read.parquet(os.path.join(sf0001, "upload_grids.parquet"))
    base = tmp_path / "base"
    base.mkdir()
    _in_files(grids, base, [grids.where("side = 'planned'"), grids.where("side = 'actual'")]).rename(base / "upload_grids.parquet")
    os.symlink(os.path.join(sf0001, "analysis_jobs.parquet"), base / "analysis_jobs.parquet")
    folder = incremental.run_incremental_stream(spark, str(base), str(tmp_path / "run"), 1)
    got = spark.read.parquet(os.path.join(folder, "outcomes")).withColumn("job_id", F.col("job_id").cast("bigint"))
    cols = incremental.OUTCOME_COLUMNS
    assert _rows(got, cols) == _rows(incremental.batch_outcomes(spark, sf0001), cols)


def test_rerun_replaces_a_jobs_snapshot(spark, tmp_path):
    schema = "tenant_id bigint, period date, job_id bigint, job_created_at timestamp, total_servicios bigint"
    row = lambda n: spark.sql("select 1L, date'2024-05-01', 7L, timestamp'2024-05-02', 0L").toDF(*[c.split()[0] for c in schema.split(", ")]).withColumn("total_servicios", F.lit(n).cast("bigint"))
    for n in (10, 40, 20):
        out = aj.upsert_snapshots(spark, row(n), str(tmp_path / "t"))
        assert [r.total_servicios for r in out.collect()] == [n]


def test_report_of_a_rerun_has_no_old_sheets(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "job_id bigint, x string")
    manifest = lambda r: sorted((m.job_id, m.sheet, m.rows) for m in r.collect())
    first = aj.write_report({"all": rows, "second": rows.where("job_id = 2")}, str(tmp_path / "r"))
    assert manifest(first) == [(1, "all", 2), (2, "all", 1), (2, "second", 1)]
    again = aj.write_report({"all": rows.where("job_id = 1"), "second": rows.limit(0)}, str(tmp_path / "r"))
    assert manifest(again) == [(1, "all", 2)]
    assert sorted(r.x for r in spark.read.parquet(again.first().path).collect()) == ["a", "b"]


def test_report_has_one_file_for_each_sheet_of_a_job(spark, tmp_path):
    rows = spark.range(40).selectExpr("id % 2 as job_id", "id as x").repartition(8)
    manifest = aj.write_report({"all": rows}, str(tmp_path / "r")).collect()
    assert [len(spark.read.parquet(m.path).inputFiles()) for m in manifest] == [1, 1]
