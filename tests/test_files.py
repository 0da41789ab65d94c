"""Upload safety checks on file records made up for the test."""

from __future__ import annotations

import datetime as dt

from cuadra.sources import files

XLSX = bytes.fromhex("504B0304") + b"rest"
XLS = bytes.fromhex("D0CF11E0A1B11AE1") + b"rest"


def test_manifest_audit_first_failure(spark):
    when = dt.datetime(2025, 1, 1)
    rows = [
        (1, 1, "actual", "ok.xlsx", "t", 10, XLSX, when),
        (2, 1, "actual", "..\\evil.xlsx", "t", 10, XLSX, when),
        (3, 1, "actual", "con.xlsx", "t", 10, XLSX, when),
        (4, 1, "actual", "data.xlsx.exe", "t", 10, XLSX, when),
        (5, 1, "actual", "big.xls", "t", 60 * 1024 * 1024, XLS, when),
        (6, 1, "actual", "zero.xlsx", "t", 0, b"", when),
        (7, 1, "actual", "mismatch.xls", "t", 10, XLSX, when),
        (8, 1, "actual", "script.xlsx", "t", 10, XLSX + b"<SCRIPT>", when),
        (9, None, "actual", "a" * 300 + ".xlsx", "t", 10, XLSX, when),
        (10, 1, "actual", "ctl\x07.xls", "t", 10, XLS, when),
        (11, 1, "actual", "OK.XLS", "t", 10, XLS, when),
    ]
    schema = ("file_id bigint, job_id bigint, side string, original_name string, content_type string, "
              "size_bytes bigint, head binary, uploaded_at timestamp")
    got = {r["file_id"]: r["reason"] for r in files.manifest_audit(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: None, 2: "name", 3: "name", 4: "extension", 5: "size", 6: "size", 7: "signature",
                   8: "content", 9: "name", 10: "name", 11: None}


def test_text_file_sanity(spark):
    rows = [(1, "a.csv", b"id,name\n1,x"), (2, "b.CSV", b"just words"), (3, "c.csv", b"a;b\n<?php x"),
            (4, "d.csv", "a\tb ñ".encode("latin-1")), (5, "e.xlsx", b"a,b")]
    df = spark.createDataFrame(rows, "file_id bigint, original_name string, head binary")
    got = {r["file_id"]: (r["ok"], r["reason"]) for r in files.text_file_sanity(df).collect()}
    assert got == {1: (True, None), 2: (False, "not_table"), 3: (False, "unsafe"), 4: (True, None)}
