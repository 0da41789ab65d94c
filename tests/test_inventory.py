"""Raw sheet reading, tolerant typing, run comparison and small helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuadra.functions.text import client_or_group
from cuadra.operators import compare, dashboard
from cuadra.sources import grids as G
from cuadra.sources import raw


def test_csv_grid_numbers_rows_in_file_order(spark, tmp_path):
    # A made-up planned sheet: two title rows, header on row 2, one bad quantity.
    lines = ["SERVICIO VIVO,,", "generado,,", "Cliente,Unidad,Servicio,Grupo,Q PER FACTOR REQUERIDO,TIPO DE PLANILLA,"
             "Nombre Cliente,Nombre Unidad,Nombre Servicio,Nombre Grupo,ZONA,MACROZONA,LIDER ZONAL,JEFE,GERENTE,SECTOR"]
    lines += [f"C{i},U,S,G,{i / 4},T,n,u,s,g,z,m,l,j,ge,se" for i in range(2000)]
    path = tmp_path / "sv.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # several splits per file
    try:
        grid = raw.read_csv_grid(spark, str(path), side="planned", job_id=9)
        rows = {r["row_no"]: r["cells"] for r in grid.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == list(range(len(lines)))
    assert rows[0] == ["SERVICIO VIVO"] and rows[2][0] == "Cliente" and rows[2002][0] == "C1999"
    headers = {r["file_id"]: r for r in G.header_rows(grid).collect()}
    (h,) = headers.values()
    assert h["header_row"] == 2 and h["ok"]
    assert raw.data_rows(grid, 2).count() == 2000
    assert raw.data_rows(grid, mode=raw.HEADER_SKIP_AFTER, skip=2).count() == 2000


def test_tolerant_cast_keeps_columns_that_fail(spark):
    df = spark.createDataFrame([("1.5", "2", None), ("N/A", "3", "4")], "a string, b string, c string")
    out, cast = raw.tolerant_cast(df, {"a": "double", "b": "int", "c": "int", "missing": "int"})
    assert cast == {"a": False, "b": True, "c": True}
    assert dict(out.dtypes) == {"a": "string", "b": "int", "c": "int"}


def test_row_and_key_diff(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "w"), (None, "z")], "k int, v string")
    diff = sorted((r["k"], r["v"], r["side"]) for r in compare.row_diff(a, b).collect())
    assert diff == [(1, "x", "only_left"), (2, "y", "only_left"), (3, "w", "only_right")]
    keys = sorted((r["k"], r["side"]) for r in compare.key_diff(a, b, ["k"]).collect())
    assert keys == [(1, "only_left"), (3, "only_right")]
    assert compare.frames_equal(a, a) and not compare.frames_equal(a, b)


def test_literal_search_and_snapshot_choice(spark):
    clients = spark.createDataFrame(
        [(1, "S.A.C", "x", 1, 1.0, 0.0, 1), (1, "SXA", "y", 1, 1.0, 0.0, 1), (1, None, "(NULL) name", 1, 1.0, 0.0, 1)],
        "job_id long, cliente_final string, nombre string, pa long, sv double, diferencia double, servicios long")
    lit = {r["cliente_final"] for r in dashboard.search_entity(clients, "s.a", literal=True).collect()}
    rx = {r["cliente_final"] for r in dashboard.search_entity(clients, "s.a").collect()}
    assert lit == {"S.A.C"} and rx == {"S.A.C", "SXA"}
    assert {r["nombre"] for r in dashboard.search_entity(clients, "(null)", literal=True).collect()} == {"(NULL) name"}
    with pytest.raises(ValueError):
        dashboard.search_entity(clients, "(null")
    assert dashboard.use_snapshot(dashboard.Filters({"sector": " "}), True)
    assert not dashboard.use_snapshot(dashboard.Filters({"sector": "X"}), True)
    assert not dashboard.use_snapshot(dashboard.Filters(), False)


def test_client_placeholder(spark):
    df = spark.createDataFrame([("A", "G"), ("", "G"), (None, None), ("", "")], "c string, g string")
    got = [r[0] for r in df.select(client_or_group("c", "g", "SIN CLIENTE")).collect()]
    assert got == ["A", "G", "SIN CLIENTE", "SIN CLIENTE"]
    assert [r[0] for r in df.select(client_or_group("c", "g")).collect()] == ["A", "G", None, ""]
    assert df.select(F.lit(1)).count() == 4


def test_wide_sheets_keep_every_cell(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("title\n" + ",".join(map(str, range(300))) + "\n")
    cells = [r.cells for r in raw.read_csv_grid(spark, str(tmp_path / "wide.csv"), "actual").orderBy("row_no").collect()]
    assert cells == [["title"], [str(i) for i in range(300)]]
