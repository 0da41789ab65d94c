"""Sheet ingestion from raw cell grids made up for the test."""

from __future__ import annotations

import pytest

from cuadra.sources import grids as G


def _grid(spark, file_id, job_id, side, rows):
    data = [(file_id * 100 + i, file_id, job_id, side, "S", i, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, G.GRID_SCHEMA)


@pytest.fixture(scope="module")
def grids(spark):
    planned_header = ["ITEM", "Cliente", "Unidad", "Servicio", "Nombre Servicio", "Grupo", "Q PER FACTOR REQUERIDO",
                      "Compañía", "Nombre Cliente", "Nombre Unidad", "Zona", "Macrozona", "Nombre Grupo",
                      "LIDER ZONAL", "GERENCIA", "JEFATURA", "SECTOR", "", "SECTOR", "Estado"]
    planned = _grid(spark, 1, 100, "planned", [
        ["SERVICIO VIVO"], ["generado", None], planned_header,
        ["1", "C1", "U1", "S1", "n", "G", "1.5", "T", "nc", "nu", "Z", "M", "NG", "L", "GE", "J", "SEC", None, "X",
         "Aprobado"],
        ["2", "C2", "U2", "S2", "n", "G", "2"],
    ])
    bad_qty = _grid(spark, 2, 101, "planned", [["t"], ["x"], planned_header,
                                                ["1", "C", "U", "S", "n", "G", "N/A"], ["2", "C", "U", "S", "n", "G", "1"]])
    no_header = _grid(spark, 3, 102, "planned", [["t"]] + [["junk", str(i)] for i in range(20)])
    missing = _grid(spark, 4, 103, "planned", [["t"], ["x"], planned_header[:12]])
    actual_header = ["ITEM", "ESTADO", "COD CLIENTE", "COD UNID", "COD SERVICIO", "COD GRUPO", "TIPO DE COMPAÑÍA",
                     "CLIENTE", "UNIDAD", "TIPO DE SERVCIO", "GRUPO", "LIDER ZONAL / COORDINADOR",
                     "JEFE DE OPERACIONES", "GERENTE REGIONAL", "SECTOR", "DEPARTAMENTO"]
    actual = _grid(spark, 5, 100, "actual", [["PERSONAL"], actual_header, ["1", "ACTIVO", "C1", "U1", "S1"]])
    empty = _grid(spark, 6, 104, "actual", [["only title"]])
    return planned.unionByName(bad_qty).unionByName(no_header).unionByName(missing).unionByName(actual) \
        .unionByName(empty)


def test_header_rows(grids):
    got = {r["file_id"]: (r["header_row"], r["score"], r["ok"]) for r in G.header_rows(grids).collect()}
    assert got[1] == (2, 16, True)
    assert got[3][2] is False
    assert got[4][0] == 2 and got[4][1] == 11


def test_column_names(grids):
    names = {(r["file_id"], r["pos"]): (r["unique_name"], r["canonical"]) for r in G.column_names(grids).collect()}
    assert names[(1, 6)] == ("Q PER FACTOR REQUERIDO", G.QTY_COLUMN)
    assert names[(1, 7)] == ("Compañía", "TIPO DE PLANILLA")
    assert names[(1, 13)] == ("LIDER ZONAL", "LÍDER ZONAL")
    assert names[(1, 14)] == ("GERENCIA", "GERENTE")
    assert names[(1, 17)] == ("_col_17", "_col_17")
    assert names[(1, 18)] == ("SECTOR_1", "SECTOR_1")
    assert names[(5, 6)] == ("TIPO DE COMPAÑÍA", "TIPO DE COMPAÑÍA")


def test_validation_and_ingestion(grids):
    report = {r["file_id"]: r for r in G.validation_report(grids).collect()}
    assert report[1]["ok"] and report[1]["qty_numeric"] and report[1]["missing"] == []
    assert report[2]["ok"] and report[2]["qty_numeric"] is False
    assert report[3]["reason"] == "header_not_found"
    assert report[4]["reason"] == "missing_columns" and "SECTOR" in report[4]["missing"]
    assert report[5]["ok"] and report[6]["reason"] == "empty"
    headers = G.header_rows(grids)
    names = G.column_names(grids, headers)
    rep = G.validation_report(grids, headers, names)
    planned = {(r["file_id"], r["row_no"]): r for r in G.ingest_planned(grids, rep, headers, names).collect()}
    assert planned[(1, 3)]["required_qty"] == 1.5 and planned[(1, 3)]["estado"] == "Aprobado"
    assert planned[(1, 3)]["tipo_planilla"] == "T" and planned[(1, 3)]["sector"] == "SEC"
    assert planned[(1, 4)]["zona"] is None and planned[(1, 4)]["required_qty"] == 2.0
    assert planned[(2, 3)]["required_qty"] is None and planned[(2, 3)]["required_qty_text"] == "N/A"
    assert all(k[0] in (1, 2) for k in planned)
    actual = G.ingest_actual(grids, rep, names).collect()
    assert [(r["file_id"], r["row_no"], r["cod_cliente"], r["departamento"]) for r in actual] == [(5, 2, "C1", None)]


def test_header_names_need_no_python_workers(spark):
    assert "ExistingRDD" not in G._candidates(spark)._jdf.queryExecution().executedPlan().toString()
