"""Typed rows and quarantined sheets, read back from the tables. The sheets are made up."""

from __future__ import annotations

import os

from cuadra.sources import grids as G
from cuadra.sources import sheet_store

HEADER = ["Cliente", "Unidad", "Servicio", "Grupo", G.QTY_COLUMN, "TIPO DE PLANILLA", "Nombre Cliente", "Nombre Unidad", "Nombre Servicio",
          "Nombre Grupo", "ZONA", "MACROZONA", "LÍDER ZONAL", "JEFE", "GERENTE", "SECTOR"]


def sheet(file_id, side, rows, job_id=1):
    return [(file_id * 100 + i, file_id, job_id, side, "S", i, cells) for i, cells in enumerate(rows)]


def files(folder) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


def test_sheets_are_taken_in_once(spark, tmp_path):
    folder = str(tmp_path / "sheets")
    data = ["C1", "U1", "S1", "G", "2.5"]
    twice = [c for c in HEADER if c != "GERENTE"][:-1] + ["gerencia", "GERENCIA "]  # both fit the alias; SECTOR is missing
    first = [*sheet(1, "planned", [["title"], twice, data]), *sheet(2, "actual", [["title"]]), *sheet(3, "planned", [["a"], ["b"]], 2)]
    frame = lambda rows: spark.createDataFrame(rows, G.GRID_SCHEMA)
    sheet_store.ingest_sheets(frame(first), folder)
    found = {r.file_id: r for r in sheet_store.quarantine(spark, folder).collect()}
    assert {i: (r.reason, r.missing, r.n_rows, r.corrected_by) for i, r in found.items()} == {
        1: ("missing_columns", ["SECTOR"], 3, None), 2: ("empty", [], 1, None), 3: ("header_not_found", [], 2, None)}
    assert found[1].found[-2:] == ["gerencia", "GERENTE"] and found[3].found == []
    assert sorted(tuple(r) for r in sheet_store.quarantined_rows(spark, folder).collect()) == sorted(first)

    written = files(folder)
    sheet_store.ingest_sheets(frame(first[::-1]), folder)
    assert files(folder) == written

    later = [*sheet(5, "planned", [["title"], HEADER, data, [*data[:4], None]]), *sheet(7, "planned", [HEADER, data]),
             *sheet(6, "actual", [["title"], ["ESTADO", "COD CLIENTE"], ["ACTIVO", "C1"]])]
    sheet_store.ingest_sheets(frame([*first, *later]), folder)
    assert {r.file_id: r.corrected_by for r in sheet_store.quarantine(spark, folder).collect()} == {1: 5, 2: 6, 3: None}
    planned = sheet_store.ingested_rows(spark, folder, "planned").orderBy("file_id", "row_no").collect()
    assert [(r.file_id, r.row_no, r.cliente, r.required_qty) for r in planned] == [(5, 2, "C1", 2.5), (5, 3, "C1", None), (7, 1, "C1", 2.5)]
    assert [(r.estado, r.cod_cliente, r.sector) for r in sheet_store.ingested_rows(spark, folder, "actual").collect()] == [("ACTIVO", "C1", None)]
