"""Side aggregation rules on hand-made rows (statuses, fallbacks, copies, first row)."""

from __future__ import annotations

from cuadra.operators import sides
from rows import actual, planned


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_actual_rules(spark):
    rows = actual(spark, [
        # excluded statuses in mixed case, padding and double spaces
        dict(row_id=1, job_id=1, row_no=1, estado=" activo  - para baja ", cod_cliente="C1", cod_unid="U1",
             cod_servicio="S1"),
        dict(row_id=2, job_id=1, row_no=2, estado="Alta Nueva - Para Baja 2", cod_cliente="C1", cod_unid="U1",
             cod_servicio="S1"),
        dict(row_id=3, job_id=1, row_no=3, estado=None, cod_cliente="C1", cod_unid="U1", cod_servicio="S1"),
        # kept rows, tab and no-break space padding; first row has a null name
        dict(row_id=4, job_id=1, row_no=5, estado="\tACTIVO ", cod_cliente=" c1 ", cod_unid="U1",
             cod_servicio=" s1 ", cliente="second"),
        dict(row_id=5, job_id=1, row_no=4, estado="activo", cod_cliente="C1", cod_unid="U1", cod_servicio="S1",
             cliente=None),
        # a copy of row 4 counts once
        dict(row_id=4, job_id=1, row_no=5, estado="\tACTIVO ", cod_cliente=" c1 ", cod_unid="U1",
             cod_servicio=" s1 ", cliente="second"),
        # client null / '' falls back to group; '-' does not fall back and is dropped
        dict(row_id=6, job_id=1, row_no=6, estado="ACTIVO", cod_cliente=None, cod_grupo="g9", cod_unid="U2",
             cod_servicio="S1"),
        dict(row_id=7, job_id=1, row_no=7, estado="ACTIVO", cod_cliente="", cod_grupo="G9", cod_unid="U2",
             cod_servicio="S1"),
        dict(row_id=8, job_id=1, row_no=8, estado="ACTIVO", cod_cliente="-", cod_grupo="G9", cod_unid="U2",
             cod_servicio="S1"),
        # unit '-' dropped
        dict(row_id=9, job_id=1, row_no=9, estado="ACTIVO", cod_cliente="C1", cod_unid="-", cod_servicio="S1"),
    ])
    got = _by_key(sides.side_actual(rows), ["job_id", "cliente_final", "cod_unid", "servicio_limpio"])
    assert set(got) == {(1, "C1", "U1", "S1"), (1, "G9", "U2", "S1")}
    assert got[(1, "C1", "U1", "S1")]["personal_real"] == 2
    assert got[(1, "C1", "U1", "S1")]["nombre_cliente_pa"] is None  # first row (row_no 4) has no name
    assert got[(1, "G9", "U2", "S1")]["personal_real"] == 2


def test_planned_rules(spark):
    rows = planned(spark, [
        dict(row_id=1, job_id=1, row_no=1, estado=" aprobado ", cliente="C1", unidad="117232.0", servicio="S1",
             required_qty=1.25, zona=" zona a ", tipo_planilla=" raw "),
        dict(row_id=2, job_id=1, row_no=2, estado="APROBADO ", cliente="C1", unidad="117232.0", servicio="S1",
             required_qty=None),
        dict(row_id=3, job_id=1, row_no=3, estado="Rechazado", cliente="C1", unidad="117232.0", servicio="S1",
             required_qty=5.0),
        dict(row_id=4, job_id=1, row_no=4, estado=None, cliente="C1", unidad="117232", servicio="S1",
             required_qty=2.0),
        # planned null for the whole key gives 0; negative values are kept
        dict(row_id=5, job_id=1, row_no=5, estado="Aprobado", cliente="C2", unidad="U", servicio="S",
             required_qty=None),
        dict(row_id=6, job_id=1, row_no=6, estado="Aprobado", cliente="C3", unidad="U", servicio="S",
             required_qty=-0.5),
        # a job without any status keeps all its lines
        dict(row_id=7, job_id=2, row_no=1, estado=None, cliente=None, grupo="G1", unidad="U", servicio="S",
             required_qty=0.25),
        dict(row_id=8, job_id=2, row_no=2, estado=None, cliente="", grupo="G1", unidad="U", servicio="S",
             required_qty=0.5),
    ])
    got = _by_key(sides.side_planned(rows), ["job_id", "cliente_final", "unidad_str", "servicio_limpio"])
    assert set(got) == {(1, "C1", "117232.0", "S1"), (1, "C2", "U", "S"), (1, "C3", "U", "S"), (2, "G1", "U", "S")}
    first = got[(1, "C1", "117232.0", "S1")]
    assert first["personal_estimado"] == 1.25
    assert first["zona_sv"] == "ZONA A" and first["compania_sv"] == " raw "
    assert got[(1, "C2", "U", "S")]["personal_estimado"] == 0.0
    assert got[(1, "C3", "U", "S")]["personal_estimado"] == -0.5
    assert got[(2, "G1", "U", "S")]["personal_estimado"] == 0.75


def test_row_accounting_adds_up(spark, sf0001):
    from cuadra.plans import reconciliation as rec
    acc = rec.side_row_accounting(spark, sf0001).collect()
    side = {r["job_id"]: r["personal_real"] for r in rec.kpis(spark, sf0001).withColumnRenamed(
        "total_personal_asignado", "personal_real").collect()}
    for r in acc:
        assert r["pa_rows"] == r["pa_excluded_status"] + r["pa_invalid_key"] + r["pa_kept"]
        assert r["sv_rows"] == r["sv_not_approved"] + r["sv_invalid_key"] + r["sv_kept"]
        assert r["pa_kept"] == side.get(r["job_id"], 0)


def test_planned_lines_are_shuffled_for_their_keys_only(spark):
    plan = sides.side_planned(planned(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # keys, and the jobs that have statuses
