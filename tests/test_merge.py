"""Full outer merge: statuses, key modes, collisions and partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadra.operators import merge, rollups
from rows import actual, planned


def _sides(spark):
    # actual keys A, B, C (C has a '_' that collides with planned 'C' + 'X_Y')
    a = actual(spark, [
        dict(row_id=i, job_id=1, row_no=i, estado="ACTIVO", cod_cliente=c, cod_unid=u, cod_servicio=s, cliente=n)
        for i, (c, u, s, n) in enumerate([
            ("A", "1", "S", "name a"), ("A", "1", "S", None), ("B", "1", "S", None), ("C", "X", "Y_S", None),
            ("E", "1", "S", None), ("F", "1", "S", None), ("G", "1", "S", None)], start=1)
    ])
    p = planned(spark, [
        dict(row_id=i, job_id=1, row_no=i, estado="Aprobado", cliente=c, unidad=u, servicio=s, required_qty=q)
        for i, (c, u, s, q) in enumerate([
            ("B", "1", "S", 1.0), ("C", "X_Y", "S", 2.0), ("D", "1", "S", 0.5), ("E", "1", "S", 0.0),
            ("F", "1", "S", 0.75), ("G", "1", "S", 1.0), ("H", "1", "S", 0.0)], start=1)
    ])
    from cuadra.operators import sides
    return sides.side_actual(a), sides.side_planned(p)


def test_statuses_and_null_key_columns(spark):
    sa, sp = _sides(spark)
    m = {r["clave"]: r for r in merge.merged_result(sa, sp).collect()}
    assert m["A_1_S"]["estado"] == "NO_PLANIFICADO" and m["A_1_S"]["personal_real"] == 2
    assert m["A_1_S"]["cliente_final_right"] is None and m["A_1_S"]["unidad_str"] is None
    assert m["B_1_S"]["estado"] == "EXACTO"
    assert m["D_1_S"]["estado"] == "SIN_PERSONAL" and m["D_1_S"]["cliente_final"] is None
    assert m["E_1_S"]["estado"] == "NO_PLANIFICADO" and m["E_1_S"]["cobertura_pct"] == 0.0
    assert m["F_1_S"]["estado"] == "SOBRECARGA" and m["F_1_S"]["cobertura_pct"] == 133.33
    assert m["G_1_S"]["estado"] == "EXACTO"
    assert m["H_1_S"]["estado"] == "SIN_DATOS"
    # 'C'+'X'+'Y_S' and 'C'+'X_Y'+'S' share the text key and meet
    assert m["C_X_Y_S"]["cod_unid"] == "X" and m["C_X_Y_S"]["unidad_str"] == "X_Y"


def test_safe_key_keeps_colliding_triples_apart(spark):
    sa, sp = _sides(spark)
    safe = merge.merged_safe_key(sa, sp).filter(F.col("clave") == "C_X_Y_S").collect()
    assert sorted((r["unidad"], r["estado"]) for r in safe) == [("X", "NO_PLANIFICADO"), ("X_Y", "SIN_PERSONAL")]
    coalesced = merge.merged_coalesced(sa, sp)
    assert coalesced.filter(F.col("cliente").isNull() | F.col("unidad").isNull()).count() == 0
    assert {r["side"] for r in coalesced.collect()} == {"ambos", "solo_pa", "solo_sv"}


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from cuadra.plans import reconciliation as rec
    base = rec.merged_result(spark, sf0001)
    want = sorted(map(tuple, base.collect()), key=repr)
    for n in (1, 7):
        staff = rec.actual_rows(spark, sf0001).repartition(n)
        plan = rec.planned_rows(spark, sf0001).repartition(n)
        from cuadra.operators import sides
        got = merge.merged_result(sides.side_actual(staff), sides.side_planned(plan))
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_rollup_laws(spark, sf0001):
    from cuadra.plans import reconciliation as rec
    merged = rec.merged_result(spark, sf0001)
    k = {r["job_id"]: r for r in rollups.kpis(merged).collect()}
    for dim in ("clients", "units", "services"):
        for job, pa, n in rollups.entity_table(merged, dim).groupBy("job_id").agg(
                F.sum("pa"), F.sum("servicios")).collect():
            assert pa == k[job]["total_personal_asignado"] and n == k[job]["total_servicios"]
    dist = rollups.status_distribution(merged).groupBy("job_id").agg(F.sum("n"), F.sum("pct")).collect()
    for job, n, pct in dist:
        assert n == k[job]["total_servicios"] and abs(pct - 100) < 0.05


def test_report_number_text(spark):
    from cuadra.operators.investigate import number_text
    df = spark.createDataFrame([(12.0,), (85.3,), (85.33,), (-2217.25,), (12345678.25,), (0.0,)], "v double")
    got = [r[0] for r in df.select(number_text(F.col("v"), False)).collect()]
    assert got == [repr(v) for v in (12.0, 85.3, 85.33, -2217.25, 12345678.25, 0.0)]
