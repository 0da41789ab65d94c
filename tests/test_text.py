"""Text cleaning keeps nulls, strips Unicode white space and collapses runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadra.functions.text import clean_text, norm_header_py, strip_ws


def test_clean_text_handles_unicode_space_and_nulls(spark):
    values = [(" activo  - para baja ",), ("\tACTIVO ",), ("a  b",), (None,), ("",), ("  ",),
              ("x\t \ty",), ("Ñandú   s.a.",)]
    df = spark.createDataFrame(values, "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["ACTIVO - PARA BAJA", "ACTIVO", "A B", None, "", "", "X Y", "ÑANDÚ S.A."]


def test_strip_ws_keeps_inner_runs(spark):
    df = spark.createDataFrame([("  a  b \t",)], "v string")
    assert df.select(strip_ws("v")).first()[0] == "a  b"


def test_norm_header_folds_accents_and_separators():
    assert norm_header_py(" Q° PER. FACTOR - REQUERIDO ") == "Q PER FACTOR REQUERIDO"
    assert norm_header_py("Compañía") == "COMPANIA"
    assert norm_header_py("LÍDER_ZONAL") == "LIDER ZONAL"
    assert norm_header_py(None) is None


def test_norm_header_column_matches_driver_side(spark):
    from cuadra.functions.text import norm_header
    names = ["Líder Zonal", "TIPO_DE_PLANILLA", "  zona ", "", None]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(norm_header(F.col("v"))).collect()]
    assert got == [norm_header_py(n) for n in names]
