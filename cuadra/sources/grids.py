"""Ingestion of uploaded sheets stored as raw cell grids.

``upload_grids`` holds one row per sheet row: ``cells`` (cell texts) plus
file, job, side and the 0-based sheet row number. Ingestion finds the header
row, resolves header cells to unique and canonical column names, validates
required columns, and projects data rows into typed tables.

Only header candidates (the first rows of each sheet) are examined cell by
cell; data rows are projected with one join against a per-file table of
column positions, which is one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.text import norm_header, norm_header_py, strip_ws

ACTUAL_SIDE = "actual"
PLANNED_SIDE = "planned"

# Sheet row holding the actual sheet's header (0-based).
ACTUAL_HEADER_ROW = 1
# Rows scanned for the planned sheet's header, and the minimum score to accept one.
HEADER_SCAN_ROWS = 15
MIN_HEADER_SCORE = 6

QTY_COLUMN = "Q° PER. FACTOR - REQUERIDO"
STATUS_COLUMN = "Estado"

# Planned sheet: required header names in order, with the output field each fills.
PLANNED_REQUIRED = (
    ("Cliente", "cliente"),
    ("Unidad", "unidad"),
    ("Servicio", "servicio"),
    ("Grupo", "grupo"),
    (QTY_COLUMN, "required_qty_text"),
    ("TIPO DE PLANILLA", "tipo_planilla"),
    ("Nombre Cliente", "nombre_cliente"),
    ("Nombre Unidad", "nombre_unidad"),
    ("Nombre Servicio", "nombre_servicio"),
    ("Nombre Grupo", "nombre_grupo"),
    ("ZONA", "zona"),
    ("MACROZONA", "macrozona"),
    ("LÍDER ZONAL", "lider_zonal"),
    ("JEFE", "jefe"),
    ("GERENTE", "gerente"),
    ("SECTOR", "sector"),
)

# Accepted header aliases, in the order names are resolved.
PLANNED_ALIASES = (
    (QTY_COLUMN, ("Q° PER FACTOR REQUERIDO", "Q° PER. FACTOR REQUERIDO", "Q PER FACTOR REQUERIDO")),
    ("TIPO DE PLANILLA", ("Compañía", "COMPANIA", "TIPO PLANILLA", "TIPO_DE_PLANILLA")),
    ("ZONA", ("Zona",)),
    ("LÍDER ZONAL", ("LIDER ZONAL", "LÍDERZONAL")),
    ("GERENTE", ("GERENCIA",)),
    ("JEFE", ("JEFATURA",)),
    ("MACROZONA", ("Macrozona",)),
)

# Actual sheet: header names (exact, source spelling) and the output field each fills.
ACTUAL_COLUMNS = (
    ("ESTADO", "estado"),
    ("COD CLIENTE", "cod_cliente"),
    ("COD UNID", "cod_unid"),
    ("COD SERVICIO", "cod_servicio"),
    ("COD GRUPO", "cod_grupo"),
    ("TIPO DE COMPAÑÍA", "tipo_compania"),
    ("CLIENTE", "cliente"),
    ("UNIDAD", "unidad"),
    ("TIPO DE SERVCIO", "tipo_servicio"),
    ("GRUPO", "grupo"),
    ("LIDER ZONAL / COORDINADOR", "lider_zonal"),
    ("JEFE DE OPERACIONES", "jefe_operaciones"),
    ("GERENTE REGIONAL", "gerente_regional"),
    ("SECTOR", "sector"),
    ("DEPARTAMENTO", "departamento"),
)

# Header cells that mean "no name".
BLANK_HEADERS = ("", "(en blanco)", "none")

# A clean decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def _candidates(spark: SparkSession) -> DataFrame:
    """(name, name_order, cand_order, norm) for every required name and alias.

    As literals of the plan: a list of rows would start Python workers on the executors.
    """
    aliases = dict(PLANNED_ALIASES)
    rows = []
    for i, (name, _) in enumerate(PLANNED_REQUIRED):
        for j, cand in enumerate((name, *aliases.get(name, ()))):
            row = {"name": name, "name_order": i, "cand_order": j, "norm": norm_header_py(cand)}
            rows.append(F.struct(*[F.lit(value).alias(column) for column, value in row.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def header_rows(grids: DataFrame) -> DataFrame:
    """Per planned file: header_row, score and ok.

    Score of a row = required names with some normalised non-blank cell
    equal to a normalised candidate (the name or an alias). The earliest row
    with the top score wins.
    """
    spark = grids.sparkSession
    scan = grids.filter((F.col("side") == PLANNED_SIDE) & (F.col("row_no") < HEADER_SCAN_ROWS))
    cells = scan.select("file_id", "job_id", "row_no", F.explode_outer("cells").alias("cell"))
    cells = cells.filter(F.col("cell").isNotNull()).withColumn("norm", norm_header("cell"))
    cells = cells.filter(F.col("norm") != "")
    hits = cells.join(F.broadcast(_candidates(spark)), "norm").select("file_id", "row_no", "name").distinct()
    scores = hits.groupBy("file_id", "row_no").agg(F.count(F.lit(1)).alias("score"))
    rows = scan.select("file_id", "job_id", "row_no").join(scores, ["file_id", "row_no"], "left")
    rows = rows.withColumn("score", F.coalesce(F.col("score"), F.lit(0)).cast("int"))
    best = rows.groupBy("file_id", "job_id").agg(
        F.max_by("row_no", F.struct(F.col("score"), -F.col("row_no"))).alias("header_row"),
        F.max("score").alias("score"),
    )
    return best.select("file_id", "job_id", F.col("header_row").cast("int"), "score",
                       (F.col("score") >= MIN_HEADER_SCORE).alias("ok"))


def _header_cells(grids: DataFrame, headers: DataFrame) -> DataFrame:
    """(file_id, side, pos, raw) of each header row."""
    actual = grids.filter((F.col("side") == ACTUAL_SIDE) & (F.col("row_no") == ACTUAL_HEADER_ROW))
    planned = grids.filter(F.col("side") == PLANNED_SIDE).join(
        headers.filter("ok").select("file_id", F.col("header_row").alias("row_no")), ["file_id", "row_no"], "left_semi"
    )
    both = actual.unionByName(planned)
    return both.select("file_id", "side", F.posexplode_outer("cells").alias("pos", "raw")).filter(
        F.col("pos").isNotNull())


def column_names(grids: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """(file_id, pos, raw, unique_name, canonical) for every header cell."""
    if headers is None:
        headers = header_rows(grids)
    spark = grids.sparkSession
    cells = _header_cells(grids, headers)
    stripped = strip_ws("raw")
    blank = F.col("raw").isNull() | F.lower(stripped).isin(*BLANK_HEADERS)
    cells = cells.withColumn("_base", F.when(blank, F.concat(F.lit("_col_"), F.col("pos").cast("string")))
                             .otherwise(stripped))
    w = Window.partitionBy("file_id", "_base").orderBy("pos")
    k = F.row_number().over(w) - 1
    cells = cells.withColumn("unique_name", F.when(k == 0, F.col("_base"))
                             .otherwise(F.concat(F.col("_base"), F.lit("_"), k.cast("string"))))
    cells = cells.withColumn("_norm", norm_header("unique_name"))
    # Canonical names for planned sheets: each alias-bearing name absent from
    # the sheet takes the last column matching its first matching candidate.
    alias_names = [n for n, _ in PLANNED_ALIASES]
    cands = _candidates(spark).filter(F.col("name").isin(*alias_names))
    planned = cells.filter(F.col("side") == PLANNED_SIDE)
    present = planned.select("file_id", F.col("unique_name").alias("name"))
    matches = planned.join(F.broadcast(cands), planned["_norm"] == cands["norm"]).select(
        "file_id", "name", "cand_order", "pos")
    matches = matches.join(present, ["file_id", "name"], "left_anti")
    picked = matches.groupBy("file_id", "name").agg(F.min(F.struct("cand_order", -F.col("pos"))).alias("_m")).select(
        "file_id", (-F.col("_m.col2")).alias("pos"), F.col("name").alias("_canon"))
    picked = picked.groupBy("file_id", "pos").agg(F.min("_canon").alias("_canon"))
    out = cells.join(picked, ["file_id", "pos"], "left")
    canonical = F.when(F.col("side") == PLANNED_SIDE, F.coalesce(F.col("_canon"), F.col("unique_name"))).otherwise(
        F.col("unique_name"))
    return out.select("file_id", F.col("pos").cast("int"), "raw", "unique_name", canonical.alias("canonical"),
                      "side")


def _field_positions(names: DataFrame, column: str, mapping, side: str) -> DataFrame:
    """One row per file: the position of each wanted column (first one if repeated)."""
    wanted = [n for n, _ in mapping]
    hits = names.filter((F.col("side") == side) & F.col(column).isin(*wanted))
    g = hits.groupBy("file_id").pivot(column, wanted).agg(F.min("pos"))
    return g.select("file_id", *[F.col(f"`{n}`").alias(f) for n, f in mapping])


def validation_report(grids: DataFrame, headers: DataFrame | None = None,
                      names: DataFrame | None = None) -> DataFrame:
    """Per sheet: ok, reason, missing required columns, and whether quantities are numeric."""
    if headers is None:
        headers = header_rows(grids)
    if names is None:
        names = column_names(grids, headers)
    files = grids.groupBy("file_id", "job_id", "side").agg(F.count(F.lit(1)).alias("_rows"))
    required = [n for n, _ in PLANNED_REQUIRED]
    present = names.filter(F.col("side") == PLANNED_SIDE).groupBy("file_id").agg(
        F.collect_set(F.when(F.col("canonical").isin(*required), F.col("canonical"))).alias("_present"))
    have = F.coalesce(F.col("_present"), F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(n) for n in required]), lambda n: ~F.array_contains(have, n))
    qty_pos = _field_positions(names, "canonical", [(QTY_COLUMN, "_qpos")], PLANNED_SIDE)
    data = grids.filter(F.col("side") == PLANNED_SIDE).join(headers.select("file_id", "header_row"), "file_id")
    data = data.filter(F.col("row_no") > F.col("header_row")).join(qty_pos, "file_id")
    qty = F.get(F.col("cells"), F.col("_qpos"))
    numeric = data.groupBy("file_id").agg(
        F.bool_and(qty.isNull() | qty.rlike(DECIMAL_PATTERN)).alias("_numeric"))
    r = (files.join(headers.select("file_id", F.col("ok").alias("_hdr_ok")), "file_id", "left")
         .join(present, "file_id", "left").join(numeric, "file_id", "left"))
    is_planned = F.col("side") == PLANNED_SIDE
    hdr_ok = F.coalesce(F.col("_hdr_ok"), F.lit(False))
    reason = (
        F.when(is_planned & ~hdr_ok, F.lit("header_not_found"))
        .when(is_planned & (F.size(F.col("_missing")) > 0), F.lit("missing_columns"))
        .when(~is_planned & (F.col("_rows") < 2), F.lit("empty"))
    )
    r = r.withColumn("_missing", F.when(is_planned & hdr_ok, missing)).withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return r.select(
        "file_id", "job_id", "side", ok.alias("ok"), "reason", F.col("_missing").alias("missing"),
        F.when(is_planned & ok, F.coalesce(F.col("_numeric"), F.lit(True))).alias("qty_numeric"),
    )


def ingest_actual(grids: DataFrame, report: DataFrame, names: DataFrame) -> DataFrame:
    """Typed assigned-staff rows of actual sheets that passed validation."""
    ok_files = report.filter(F.col("ok") & (F.col("side") == ACTUAL_SIDE)).select("file_id")
    pos = _field_positions(names, "unique_name", ACTUAL_COLUMNS, ACTUAL_SIDE)
    rows = grids.filter((F.col("side") == ACTUAL_SIDE) & (F.col("row_no") > ACTUAL_HEADER_ROW))
    rows = rows.join(ok_files, "file_id", "left_semi").join(pos, "file_id", "left")
    return rows.select("file_id", "job_id", "row_no",
                       *[F.get(F.col("cells"), F.col(f)).alias(f) for _, f in ACTUAL_COLUMNS])


def ingest_planned(grids: DataFrame, report: DataFrame, headers: DataFrame, names: DataFrame) -> DataFrame:
    """Typed planned-service rows of planned sheets that passed validation."""
    ok_files = report.filter(F.col("ok") & (F.col("side") == PLANNED_SIDE)).select("file_id", "qty_numeric")
    mapping = list(PLANNED_REQUIRED) + [(STATUS_COLUMN, "estado")]
    pos = _field_positions(names, "canonical", mapping, PLANNED_SIDE)
    rows = grids.filter(F.col("side") == PLANNED_SIDE).join(ok_files, "file_id").join(
        headers.select("file_id", "header_row"), "file_id")
    rows = rows.filter(F.col("row_no") > F.col("header_row")).join(pos, "file_id", "left")
    cell = {f: F.get(F.col("cells"), F.col(f)) for _, f in mapping}
    cell["required_qty"] = F.when(F.col("qty_numeric"), cell["required_qty_text"].cast("double"))
    order = ["estado", "cliente", "unidad", "servicio", "nombre_servicio", "grupo", "required_qty",
             "required_qty_text", "tipo_planilla", "nombre_cliente", "nombre_unidad", "zona", "macrozona",
             "nombre_grupo", "lider_zonal", "gerente", "jefe", "sector"]
    return rows.select("file_id", "job_id", "row_no", *[cell[f].alias(f) for f in order])


GRID_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])
