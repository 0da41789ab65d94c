"""Small hand-made input tables with the production schemas."""

from __future__ import annotations

from pyspark.sql import types as T

ACTUAL_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("job_id", T.LongType()),
     T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in (
        "estado", "cod_cliente", "cod_unid", "cod_servicio", "cod_grupo", "tipo_compania", "cliente", "unidad",
        "tipo_servicio", "grupo", "lider_zonal", "jefe_operaciones", "gerente_regional", "sector", "departamento")]
)

PLANNED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("job_id", T.LongType()),
     T.StructField("row_no", T.IntegerType()), T.StructField("estado", T.StringType()),
     T.StructField("cliente", T.StringType()), T.StructField("unidad", T.StringType()),
     T.StructField("servicio", T.StringType()), T.StructField("nombre_servicio", T.StringType()),
     T.StructField("grupo", T.StringType()), T.StructField("required_qty", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in (
        "tipo_planilla", "nombre_cliente", "nombre_unidad", "zona", "macrozona", "nombre_grupo", "lider_zonal",
        "gerente", "jefe", "sector")]
)

JOBS_SCHEMA = (
    "job_id bigint, tenant_id bigint, period_month date, status string, source string, created_at timestamp, "
    "updated_at timestamp, created_by bigint, error_message string, input_actual string, input_planned string"
)


def frame(spark, schema: T.StructType, records: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def actual(spark, records):
    return frame(spark, ACTUAL_SCHEMA, records)


def planned(spark, records):
    return frame(spark, PLANNED_SCHEMA, records)


def replay_limiter(times_us, limit, window_us, block_us):
    """The limiter's rules, request by request: [blocked at, until, rejected requests]."""
    blocks, count, start = [], 0, None
    for t in times_us:
        if blocks and t < blocks[-1][1]:
            blocks[-1][2] += 1
            continue
        if start is None or t - start > window_us:
            count, start = 0, t
        count += 1
        if count > limit:
            blocks.append([t, t + block_us, 1])
    return blocks
