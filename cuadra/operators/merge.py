"""Joining the two sides into the reconciliation result.

Three key modes:

* ``merged_result`` — the text key ``client_unit_service`` of each side, as
  the dashboards show it. Distinct triples that contain '_' can meet.
  Actual-side key columns stay null on planned-only rows and vice versa.
* ``merged_coalesced`` — same rows, keys filled from whichever side has them.
* ``merged_safe_key`` — sides meet only when all three key columns are equal.

Each side has exactly one row per key after aggregation, so the full outer
sort-merge join on (job_id, key) has no hot keys; broadcast is not an option
for a full outer join and is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.measures import with_measures
from cuadra.functions.text import join_key
from cuadra.operators.sides import ACTUAL_ATTRIBUTES, PLANNED_ATTRIBUTES

PA_ATTRS = [out for out, _ in ACTUAL_ATTRIBUTES]
SV_ATTRS = [out for out, _ in PLANNED_ATTRIBUTES]

MERGED_COLUMNS = (
    ["job_id", "clave", "cliente_final", "cod_unid", "servicio_limpio", "cliente_final_right", "unidad_str",
     "servicio_limpio_right", "personal_real", "personal_estimado", "diferencia", "cobertura_pct", "estado"]
    + PA_ATTRS + SV_ATTRS
)

COALESCED_COLUMNS = ["job_id", "clave", "cliente", "unidad", "servicio", "side", "personal_real",
                     "personal_estimado", "diferencia", "cobertura_pct", "estado"]


def _fill_measures(df: DataFrame) -> DataFrame:
    df = df.withColumns(
        {
            "personal_real": F.coalesce(F.col("personal_real"), F.lit(0)).cast("bigint"),
            "personal_estimado": F.coalesce(F.col("personal_estimado"), F.lit(0.0)).cast("double"),
        }
    )
    return with_measures(df)


def merged_result(actual_side: DataFrame, planned_side: DataFrame) -> DataFrame:
    """Full outer join of the sides on (job_id, text key) with measures and status.

    Attributes that a side was built without are left out.
    """
    a = actual_side
    if "clave" not in a.columns:
        a = a.withColumn("clave", join_key("cliente_final", "cod_unid", "servicio_limpio"))
    p = (
        planned_side.withColumnsRenamed(
            {"cliente_final": "cliente_final_right", "servicio_limpio": "servicio_limpio_right"}
        ).withColumn("clave", join_key("cliente_final_right", "unidad_str", "servicio_limpio_right"))
    )
    joined = _fill_measures(a.join(p, ["job_id", "clave"], "full"))
    return joined.select(*[c for c in MERGED_COLUMNS if c in joined.columns])


def coalesce_keys(merged: DataFrame) -> DataFrame:
    """Key columns filled from whichever side has them, plus the side marker."""
    has_pa = F.col("cliente_final").isNotNull()
    has_sv = F.col("cliente_final_right").isNotNull()
    return merged.select(
        "job_id",
        "clave",
        F.coalesce("cliente_final", "cliente_final_right").alias("cliente"),
        F.coalesce("cod_unid", "unidad_str").alias("unidad"),
        F.coalesce("servicio_limpio", "servicio_limpio_right").alias("servicio"),
        F.when(has_pa & has_sv, "ambos").when(has_pa, "solo_pa").otherwise("solo_sv").alias("side"),
        "personal_real",
        "personal_estimado",
        "diferencia",
        "cobertura_pct",
        "estado",
    )


def merged_coalesced(actual_side: DataFrame, planned_side: DataFrame) -> DataFrame:
    return coalesce_keys(merged_result(actual_side, planned_side))


def merged_safe_key(actual_side: DataFrame, planned_side: DataFrame) -> DataFrame:
    """Sides meet only when client, unit and service are all equal."""
    keys = ["job_id", "cliente", "unidad", "servicio"]
    a = actual_side.select(
        "job_id",
        F.col("cliente_final").alias("cliente"),
        F.col("cod_unid").alias("unidad"),
        F.col("servicio_limpio").alias("servicio"),
        "personal_real",
    )
    p = planned_side.select(
        "job_id",
        F.col("cliente_final").alias("cliente"),
        F.col("unidad_str").alias("unidad"),
        F.col("servicio_limpio").alias("servicio"),
        "personal_estimado",
    )
    joined = a.join(p, keys, "full").withColumn("clave", join_key("cliente", "unidad", "servicio"))
    return _fill_measures(joined).select(
        *keys, "clave", "personal_real", "personal_estimado", "diferencia", "cobertura_pct", "estado"
    )
