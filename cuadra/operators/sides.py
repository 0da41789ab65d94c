"""Cleaning and aggregation of the two sides of a reconciliation.

The *actual* side has one row per assigned person; the *planned* side one
row per planned line with a required head-count. Each side is cleaned,
filtered and aggregated to one row per (job_id, client, unit, service).

Plan shape: cleaning runs once per row as one projection; the actual side
drops whole-row copies with a hash ``distinct`` partitioned on ``row_id``
(a near-unique key, so that shuffle is never skewed); the row rules are
folded into a partial-then-final aggregate, so a hot key (one national
client may hold a large share of all rows) is reduced on the map side
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import clean_text, is_blank, is_valid_key, join_key, null_tokens, strip_ws

# Statuses of assigned staff that are leaving and do not count, after cleaning.
EXCLUDED_ACTUAL_STATUSES = (
    "ACTIVO - PARA BAJA",
    "ACTIVO - PARA BAJA 2",
    "ACTIVO - ALTA NUEVA - PARA BAJA",
    "ACTIVO - ALTA NUEVA - PARA BAJA 2",
    "ALTA NUEVA - PARA BAJA",
    "ALTA NUEVA - PARA BAJA 2",
)

# Approval status a planned line needs to count (compared stripped, upper-case).
APPROVED_STATUS = "APROBADO"

# Placeholder cells the stand-alone loader reads as missing values.
NULL_TOKENS = ("--------", "-", "", "#N/A")

ACTUAL_TEXT_COLUMNS = (
    "estado", "cod_cliente", "cod_unid", "cod_servicio", "cod_grupo", "tipo_compania", "cliente",
    "unidad", "tipo_servicio", "grupo", "lider_zonal", "jefe_operaciones", "gerente_regional",
    "sector", "departamento",
)

PLANNED_TEXT_COLUMNS = (
    "estado", "cliente", "unidad", "servicio", "nombre_servicio", "grupo", "tipo_planilla",
    "nombre_cliente", "nombre_unidad", "zona", "macrozona", "nombre_grupo", "lider_zonal",
    "gerente", "jefe", "sector",
)

# Planned columns kept as uploaded (not cleaned).
PLANNED_RAW_COLUMNS = ("tipo_planilla", "lider_zonal", "jefe", "gerente")

# Output attribute <- source column, taken from the first row of each key.
ACTUAL_ATTRIBUTES = (
    ("nombre_cliente_pa", "cliente"),
    ("nombre_unidad_pa", "unidad"),
    ("nombre_servicio_pa", "tipo_servicio"),
    ("nombre_grupo_pa", "grupo"),
    ("compania_pa", "tipo_compania"),
    ("gerencia_pa", "gerente_regional"),
    ("sector_pa", "sector"),
)

PLANNED_ATTRIBUTES = (
    ("nombre_cliente_sv", "nombre_cliente"),
    ("nombre_unidad_sv", "nombre_unidad"),
    ("nombre_servicio_sv", "nombre_servicio"),
    ("nombre_grupo_sv", "nombre_grupo"),
    ("zona_sv", "zona"),
    ("macrozona_sv", "macrozona"),
    ("sector_sv", "sector"),
    ("compania_sv", "tipo_planilla"),
    ("gerencia_sv", "gerente"),
)

ACTUAL_KEYS = ("cliente_final", "cod_unid", "servicio_limpio")
PLANNED_KEYS = ("cliente_final", "unidad_str", "servicio_limpio")


def replace_null_tokens(df: DataFrame, columns, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn placeholder cells (exact match, before trimming) into nulls."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_tokens(c, tokens) for c in present})


def _client_fallback(client: str, group: str):
    """Client code, or the group code when the client is null or ''."""
    return F.when(is_blank(F.col(client)), F.col(group)).otherwise(F.col(client))


# ---------------------------------------------------------------- actual side
#
# Row rules (status, key validity) are evaluated once, as flag columns of the
# cleaning projection, and folded into the aggregate (conditional count and
# first-row pick) rather than applied as a row filter: Catalyst would push
# such a filter below the projection and re-evaluate the cleaning inside the
# predicate once per reference.

def clean_actual_rows(staff: DataFrame) -> DataFrame:
    """Clean every text column of assigned-staff rows and derive the key.

    Adds ``cliente_final``, ``servicio_limpio`` and the flags ``status_ok``
    and ``key_ok``; no row is dropped here so callers can account for each
    rule.
    """
    present = [c for c in ACTUAL_TEXT_COLUMNS if c in staff.columns]
    cleaned = staff.withColumns({c: clean_text(c) for c in present})
    cleaned = cleaned.withColumns(
        {
            "cliente_final": _client_fallback("cod_cliente", "cod_grupo"),
            "servicio_limpio": F.col("cod_servicio"),
        }
    )
    return cleaned.withColumns(
        {
            "status_ok": F.coalesce(~F.col("estado").isin(*EXCLUDED_ACTUAL_STATUSES), F.lit(False)),
            "key_ok": is_valid_key("cliente_final") & is_valid_key("cod_unid") & is_valid_key("servicio_limpio"),
        }
    )


def _first_row(order, attributes, ok) -> Column:
    """Attributes of the first qualifying row in file order, nulls kept."""
    attrs = [F.col(src).alias(out) for out, src in attributes]
    return F.min(F.when(ok, F.struct(*[F.col(c) for c in order], *attrs))).alias("_first")


def side_actual(staff: DataFrame, attributes=ACTUAL_ATTRIBUTES, by_key: bool = False) -> DataFrame:
    """Assigned staff aggregated to head-count per cleaned key, with the ``attributes`` of its first row.

    Whole-row repeats count once: ``distinct`` over the cleaned projection
    (which includes ``row_id``) is a hash aggregate, and it reuses the
    row_id partitioning of a spread scan. It carries every attribute asked
    for, so callers that need figures only should ask for none.

    ``by_key`` deals the rows out by job and text key ``clave`` instead, which the
    result then has too: copies, keys and the join with the planned side meet in one
    shuffle. One task then holds all of a key's rows in a job, at most one sheet.
    """
    needed = ["job_id", "row_id", "row_no", *ACTUAL_KEYS, *[src for _, src in attributes], "status_ok", "key_ok"]
    rows, keys = clean_actual_rows(staff).select(*dict.fromkeys(needed)), ["job_id", *ACTUAL_KEYS]
    if by_key:
        rows, keys = rows.withColumn("clave", join_key(*ACTUAL_KEYS)).repartition("job_id", "clave"), [*keys, "clave"]
    rows = rows.distinct()
    ok = F.col("status_ok") & F.col("key_ok")
    first = [_first_row(("row_no", "row_id"), attributes, ok)] if attributes else []
    agg = rows.groupBy(*keys).agg(F.count_if(ok).alias("personal_real"), *first)
    return agg.filter(F.col("personal_real") > 0).select(
        *keys, "personal_real", *[F.col(f"_first.{out}").alias(out) for out, _ in attributes]
    )


# --------------------------------------------------------------- planned side

def jobs_with_status(planned: DataFrame) -> DataFrame:
    """Jobs whose planned sheet carries an approval status on some line.

    One row per job: partial aggregation keeps the shuffle to a handful of
    rows per partition, and the result is small enough to broadcast.
    """
    return planned.filter(F.col("estado").isNotNull()).groupBy("job_id").agg(F.lit(True).alias("_has_status"))


def clean_planned_text(planned: DataFrame) -> DataFrame:
    """Clean planned lines, derive the key and flag the lines that carry the approval status."""
    approved = strip_ws(F.upper(F.col("estado"))) == APPROVED_STATUS
    present = [c for c in PLANNED_TEXT_COLUMNS if c in planned.columns and c not in PLANNED_RAW_COLUMNS]
    rows = planned.withColumn("approved", F.coalesce(approved, F.lit(False)))
    rows = rows.withColumns({c: clean_text(c) for c in present})
    rows = rows.withColumns(
        {
            "cliente_final": _client_fallback("cliente", "grupo"),
            "unidad_str": F.col("unidad").cast("string"),
            "servicio_limpio": F.col("servicio"),
        }
    )
    return rows.withColumn(
        "key_ok", is_valid_key("cliente_final") & is_valid_key("unidad_str") & is_valid_key("servicio_limpio")
    )


def clean_planned_rows(planned: DataFrame) -> DataFrame:
    """Clean planned lines and flag the approval and key rules.

    Lines of a job whose status column is empty throughout count as approved
    (the sheet has no status column). The jobs with statuses are broadcast, so
    that no line is shuffled for them.
    """
    rows = clean_planned_text(planned).join(F.broadcast(jobs_with_status(planned)), "job_id", "left")
    return rows.withColumn("approved", F.col("approved") | F.col("_has_status").isNull()).drop("_has_status")


def side_planned(planned: DataFrame) -> DataFrame:
    """Approved planned lines aggregated to head-count per cleaned key."""
    ok = F.col("approved") & F.col("key_ok")
    quantity = F.sum(F.when(ok, F.coalesce(F.col("required_qty"), F.lit(0.0))))
    keys = clean_planned_rows(planned).groupBy("job_id", *PLANNED_KEYS).agg(
        F.count_if(ok).alias("_n"), F.round(F.coalesce(quantity, F.lit(0.0)), 2).alias("personal_estimado"),
        _first_row(("row_no", "row_id"), PLANNED_ATTRIBUTES, ok))
    return keys.where("_n > 0").select(
        "job_id", *PLANNED_KEYS, "personal_estimado", *[F.col(f"_first.{out}").alias(out) for out, _ in PLANNED_ATTRIBUTES])


# ------------------------------------------------------------ row accounting

def side_row_accounting(staff: DataFrame, planned: DataFrame) -> DataFrame:
    """Per job: input rows of each side and how many each rule removed.

    Both sides reduce to one row per job with partial aggregation, then one
    full outer join on job_id pairs them.
    """
    a = (
        clean_actual_rows(staff).select("job_id", "row_id", "status_ok", "key_ok").distinct()
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("pa_rows"),
            F.count_if(~F.col("status_ok")).alias("pa_excluded_status"),
            F.count_if(F.col("status_ok") & ~F.col("key_ok")).alias("pa_invalid_key"),
            F.count_if(F.col("status_ok") & F.col("key_ok")).alias("pa_kept"),
        )
    )
    p = (
        clean_planned_rows(planned)
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("sv_rows"),
            F.count_if(~F.col("approved")).alias("sv_not_approved"),
            F.count_if(F.col("approved") & ~F.col("key_ok")).alias("sv_invalid_key"),
            F.count_if(F.col("approved") & F.col("key_ok")).alias("sv_kept"),
        )
    )
    out = a.join(p, "job_id", "full")
    counts = ["pa_rows", "pa_excluded_status", "pa_invalid_key", "pa_kept",
              "sv_rows", "sv_not_approved", "sv_invalid_key", "sv_kept"]
    return out.select("job_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def source_entity_lookup(staff: DataFrame, planned: DataFrame, client: str) -> DataFrame:
    """Raw and kept rows of one client code on each side, per job.

    Shows where a client's staff was lost before reconciliation.
    """
    raw_actual = staff.withColumn("_raw_client", strip_ws("cod_cliente"))
    a = (
        clean_actual_rows(raw_actual).select("job_id", "row_id", "_raw_client", "status_ok", "key_ok").distinct()
        .groupBy("job_id")
        .agg(
            F.count_if(F.col("_raw_client") == client).alias("raw_actual_rows"),
            F.count_if((F.col("_raw_client") == client) & F.col("status_ok") & F.col("key_ok")).alias("kept_actual_rows"),
        )
    )
    raw_planned = planned.withColumn("_raw_client", strip_ws("cliente"))
    hit = F.col("_raw_client") == client
    kept = hit & F.col("approved") & F.col("key_ok")
    p = (
        clean_planned_rows(raw_planned)
        .groupBy("job_id")
        .agg(
            F.count_if(hit).alias("raw_planned_rows"),
            F.count_if(kept).alias("kept_planned_rows"),
            F.round(F.coalesce(F.sum(F.when(kept, F.coalesce(F.col("required_qty"), F.lit(0.0)))), F.lit(0.0)), 2)
            .alias("kept_planned_qty"),
        )
    )
    out = a.join(p, "job_id", "full")
    return out.select(
        "job_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("raw_actual_rows", "kept_actual_rows", "raw_planned_rows", "kept_planned_rows")],
        F.coalesce(F.col("kept_planned_qty"), F.lit(0.0)).alias("kept_planned_qty"),
    )
