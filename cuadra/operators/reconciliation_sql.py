"""Reference SQL (DuckDB dialect) for the reconciliation queries.

Each constant states, in plain SQL over the input tables, what one query
returns. Tests run them in DuckDB and compare with the Spark results; the
library itself never executes them.
"""

from __future__ import annotations

# Unicode white space as in Java's (?U)\s: ASCII blanks, vertical tab, NEL
# and every Unicode separator (no-break space, U+2000 block, U+3000, ...).
_WS = r"[\s\p{Z}\x{0B}\x{85}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"upper(regexp_replace({_strip(x)}, '{_WS}+', ' ', 'g'))"


def _valid(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '' AND {x} <> '-')"


_ACTUAL_TEXT = ["estado", "cod_cliente", "cod_unid", "cod_servicio", "cod_grupo", "tipo_compania", "cliente",
                "unidad", "tipo_servicio", "grupo", "gerente_regional", "sector"]
_PLANNED_CLEAN = ["estado", "cliente", "unidad", "servicio", "nombre_servicio", "grupo", "nombre_cliente",
                  "nombre_unidad", "zona", "macrozona", "nombre_grupo", "sector"]
_PLANNED_RAW = ["tipo_planilla", "gerente"]


def _select_clean(cols: list[str]) -> str:
    return ", ".join(f"{_clean(c)} AS {c}" for c in cols)


def _sides_ctes(actual_src: str = "assigned_staff", planned_src: str = "planned_services") -> str:
    return f"""
a_clean AS (
  SELECT row_id, job_id, row_no, {_select_clean(_ACTUAL_TEXT)}
  FROM (SELECT DISTINCT * FROM {actual_src})
),
a_key AS (
  SELECT *, CASE WHEN cod_cliente IS NULL OR cod_cliente = '' THEN cod_grupo ELSE cod_cliente END AS cliente_final,
         cod_servicio AS servicio_limpio
  FROM a_clean
),
a_kept AS (
  SELECT * FROM a_key
  WHERE estado IS NOT NULL
    AND estado NOT IN ('ACTIVO - PARA BAJA', 'ACTIVO - PARA BAJA 2', 'ACTIVO - ALTA NUEVA - PARA BAJA',
                       'ACTIVO - ALTA NUEVA - PARA BAJA 2', 'ALTA NUEVA - PARA BAJA', 'ALTA NUEVA - PARA BAJA 2')
    AND {_valid('cliente_final')} AND {_valid('cod_unid')} AND {_valid('servicio_limpio')}
),
side_actual AS (
  SELECT job_id, cliente_final, cod_unid, servicio_limpio,
         count(*) OVER (PARTITION BY job_id, cliente_final, cod_unid, servicio_limpio) AS personal_real,
         cliente AS nombre_cliente_pa, unidad AS nombre_unidad_pa, tipo_servicio AS nombre_servicio_pa,
         grupo AS nombre_grupo_pa, tipo_compania AS compania_pa, gerente_regional AS gerencia_pa,
         sector AS sector_pa
  FROM a_kept
  QUALIFY row_number() OVER (PARTITION BY job_id, cliente_final, cod_unid, servicio_limpio
                             ORDER BY row_no, row_id) = 1
),
p_status AS (
  SELECT job_id, count(estado) > 0 AS has_status FROM {planned_src} GROUP BY job_id
),
p_clean AS (
  SELECT p.row_id, p.job_id, p.row_no, p.required_qty,
         coalesce(NOT s.has_status OR {_strip('upper(p.estado)')} = 'APROBADO', false) AS approved,
         {", ".join(f"{_clean('p.' + c)} AS {c}" for c in _PLANNED_CLEAN)},
         {", ".join(f"p.{c} AS {c}" for c in _PLANNED_RAW)}
  FROM {planned_src} p JOIN p_status s USING (job_id)
),
p_key AS (
  SELECT *, CASE WHEN cliente IS NULL OR cliente = '' THEN grupo ELSE cliente END AS cliente_final,
         unidad AS unidad_str, servicio AS servicio_limpio
  FROM p_clean
),
p_kept AS (
  SELECT * FROM p_key
  WHERE approved AND {_valid('cliente_final')} AND {_valid('unidad_str')} AND {_valid('servicio_limpio')}
),
side_planned AS (
  SELECT job_id, cliente_final, unidad_str, servicio_limpio,
         round(sum(coalesce(required_qty, 0)) OVER (PARTITION BY job_id, cliente_final, unidad_str, servicio_limpio), 2)
           AS personal_estimado,
         nombre_cliente AS nombre_cliente_sv, nombre_unidad AS nombre_unidad_sv,
         nombre_servicio AS nombre_servicio_sv, nombre_grupo AS nombre_grupo_sv, zona AS zona_sv,
         macrozona AS macrozona_sv, sector AS sector_sv, tipo_planilla AS compania_sv, gerente AS gerencia_sv
  FROM p_kept
  QUALIFY row_number() OVER (PARTITION BY job_id, cliente_final, unidad_str, servicio_limpio
                             ORDER BY row_no, row_id) = 1
)"""


SIDES_CTES = _sides_ctes()

_MERGE_CTES = """,
m_join AS (
  SELECT coalesce(a.job_id, p.job_id) AS job_id, coalesce(a.clave, p.clave) AS clave,
         a.cliente_final, a.cod_unid, a.servicio_limpio,
         p.cliente_final AS cliente_final_right, p.unidad_str, p.servicio_limpio AS servicio_limpio_right,
         coalesce(a.personal_real, 0)::BIGINT AS personal_real,
         coalesce(p.personal_estimado, 0)::DOUBLE AS personal_estimado,
         a.nombre_cliente_pa, a.nombre_unidad_pa, a.nombre_servicio_pa, a.nombre_grupo_pa, a.compania_pa,
         a.gerencia_pa, a.sector_pa,
         p.nombre_cliente_sv, p.nombre_unidad_sv, p.nombre_servicio_sv, p.nombre_grupo_sv, p.zona_sv,
         p.macrozona_sv, p.sector_sv, p.compania_sv, p.gerencia_sv
  FROM (SELECT *, cliente_final || '_' || cod_unid || '_' || servicio_limpio AS clave FROM side_actual) a
  FULL OUTER JOIN
       (SELECT *, cliente_final || '_' || unidad_str || '_' || servicio_limpio AS clave FROM side_planned) p
  ON a.job_id = p.job_id AND a.clave = p.clave
),
merged_result AS (
  SELECT *, round(personal_real - personal_estimado, 2) AS diferencia,
         CASE WHEN personal_estimado > 0 THEN round(personal_real / personal_estimado * 100, 2) ELSE 0.0 END
           AS cobertura_pct,
         CASE WHEN personal_real = 0 AND personal_estimado = 0 THEN 'SIN_DATOS'
              WHEN personal_real = 0 THEN 'SIN_PERSONAL'
              WHEN personal_estimado = 0 THEN 'NO_PLANIFICADO'
              WHEN personal_real = personal_estimado THEN 'EXACTO'
              WHEN personal_real > personal_estimado THEN 'SOBRECARGA'
              ELSE 'FALTA' END AS estado
  FROM m_join
)"""

MERGED_CTES = SIDES_CTES + _MERGE_CTES


def over_merged(select: str) -> str:
    """A full statement: the merged-result CTEs followed by ``select``."""
    return "WITH " + MERGED_CTES.strip() + "\n" + select


SIDE_ACTUAL_SQL = "WITH " + SIDES_CTES.strip() + "\nSELECT * FROM side_actual"
SIDE_PLANNED_SQL = "WITH " + SIDES_CTES.strip() + "\nSELECT * FROM side_planned"
MERGED_RESULT_SQL = over_merged("SELECT * FROM merged_result")

MERGED_COALESCED_SQL = over_merged("""
SELECT job_id, clave, coalesce(cliente_final, cliente_final_right) AS cliente,
       coalesce(cod_unid, unidad_str) AS unidad, coalesce(servicio_limpio, servicio_limpio_right) AS servicio,
       CASE WHEN cliente_final IS NOT NULL AND cliente_final_right IS NOT NULL THEN 'ambos'
            WHEN cliente_final IS NOT NULL THEN 'solo_pa' ELSE 'solo_sv' END AS side,
       personal_real, personal_estimado, diferencia, cobertura_pct, estado
FROM merged_result""")

BY_STATUS_SQL = over_merged("""
SELECT job_id, estado, sum(personal_real)::BIGINT AS pa, sum(personal_estimado) AS sv, count(*) AS count
FROM merged_result GROUP BY job_id, estado""")

KPIS_SQL = over_merged("""
SELECT job_id, sum(personal_real)::BIGINT AS total_personal_asignado,
       round(sum(personal_estimado), 2) AS total_servicio_vivo,
       count(*) FILTER (WHERE personal_real > 0 AND personal_estimado > 0) AS coincidencias,
       round(sum(personal_real) - sum(personal_estimado), 2) AS diferencia_total,
       CASE WHEN sum(personal_estimado) > 0 THEN round(sum(personal_real) / sum(personal_estimado) * 100, 2)
            ELSE 0.0 END AS cobertura_porcentaje,
       CASE WHEN sum(personal_estimado) > 0
            THEN round((sum(personal_real) - sum(personal_estimado)) / sum(personal_estimado) * 100, 2)
            ELSE 0.0 END AS cobertura_diferencial,
       count(*) AS total_servicios
FROM merged_result GROUP BY job_id""")

STATUS_DISTRIBUTION_SQL = over_merged("""
SELECT job_id, estado, count(*) AS n,
       round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY job_id), 2) AS pct
FROM merged_result GROUP BY job_id, estado""")

BY_MACROZONE_SQL = over_merged("""
SELECT job_id, macrozona_sv, sum(personal_real)::BIGINT AS pa, sum(personal_estimado) AS sv, count(*) AS count
FROM merged_result GROUP BY job_id, macrozona_sv
HAVING macrozona_sv IS NOT NULL AND macrozona_sv <> ''""")

BY_ZONE_SQL = over_merged("""
SELECT job_id, rank::INTEGER AS rank, zona_display, pa, sv, count FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY pa DESC, zona_display ASC) AS rank FROM (
    SELECT job_id, CASE WHEN zona_sv IS NULL OR zona_sv = '' THEN 'Sin Zona' ELSE zona_sv END AS zona_display,
           sum(personal_real)::BIGINT AS pa, sum(personal_estimado) AS sv, count(*) AS count
    FROM merged_result GROUP BY 1, 2))
WHERE rank <= 10""")

BY_GROUP_SQL = over_merged("""
SELECT job_id, rank::INTEGER AS rank, nombre_grupo_sv, pa, sv, count FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY pa DESC, nombre_grupo_sv ASC) AS rank FROM (
    SELECT job_id, nombre_grupo_sv, sum(personal_real)::BIGINT AS pa, sum(personal_estimado) AS sv, count(*) AS count
    FROM merged_result GROUP BY 1, 2 HAVING nombre_grupo_sv IS NOT NULL AND nombre_grupo_sv <> ''))
WHERE rank <= 10""")


def _entity_sql(key: str, sv_name: str, pa_name: str, count_name: str) -> str:
    return f"""
SELECT job_id, {key}, nombre, pa, sv, pa - sv AS diferencia, {count_name} FROM (
  SELECT job_id, {key}, sum(personal_real)::BIGINT AS pa, sum(personal_estimado) AS sv, count(*) AS {count_name},
         first(coalesce({sv_name}, {pa_name}, {key}) ORDER BY clave, coalesce({sv_name}, {pa_name}, {key}) NULLS FIRST)
           AS nombre
  FROM merged_result GROUP BY job_id, {key})"""


ENTITY_CLIENTS_SQL = over_merged(_entity_sql("cliente_final", "nombre_cliente_sv", "nombre_cliente_pa", "servicios"))
ENTITY_UNITS_SQL = over_merged(_entity_sql("unidad_str", "nombre_unidad_sv", "nombre_unidad_pa", "servicios"))
ENTITY_SERVICES_SQL = over_merged(
    _entity_sql("servicio_limpio", "nombre_servicio_sv", "nombre_servicio_pa", "servicios"))


def _top_entity_sql(key: str, sv_name: str, pa_name: str, count_name: str) -> str:
    return f"""
SELECT job_id, rank::INTEGER AS rank, {key}, nombre, pa, sv, diferencia, {count_name} FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY pa DESC, {key} ASC NULLS FIRST) AS rank
  FROM ({_entity_sql(key, sv_name, pa_name, count_name)}))
WHERE rank <= 10"""


TOP_CLIENTS_SQL = over_merged(_top_entity_sql("cliente_final", "nombre_cliente_sv", "nombre_cliente_pa", "servicios"))
TOP_UNITS_SQL = over_merged(_top_entity_sql("unidad_str", "nombre_unidad_sv", "nombre_unidad_pa", "servicios"))
TOP_SERVICES_SQL = over_merged(
    _top_entity_sql("servicio_limpio", "nombre_servicio_sv", "nombre_servicio_pa", "registros"))

DISTINCT_COUNTS_SQL = over_merged("""
SELECT job_id,
       count(DISTINCT cliente_final) + max(CASE WHEN cliente_final IS NULL THEN 1 ELSE 0 END) AS n_clientes,
       count(DISTINCT unidad_str) + max(CASE WHEN unidad_str IS NULL THEN 1 ELSE 0 END) AS n_unidades,
       count(DISTINCT servicio_limpio) + max(CASE WHEN servicio_limpio IS NULL THEN 1 ELSE 0 END) AS n_servicios,
       count(DISTINCT estado) + max(CASE WHEN estado IS NULL THEN 1 ELSE 0 END) AS n_estados
FROM merged_result GROUP BY job_id""")

CLIENT_GROUP_SUMMARY_SQL = over_merged("""
SELECT job_id,
       row_number() OVER (PARTITION BY job_id ORDER BY diferencia DESC, cliente_final ASC NULLS FIRST,
                          nombre_grupo_pa ASC NULLS FIRST, nombre_grupo_sv ASC NULLS FIRST) AS rank,
       cliente_final, nombre_grupo_pa, nombre_grupo_sv, total_real, total_estimado, servicios, diferencia, cobertura
FROM (
  SELECT job_id, cliente_final, nombre_grupo_pa, nombre_grupo_sv, sum(personal_real)::BIGINT AS total_real,
         round(sum(personal_estimado), 2) AS total_estimado, count(*) AS servicios,
         round(sum(personal_real) - sum(personal_estimado), 2) AS diferencia,
         CASE WHEN sum(personal_estimado) > 0 THEN round(sum(personal_real) / sum(personal_estimado) * 100, 2)
              ELSE 0.0 END AS cobertura
  FROM merged_result GROUP BY job_id, cliente_final, nombre_grupo_pa, nombre_grupo_sv)""")

# ------------------------------------------------------------------ dashboard

# Example selection: sector MINERIA and macro-zone MACRO NORTE, other filters blank.
_FILTER_OK = """coalesce(sector_sv = 'MINERIA' OR sector_pa = 'MINERIA', false)
  AND coalesce(macrozona_sv = 'MACRO NORTE', false)"""

FILTERED_DETAIL_SQL = over_merged(f"""
SELECT job_id, clave, cliente_final, unidad_str, servicio_limpio, personal_real, personal_estimado, diferencia, estado
FROM merged_result WHERE {_FILTER_OK}""")

FILTERED_KPIS_SQL = over_merged(f"""
SELECT job_id,
       coalesce(sum(personal_real) FILTER (WHERE ok), 0)::BIGINT AS total_personal_asignado,
       round(coalesce(sum(personal_estimado) FILTER (WHERE ok), 0), 2) AS total_servicio_vivo,
       count(*) FILTER (WHERE ok AND personal_real > 0 AND personal_estimado > 0) AS coincidencias,
       round(coalesce(sum(personal_real) FILTER (WHERE ok), 0) - coalesce(sum(personal_estimado) FILTER (WHERE ok), 0), 2)
         AS diferencia_total,
       CASE WHEN coalesce(sum(personal_estimado) FILTER (WHERE ok), 0) > 0
            THEN round(sum(personal_real) FILTER (WHERE ok) / sum(personal_estimado) FILTER (WHERE ok) * 100, 2)
            ELSE 0.0 END AS cobertura_porcentaje,
       CASE WHEN coalesce(sum(personal_estimado) FILTER (WHERE ok), 0) > 0
            THEN round((sum(personal_real) FILTER (WHERE ok) - sum(personal_estimado) FILTER (WHERE ok))
                       / sum(personal_estimado) FILTER (WHERE ok) * 100, 2)
            ELSE 0.0 END AS cobertura_diferencial,
       count(*) FILTER (WHERE ok) AS total_servicios
FROM (SELECT *, {_FILTER_OK} AS ok FROM merged_result) GROUP BY job_id""")


def _facet_sql(facet: str, cols: list[str], cond: str = "true") -> str:
    picks = []
    for c in cols:
        picks.append(f"coalesce(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' "
                     f"AND {cond}))), []::VARCHAR[])")
    expr = picks[-1]
    for p in reversed(picks[:-1]):
        expr = f"CASE WHEN len({p}) > 0 THEN {p} ELSE {expr} END"
    return f"SELECT job_id, '{facet}' AS facet, {expr} AS \"values\" FROM merged_result GROUP BY job_id"


_FACETS = [("macrozona", ["macrozona_sv"]), ("zona", ["zona_sv"]), ("compania", ["compania_sv", "compania_pa"]),
           ("grupo", ["nombre_grupo_sv", "nombre_grupo_pa"]), ("sector", ["sector_sv", "sector_pa"]),
           ("gerente", ["gerencia_sv", "gerencia_pa"])]

FACET_VALUES_SQL = over_merged("\nUNION ALL\n".join(_facet_sql(f, c) for f, c in _FACETS))

_SECTOR_OK = "coalesce(sector_sv = 'MINERIA' OR sector_pa = 'MINERIA', false)"
_MACRO_OK = "coalesce(macrozona_sv = 'MACRO NORTE', false)"
FACETS_INDEPENDENT_SQL = over_merged("\nUNION ALL\n".join(
    _facet_sql(f, c, _SECTOR_OK if f == "macrozona" else _MACRO_OK if f == "sector" else f"{_SECTOR_OK} AND {_MACRO_OK}")
    for f, c in _FACETS))

DETAIL_PAGE_SQL = over_merged("""
SELECT * FROM (
  SELECT job_id,
         row_number() OVER (PARTITION BY job_id ORDER BY diferencia DESC NULLS FIRST, clave,
                            cliente_final NULLS FIRST, unidad_str NULLS FIRST) AS pos,
         clave, cliente_final, unidad_str, servicio_limpio, personal_real, personal_estimado, diferencia,
         cobertura_pct, estado, count(*) OVER (PARTITION BY job_id) AS total,
         ceil(count(*) OVER (PARTITION BY job_id) / 20)::BIGINT AS total_pages
  FROM merged_result)
WHERE pos BETWEEN 21 AND 40""")

_ENTITY_CLIENTS = _entity_sql("cliente_final", "nombre_cliente_sv", "nombre_cliente_pa", "servicios")

PAGE_TOTALS_SQL = over_merged(f"""
SELECT job_id, count(*) AS rows, sum(pa)::BIGINT AS pa, sum(sv) AS sv, sum(pa) - sum(sv) AS diferencia,
       CASE WHEN sum(sv) > 0 THEN round(sum(pa) / sum(sv) * 100, 2) END AS cobertura,
       CASE WHEN sum(sv) > 0 THEN round((sum(pa) - sum(sv)) / sum(sv) * 100, 2) END AS diferencial_pct
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY pa DESC, cliente_final ASC NULLS FIRST) AS pos
      FROM ({_ENTITY_CLIENTS}))
WHERE pos <= 20 GROUP BY job_id""")

ENTITY_RATES_SQL = over_merged(f"""
SELECT job_id, cliente_final, pa, sv,
       CASE WHEN sv > 0 THEN round(pa / sv * 100, 2) END AS cobertura,
       CASE WHEN sv > 0 THEN round((pa - sv) / sv * 100, 2) END AS diferencial_pct,
       CASE WHEN sv <= 0 THEN 'Infinito' END AS label,
       CASE WHEN pa = 0 AND sv = 0 THEN 'SIN_DATOS' WHEN pa = 0 THEN 'SIN_PERSONAL' WHEN sv = 0 THEN 'NO_PLANIFICADO'
            WHEN pa = sv THEN 'EXACTO' WHEN pa > sv THEN 'SOBRECARGA' ELSE 'FALTA' END AS estado_entidad
FROM ({_ENTITY_CLIENTS})""")

SEARCH_DETAIL_SQL = over_merged("""
SELECT job_id, clave, cliente_final, nombre_cliente_pa, unidad_str, personal_real, personal_estimado, estado
FROM merged_result
WHERE regexp_matches(lower(cliente_final), 'sede|2010')
   OR regexp_matches(lower(coalesce(nombre_cliente_pa, '')), 'sede|2010')
   OR regexp_matches(lower(unidad_str), 'sede|2010')""")

SEARCH_ENTITY_SQL = over_merged(f"""
SELECT *, count(*) OVER (PARTITION BY job_id) AS total FROM ({_ENTITY_CLIENTS})
WHERE regexp_matches(lower(cliente_final), 'tavro|s.a.c') OR regexp_matches(lower(nombre), 'tavro|s.a.c')""")

# -------------------------------------------------------------- investigation

MISSING_IN_PLANNED_SQL = over_merged("""
SELECT job_id, clave, cliente_final, cod_unid, servicio_limpio, personal_real, estado
FROM merged_result WHERE personal_real > 0 AND personal_estimado = 0""")

MISSING_IN_ACTUAL_SQL = over_merged("""
SELECT job_id, clave, cliente_final_right, unidad_str, servicio_limpio_right, personal_estimado, estado
FROM merged_result WHERE personal_real = 0 AND personal_estimado > 0""")

MISSING_SUMMARY_SQL = over_merged("""
SELECT job_id, count(*) AS total_records,
       count(*) FILTER (WHERE personal_real > 0 AND personal_estimado > 0) AS complete_records,
       count(*) FILTER (WHERE personal_real > 0 AND personal_estimado = 0) AS missing_in_sv_count,
       count(*) FILTER (WHERE personal_real = 0 AND personal_estimado > 0) AS missing_in_pa_count,
       count(*) FILTER (WHERE personal_real = 0 AND personal_estimado = 0) AS completely_missing,
       round(count(*) FILTER (WHERE personal_real > 0 AND personal_estimado > 0) * 100.0 / count(*), 2)
         AS completeness_percentage
FROM merged_result GROUP BY job_id""")

RUN_TOTALS_SQL = over_merged("""
SELECT job_id, count(*) AS total_services_analyzed, sum(personal_real)::BIGINT AS total_personal_real,
       round(sum(personal_estimado), 2) AS total_personal_estimado, round(sum(diferencia), 2) AS total_diferencia
FROM merged_result GROUP BY job_id""")

DISCREPANCIES_SQL = over_merged("""
SELECT job_id, clave, cliente_final, unidad_str, servicio_limpio, personal_real, personal_estimado, diferencia,
       cobertura_pct, estado
FROM merged_result WHERE abs(diferencia) > 50""")

TOP_DIFFERENCES_SQL = over_merged("""
SELECT * FROM (
  SELECT job_id,
         row_number() OVER (PARTITION BY job_id ORDER BY diferencia DESC, clave, cliente_final NULLS FIRST,
                            unidad_str NULLS FIRST)::INTEGER AS rank,
         clave, cliente_final, nombre_cliente_pa, cod_unid, servicio_limpio, personal_real, personal_estimado,
         diferencia, cobertura_pct, estado
  FROM merged_result)
WHERE rank <= 40""")

# The most frequent raw client code of the actual rows (copies once) and its most frequent unit.
_ENTITY_CTE = """,
top_client AS (
  SELECT cod_cliente AS x FROM (SELECT DISTINCT * FROM assigned_staff) WHERE cod_cliente IS NOT NULL
  GROUP BY cod_cliente ORDER BY count(*) DESC, cod_cliente LIMIT 1
),
top_unit AS (
  SELECT cod_unid AS u FROM (SELECT DISTINCT * FROM assigned_staff)
  WHERE cod_cliente = (SELECT x FROM top_client) AND cod_unid IS NOT NULL
  GROUP BY cod_unid ORDER BY count(*) DESC, cod_unid LIMIT 1
)"""

ENTITY_INVESTIGATION_SQL = "WITH " + MERGED_CTES.strip() + _ENTITY_CTE + """
SELECT job_id,
       count(*) FILTER (WHERE mine) AS total_records,
       count(*) FILTER (WHERE mine AND personal_real > 0) AS records_with_personal_real,
       count(*) FILTER (WHERE mine AND personal_estimado > 0) AS records_with_personal_estimado,
       count(*) FILTER (WHERE mine AND personal_real = 0 AND personal_estimado = 0) AS missing_records,
       coalesce(bool_or(mine AND (cod_unid = (SELECT u FROM top_unit) OR unidad_str = (SELECT u FROM top_unit))),
                false) AS unit_found
FROM (SELECT *, coalesce(cliente_final = (SELECT x FROM top_client), false) AS mine FROM merged_result)
GROUP BY job_id"""

SAFE_KEY_SQL = "WITH " + SIDES_CTES.strip() + """,
j AS (
  SELECT coalesce(a.job_id, p.job_id) AS job_id, coalesce(a.cliente_final, p.cliente_final) AS cliente,
         coalesce(a.cod_unid, p.unidad_str) AS unidad, coalesce(a.servicio_limpio, p.servicio_limpio) AS servicio,
         coalesce(a.personal_real, 0)::BIGINT AS personal_real, coalesce(p.personal_estimado, 0)::DOUBLE AS personal_estimado
  FROM side_actual a FULL OUTER JOIN side_planned p
    ON a.job_id = p.job_id AND a.cliente_final = p.cliente_final AND a.cod_unid = p.unidad_str
   AND a.servicio_limpio = p.servicio_limpio
)
SELECT job_id, cliente, unidad, servicio, cliente || '_' || unidad || '_' || servicio AS clave, personal_real,
       personal_estimado, round(personal_real - personal_estimado, 2) AS diferencia,
       CASE WHEN personal_estimado > 0 THEN round(personal_real / personal_estimado * 100, 2) ELSE 0.0 END
         AS cobertura_pct,
       CASE WHEN personal_real = 0 AND personal_estimado = 0 THEN 'SIN_DATOS'
            WHEN personal_real = 0 THEN 'SIN_PERSONAL'
            WHEN personal_estimado = 0 THEN 'NO_PLANIFICADO'
            WHEN personal_real = personal_estimado THEN 'EXACTO'
            WHEN personal_real > personal_estimado THEN 'SOBRECARGA'
            ELSE 'FALTA' END AS estado
FROM j"""


# ------------------------------------------------------------ other modes

_TOKENS = "('--------', '-', '', '#N/A')"


def _tokens_to_null(table: str, text_cols: list[str], other_cols: list[str]) -> str:
    cells = ", ".join(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in text_cols)
    return f"(SELECT {', '.join(other_cols)}, {cells} FROM {table})"


_STANDALONE_ACTUAL = _tokens_to_null(
    "assigned_staff",
    ["estado", "cod_cliente", "cod_unid", "cod_servicio", "cod_grupo", "tipo_compania", "cliente", "unidad",
     "tipo_servicio", "grupo", "lider_zonal", "jefe_operaciones", "gerente_regional", "sector", "departamento"],
    ["row_id", "job_id", "row_no"])
_STANDALONE_PLANNED = _tokens_to_null(
    "planned_services",
    ["estado", "cliente", "unidad", "servicio", "nombre_servicio", "grupo", "tipo_planilla", "nombre_cliente",
     "nombre_unidad", "zona", "macrozona", "nombre_grupo", "lider_zonal", "gerente", "jefe", "sector"],
    ["row_id", "job_id", "row_no", "required_qty"])

RECONCILE_STANDALONE_SQL = "WITH " + (_sides_ctes(_STANDALONE_ACTUAL, _STANDALONE_PLANNED) + _MERGE_CTES).strip() + """
SELECT job_id, clave, coalesce(cliente_final, cliente_final_right) AS cliente,
       coalesce(cod_unid, unidad_str) AS unidad, coalesce(servicio_limpio, servicio_limpio_right) AS servicio,
       personal_real, personal_estimado, diferencia, cobertura_pct, estado
FROM merged_result"""

SIDE_ROW_ACCOUNTING_SQL = "WITH " + SIDES_CTES.strip() + """,
a AS (
  SELECT job_id, count(*) AS pa_rows,
         count(*) FILTER (WHERE NOT ok_status) AS pa_excluded_status,
         count(*) FILTER (WHERE ok_status AND NOT ok_key) AS pa_invalid_key,
         count(*) FILTER (WHERE ok_status AND ok_key) AS pa_kept
  FROM (SELECT job_id,
               coalesce(estado NOT IN ('ACTIVO - PARA BAJA', 'ACTIVO - PARA BAJA 2', 'ACTIVO - ALTA NUEVA - PARA BAJA',
                                       'ACTIVO - ALTA NUEVA - PARA BAJA 2', 'ALTA NUEVA - PARA BAJA',
                                       'ALTA NUEVA - PARA BAJA 2'), false) AS ok_status,
               coalesce(cliente_final NOT IN ('', '-') AND cod_unid NOT IN ('', '-')
                        AND servicio_limpio NOT IN ('', '-'), false) AS ok_key
        FROM a_key)
  GROUP BY job_id
),
p AS (
  SELECT job_id, count(*) AS sv_rows, count(*) FILTER (WHERE NOT approved) AS sv_not_approved,
         count(*) FILTER (WHERE approved AND NOT ok_key) AS sv_invalid_key,
         count(*) FILTER (WHERE approved AND ok_key) AS sv_kept
  FROM (SELECT job_id, approved,
               coalesce(cliente_final NOT IN ('', '-') AND unidad_str NOT IN ('', '-')
                        AND servicio_limpio NOT IN ('', '-'), false) AS ok_key
        FROM p_key)
  GROUP BY job_id
)
SELECT coalesce(a.job_id, p.job_id) AS job_id,
       coalesce(pa_rows, 0) AS pa_rows, coalesce(pa_excluded_status, 0) AS pa_excluded_status,
       coalesce(pa_invalid_key, 0) AS pa_invalid_key, coalesce(pa_kept, 0) AS pa_kept,
       coalesce(sv_rows, 0) AS sv_rows, coalesce(sv_not_approved, 0) AS sv_not_approved,
       coalesce(sv_invalid_key, 0) AS sv_invalid_key, coalesce(sv_kept, 0) AS sv_kept
FROM a FULL OUTER JOIN p USING (job_id)"""

SOURCE_ENTITY_LOOKUP_SQL = "WITH " + SIDES_CTES.strip() + _ENTITY_CTE + """,
raw_a AS (
  SELECT r.job_id, r.row_id,
         coalesce(k.estado NOT IN ('ACTIVO - PARA BAJA', 'ACTIVO - PARA BAJA 2', 'ACTIVO - ALTA NUEVA - PARA BAJA',
                                   'ACTIVO - ALTA NUEVA - PARA BAJA 2', 'ALTA NUEVA - PARA BAJA',
                                   'ALTA NUEVA - PARA BAJA 2')
                  AND k.cliente_final NOT IN ('', '-') AND k.cod_unid NOT IN ('', '-')
                  AND k.servicio_limpio NOT IN ('', '-'), false) AS kept
  FROM (SELECT DISTINCT * FROM assigned_staff) r JOIN a_key k USING (row_id)
  WHERE """ + _strip("r.cod_cliente") + """ = (SELECT x FROM top_client)
),
raw_p AS (
  SELECT r.job_id, r.required_qty,
         coalesce(k.approved AND k.cliente_final NOT IN ('', '-') AND k.unidad_str NOT IN ('', '-')
                  AND k.servicio_limpio NOT IN ('', '-'), false) AS kept
  FROM planned_services r JOIN p_key k USING (row_id)
  WHERE """ + _strip("r.cliente") + """ = (SELECT x FROM top_client)
),
jobs AS (SELECT job_id FROM assigned_staff UNION SELECT job_id FROM planned_services)
SELECT j.job_id,
       (SELECT count(*) FROM raw_a WHERE raw_a.job_id = j.job_id) AS raw_actual_rows,
       (SELECT count(*) FROM raw_a WHERE raw_a.job_id = j.job_id AND kept) AS kept_actual_rows,
       (SELECT count(*) FROM raw_p WHERE raw_p.job_id = j.job_id) AS raw_planned_rows,
       (SELECT count(*) FROM raw_p WHERE raw_p.job_id = j.job_id AND kept) AS kept_planned_rows,
       (SELECT round(coalesce(sum(coalesce(required_qty, 0)), 0), 2) FROM raw_p
         WHERE raw_p.job_id = j.job_id AND kept) AS kept_planned_qty
FROM jobs j"""

ANALYSIS_REPORT_SQL = over_merged("""
SELECT job_id, 'Resultado_Final' AS sheet, count(*) AS rows FROM merged_result GROUP BY job_id
UNION ALL SELECT DISTINCT job_id, 'Estadisticas', 10 FROM merged_result
UNION ALL SELECT DISTINCT job_id, 'Investigacion', 10 FROM merged_result""")

NOTEBOOK_REPORT_SQL = "WITH " + MERGED_CTES.strip() + _ENTITY_CTE + """
SELECT job_id, 'Resultado_Completo' AS sheet, count(*) AS rows FROM merged_result GROUP BY job_id
UNION ALL
SELECT job_id, 'Analisis_Entidad', count(*) FROM merged_result
WHERE cliente_final = (SELECT x FROM top_client) GROUP BY job_id
UNION ALL
SELECT job_id, 'Discrepancias_Mayores', count(*) FROM merged_result WHERE abs(diferencia) > 50 GROUP BY job_id
UNION ALL
SELECT job_id, 'Resumen_por_Cliente', count(DISTINCT (cliente_final, nombre_grupo_pa, nombre_grupo_sv))
FROM merged_result GROUP BY job_id
UNION ALL
SELECT job_id, 'Top_Diferencias', least(count(*), 40) FROM merged_result GROUP BY job_id"""


def _text(x: str) -> str:
    """Report text of a 2-decimal double: '%.2f' without one trailing zero."""
    return f"regexp_replace(printf('%.2f', {x}), '(\\.\\d)0$', '\\1')"


STATS_REPORT_SQL = over_merged(f""", s AS (
  SELECT job_id, count(*) AS total,
         count(*) FILTER (WHERE personal_real > 0 AND personal_estimado > 0) AS complete,
         count(*) FILTER (WHERE personal_real = 0 AND personal_estimado > 0) AS miss_pa,
         count(*) FILTER (WHERE personal_real > 0 AND personal_estimado = 0) AS miss_sv,
         count(*) FILTER (WHERE personal_real = 0 AND personal_estimado = 0) AS both_missing,
         round(count(*) FILTER (WHERE personal_real > 0 AND personal_estimado > 0) * 100.0 / count(*), 2) AS pct,
         sum(personal_real)::BIGINT AS real, round(sum(personal_estimado), 2) AS est, round(sum(diferencia), 2) AS dif
  FROM merged_result GROUP BY job_id
)
SELECT job_id, metrica, valor FROM s, LATERAL (VALUES
  ('Total de Registros', total::VARCHAR), ('Registros Completos', complete::VARCHAR),
  ('Faltantes en PA', miss_pa::VARCHAR), ('Faltantes en SV', miss_sv::VARCHAR),
  ('Completamente Faltantes', both_missing::VARCHAR), ('Porcentaje de Completitud', {_text('pct')} || '%'),
  ('Total Personal Real', real::VARCHAR), ('Total Personal Estimado', {_text('est')}),
  ('Total Diferencia', {_text('dif')}), ('Servicios Analizados', total::VARCHAR)) AS v(metrica, valor)""")
