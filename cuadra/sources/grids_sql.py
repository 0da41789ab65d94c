"""Reference SQL (DuckDB dialect) for sheet header detection.

Tests run it in DuckDB and compare with the Spark result; the library never
executes it. Candidate names are normalised in Python by the same rule.
"""

from __future__ import annotations

from cuadra.functions.text import norm_header_py
from cuadra.sources.grids import HEADER_SCAN_ROWS, MIN_HEADER_SCORE, PLANNED_ALIASES, PLANNED_REQUIRED


def _candidates() -> str:
    aliases = dict(PLANNED_ALIASES)
    rows = []
    for name, _ in PLANNED_REQUIRED:
        for cand in (name, *aliases.get(name, ())):
            rows.append("('{}', '{}')".format(name.replace("'", "''"), norm_header_py(cand).replace("'", "''")))
    return ", ".join(rows)


def _norm(x: str) -> str:
    ascii_only = f"regexp_replace(strip_accents(trim({x})), '[^\\x00-\\x7F]', '', 'g')"
    spaced = f"regexp_replace({ascii_only}, '[_.-]', ' ', 'g')"
    return f"upper(trim(regexp_replace({spaced}, '\\s+', ' ', 'g')))"


GRID_HEADER_ROWS_SQL = f"""
WITH cand(name, norm) AS (VALUES {_candidates()}),
scan AS (SELECT file_id, job_id, row_no, cells FROM upload_grids WHERE side = 'planned' AND row_no < {HEADER_SCAN_ROWS}),
cells AS (SELECT file_id, row_no, unnest(cells) AS cell FROM scan),
hits AS (
  SELECT DISTINCT c.file_id, c.row_no, k.name
  FROM (SELECT file_id, row_no, {_norm('cell')} AS norm FROM cells WHERE cell IS NOT NULL) c
  JOIN cand k ON k.norm = c.norm WHERE c.norm <> ''
),
scores AS (
  SELECT s.file_id, s.job_id, s.row_no, count(h.name) AS score
  FROM scan s LEFT JOIN hits h ON h.file_id = s.file_id AND h.row_no = s.row_no
  GROUP BY s.file_id, s.job_id, s.row_no
)
SELECT file_id, job_id, arg_max(row_no, (score, -row_no))::INTEGER AS header_row, max(score)::INTEGER AS score,
       max(score) >= {MIN_HEADER_SCORE} AS ok
FROM scores GROUP BY file_id, job_id"""
