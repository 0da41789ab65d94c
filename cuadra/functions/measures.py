"""Reconciliation measures: difference, coverage and status per key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reconciliation statuses, in the order their cases are tested.
SIN_DATOS = "SIN_DATOS"
SIN_PERSONAL = "SIN_PERSONAL"
NO_PLANIFICADO = "NO_PLANIFICADO"
EXACTO = "EXACTO"
SOBRECARGA = "SOBRECARGA"
FALTA = "FALTA"
STATUSES = (SIN_DATOS, SIN_PERSONAL, NO_PLANIFICADO, EXACTO, SOBRECARGA, FALTA)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_pct(num: str | Column, den: str | Column, default: Column | None = None) -> Column:
    """round(num / den * 100, 2) when den > 0, else ``default`` (0.0 by default).

    The division sits inside ``when`` so ANSI mode never sees a zero divisor.
    """
    num, den = _col(num), _col(den)
    if default is None:
        default = F.lit(0.0)
    return F.when(den > 0, F.round(num / den * 100, 2)).otherwise(default)


def diff_pct(num: str | Column, den: str | Column, default: Column | None = None) -> Column:
    """round((num - den) / den * 100, 2) when den > 0, else ``default``."""
    num, den = _col(num), _col(den)
    if default is None:
        default = F.lit(0.0)
    return F.when(den > 0, F.round((num - den) / den * 100, 2)).otherwise(default)


def status(real: str | Column, planned: str | Column) -> Column:
    """Reconciliation status by the first true case.

    Both 0: SIN_DATOS; real 0: SIN_PERSONAL; planned 0: NO_PLANIFICADO;
    equal: EXACTO; real greater: SOBRECARGA; otherwise FALTA. Negative
    planned values go through the same cases.
    """
    r, p = _col(real), _col(planned)
    return (
        F.when((r == 0) & (p == 0), F.lit(SIN_DATOS))
        .when(r == 0, F.lit(SIN_PERSONAL))
        .when(p == 0, F.lit(NO_PLANIFICADO))
        .when(r == p, F.lit(EXACTO))
        .when(r > p, F.lit(SOBRECARGA))
        .otherwise(F.lit(FALTA))
    )


def with_measures(df, real: str = "personal_real", planned: str = "personal_estimado"):
    """Add diferencia, cobertura_pct and estado to a frame of per-key totals."""
    r, p = F.col(real), F.col(planned)
    return df.withColumns(
        {
            "diferencia": F.round(r - p, 2),
            "cobertura_pct": ratio_pct(r, p),
            "estado": status(r, p),
        }
    )
