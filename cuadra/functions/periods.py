"""Period (month) helpers: UTC dates, 'YYYY-MM' values and Spanish labels.

Dates are derived from epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, used in period labels.
MONTHS_ES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# A valid month parameter: four digits, '-', month 01 to 12.
PERIOD_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def effective_period(period_month: str | Column, created_at: str | Column) -> Column:
    """period_month, or the first day of created_at's UTC month when null."""
    return F.coalesce(_col(period_month), month_start(utc_date(created_at)))


def period_value(d: str | Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def period_label(d: str | Column) -> Column:
    """Spanish label such as 'Enero 2026'."""
    d = _col(d)
    names = F.array(*[F.lit(m) for m in MONTHS_ES])
    return F.concat(F.element_at(names, F.month(d)), F.lit(" "), F.year(d).cast("string"))


def parse_period(raw: str | Column) -> Column:
    """First-of-month date for a valid 'YYYY-MM' text, else null."""
    raw = _col(raw)
    return F.when(raw.rlike(PERIOD_PATTERN), F.to_date(F.concat(raw, F.lit("-01")), "yyyy-MM-dd"))


def previous_month(d: str | Column) -> Column:
    """First day of the calendar month before ``d``'s month."""
    return F.add_months(month_start(d), -1)
