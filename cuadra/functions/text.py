"""Text column expressions shared by every cleaning step.

All helpers return Spark ``Column`` expressions built from JVM-side
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra._ship import ship_by_value

# Functions here run inside Python workers; ship them with the task so
# executors need not have this package installed.
ship_by_value(__name__)

# Unicode white space (the White_Space property): ASCII blanks and controls
# \t \n \v \f \r, next line, no-break space, ogham space, U+2000..U+200A,
# line and paragraph separators, narrow no-break, math and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_NON_SPACE_WS = WHITE_SPACE.replace(" ", "")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    Plain ``trim()`` removes only the space character, not tabs or no-break
    spaces, which the uploaded sheets carry.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Strip outer white space, collapse inner runs to one space, upper-case.

    Other white space characters become spaces with ``translate`` (a
    character map, no regular expression); only values that then hold a
    double space go through a regular expression.
    """
    spaced = F.translate(strip_ws(c), _NON_SPACE_WS, " " * len(_NON_SPACE_WS))
    single = F.when(F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    return F.upper(single)


def blank_to_null(c: str | Column) -> Column:
    """'' becomes null; other values unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def is_blank(c: str | Column) -> Column:
    """True when the value is null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_valid_key(c: str | Column) -> Column:
    """A key part is usable when it is not null, not '' and not '-'."""
    c = _col(c)
    return c.isNotNull() & (c != "") & (c != "-")


def client_or_group(client: str | Column, group: str | Column, placeholder: str | None = None) -> Column:
    """Client code, else the group code when the client is null or '', else ``placeholder``."""
    c, g = _col(client), _col(group)
    out = F.when(is_blank(c), g).otherwise(c)
    return out if placeholder is None else F.coalesce(F.when(~is_blank(out), out), F.lit(placeholder))


def null_tokens(c: str | Column, tokens: tuple[str, ...]) -> Column:
    """Cells exactly equal to one of ``tokens`` become null (no trimming)."""
    c = _col(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def join_key(*parts: str | Column) -> Column:
    """Composite text key ``a_b_c``; null in any part gives null."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(_col(p))
    return F.concat(*cols)


def _norm_header_py(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFKD", value.strip())
    text = text.encode("ascii", "ignore").decode("ascii")
    text = re.sub(r"[_\-.]", " ", text).upper()
    return " ".join(text.split())


@F.pandas_udf(T.StringType())
def _norm_header_udf(values: pd.Series) -> pd.Series:
    return values.map(_norm_header_py, na_action="ignore")


def norm_header(c: str | Column) -> Column:
    """Header normalisation used to match sheet headers against names.

    Strip, decompose accents (NFKD) and drop what is not ASCII, turn
    ``_ - .`` into spaces, upper-case and collapse spaces. Spark SQL has no
    Unicode normalisation function, so this one step runs as an Arrow-batched
    pandas function; it only ever sees header candidate cells.
    """
    return _norm_header_udf(_col(c))


def norm_header_py(value: str | None) -> str | None:
    """The same normalisation for names known on the driver (spec constants)."""
    return _norm_header_py(value)
