"""Comparing two runs of a result: row differences and key differences.

Used to check that two runs of the same analysis agree, or to list what
changed between them. Both are distributed set operations; nothing is
collected unless the caller asks for counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows only in ``left`` or only in ``right`` (multiset difference both ways), with ``side``."""
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(f"different columns: {sorted(left.columns)} vs {sorted(right.columns)}")
    right = right.select(*left.columns)
    only_left = left.exceptAll(right).withColumn("side", F.lit("only_left"))
    only_right = right.exceptAll(left).withColumn("side", F.lit("only_right"))
    return only_left.unionByName(only_right)


def key_diff(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present on one side only, with ``side``; null keys compare equal."""
    lk = left.select(*keys).distinct()
    rk = right.select(*keys).distinct()
    cond = [lk[k].eqNullSafe(rk[k]) for k in keys]
    only_left = lk.join(rk, cond, "left_anti").withColumn("side", F.lit("only_left"))
    only_right = rk.join(lk, [rk[k].eqNullSafe(lk[k]) for k in keys], "left_anti").withColumn(
        "side", F.lit("only_right"))
    return only_left.unionByName(only_right)


def frames_equal(left: DataFrame, right: DataFrame) -> bool:
    """Same columns and the same rows (as multisets); two counts reach the driver."""
    if sorted(left.columns) != sorted(right.columns):
        return False
    return row_diff(left, right).limit(1).count() == 0
