"""Why a service is staffed but not planned, or planned but not staffed.

The other side of a missing key is searched in reduced rows only (one per key
of a side), with equality joins on job, client and unit or service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.sides import ACTUAL_KEYS, PLANNED_KEYS

KEY = ("cliente", "unidad", "servicio")


def _named(df: DataFrame, keys, missing_in: str, *more) -> DataFrame:
    """Key columns under common names, tagged with the side on which a match would be missing."""
    return df.select("job_id", F.lit(missing_in).alias("missing_in"), *[F.col(k).alias(n) for k, n in zip(keys, KEY)], *more)


def missing_causes(merged: DataFrame, actual_side: DataFrame, planned_side: DataFrame, dropped_actual: DataFrame,
                   dropped_planned: DataFrame) -> DataFrame:
    """One row per key that one side lacks, with the first cause that holds.

    ``zero_plan``: planned, but for nobody. ``status``: the other side has the
    key only in rows whose status does not count (``dropped_*``: cleaned rows
    of that kind). ``unit_format``: the other side writes the unit with or
    without a final '.0'. ``service_code``: the other side has the client's
    unit with the services in ``candidates``. ``absent``: none of these.
    """
    no_plan = merged.where("personal_real > 0 and personal_estimado = 0")
    no_staff = merged.where("personal_real = 0 and personal_estimado > 0")
    missing = _named(no_plan, ACTUAL_KEYS, "planned", F.col("personal_real").cast("double").alias("headcount"),
                     F.col("unidad_str").isNotNull().alias("zero"))
    missing = missing.unionByName(_named(
        no_staff, ("cliente_final_right", "unidad_str", "servicio_limpio_right"), "actual",
        F.col("personal_estimado").alias("headcount"), F.lit(False).alias("zero")))
    # Keys that hold '_' can meet several keys of the other side; each is explained once.
    missing = missing.groupBy("job_id", "missing_in", *KEY).agg(F.max("headcount").alias("headcount"), F.bool_or("zero").alias("zero"))

    other = _named(planned_side, PLANNED_KEYS, "planned").unionByName(_named(actual_side, ACTUAL_KEYS, "actual"))
    dropped = _named(dropped_planned, PLANNED_KEYS, "planned").unionByName(_named(dropped_actual, ACTUAL_KEYS, "actual"))
    dropped = dropped.distinct().withColumn("dropped", F.lit(True))
    plain_unit = F.regexp_replace("unidad", r"\.0$", "")
    formats = other.select("job_id", "missing_in", "cliente", plain_unit.alias("plain"), "servicio").distinct()
    services = other.groupBy("job_id", "missing_in", "cliente", "unidad").agg(F.array_sort(F.collect_set("servicio")).alias("services"))

    found = (
        missing.withColumn("plain", plain_unit)
        .join(dropped, ["job_id", "missing_in", *KEY], "left")
        .join(formats.withColumn("format", F.lit(True)), ["job_id", "missing_in", "cliente", "plain", "servicio"], "left")
        .join(services, ["job_id", "missing_in", "cliente", "unidad"], "left")
    )
    cause = (
        F.when(F.col("zero"), "zero_plan").when(F.col("dropped"), "status").when(F.col("format"), "unit_format")
        .when(F.size("services") > 0, "service_code").otherwise("absent")
    )
    none = F.array().cast("array<string>")
    return found.withColumn("cause", cause).select(
        "job_id", "missing_in", *KEY, "headcount", "cause",
        F.when(F.col("cause") == "service_code", F.col("services")).otherwise(none).alias("candidates"),
    )
