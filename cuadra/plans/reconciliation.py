"""Runnable reconciliation queries over a folder of tables.

Each function takes ``(spark, base)`` where ``base`` holds one Parquet
dataset per table, reads what it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import merge, metrics, rollups, sides, transfers
from cuadra.session import materialize
from cuadra.sources.tables import by_copy_key, read_table


def actual_rows(spark: SparkSession, base: str) -> DataFrame:
    return by_copy_key(read_table(spark, base, "assigned_staff"), "assigned_staff")


def planned_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "planned_services")


def side_actual(spark: SparkSession, base: str) -> DataFrame:
    """Assigned staff per job aggregated to head-count per cleaned key."""
    return sides.side_actual(actual_rows(spark, base))


def side_planned(spark: SparkSession, base: str) -> DataFrame:
    """Approved planned lines per job aggregated to head-count per cleaned key."""
    return sides.side_planned(planned_rows(spark, base))


def merged_result(spark: SparkSession, base: str) -> DataFrame:
    """Full reconciliation per job on the text key, with measures and status."""
    return merge.merged_result(side_actual(spark, base), side_planned(spark, base))


def merged_figures(spark: SparkSession, base: str) -> DataFrame:
    """The merged result without the actual side's names, for queries that need only keys and figures."""
    actual = sides.side_actual(actual_rows(spark, base), attributes=())
    return merge.merged_result(actual, side_planned(spark, base))


def merged_result_coalesced(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation with key columns filled from whichever side has them."""
    return merge.coalesce_keys(merged_figures(spark, base))


def merged_result_safe_key(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation matching sides on the three key columns themselves."""
    return merge.merged_safe_key(side_actual(spark, base), side_planned(spark, base))


def staff_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Surplus staff that could fill open posts of the same service, site by site."""
    return transfers.staff_transfers(merged_result_safe_key(spark, base))


def reconcile_standalone(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation as the stand-alone run does it: placeholder cells become null first."""
    staff = sides.replace_null_tokens(actual_rows(spark, base), sides.ACTUAL_TEXT_COLUMNS)
    planned = sides.replace_null_tokens(planned_rows(spark, base), sides.PLANNED_TEXT_COLUMNS)
    merged = merge.merged_result(sides.side_actual(staff), sides.side_planned(planned))
    return merge.coalesce_keys(merged).drop("side")


def side_row_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Per job: input rows per side and rows each cleaning rule removed."""
    return sides.side_row_accounting(actual_rows(spark, base), planned_rows(spark, base))


def most_frequent_client(spark: SparkSession, base: str) -> tuple[str | None, str | None]:
    """The most frequent client code of the actual rows and its most frequent unit.

    Used as the default drill-down entity. Only the two winning values reach
    the driver; both come from one count of rows by client and unit.
    """
    staff = actual_rows(spark, base).select("row_id", "cod_cliente", "cod_unid").distinct()
    staff = materialize(staff.filter(F.col("cod_cliente").isNotNull()).groupBy("cod_cliente", "cod_unid").count())
    top = (
        staff.groupBy("cod_cliente").agg(F.sum("count").alias("count"))
        .orderBy(F.col("count").desc(), F.col("cod_cliente").asc())
        .first()
    )
    if top is None:
        return None, None
    client = top["cod_cliente"]
    unit = (
        staff.filter((F.col("cod_cliente") == client) & F.col("cod_unid").isNotNull())
        .orderBy(F.col("count").desc(), F.col("cod_unid").asc())
        .first()
    )
    return client, (unit["cod_unid"] if unit else None)


def source_entity_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Raw and kept rows of the most frequent client on each side, per job."""
    client, _ = most_frequent_client(spark, base)
    return sides.source_entity_lookup(actual_rows(spark, base), planned_rows(spark, base), client)


def kpis(spark: SparkSession, base: str) -> DataFrame:
    return rollups.kpis(merged_figures(spark, base))


def by_status(spark: SparkSession, base: str) -> DataFrame:
    return rollups.by_status(merged_figures(spark, base))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rollups.status_distribution(merged_figures(spark, base))


def by_zone(spark: SparkSession, base: str) -> DataFrame:
    return rollups.by_zone(merged_figures(spark, base))


def by_macrozone(spark: SparkSession, base: str) -> DataFrame:
    return rollups.by_macrozone(merged_figures(spark, base))


def by_group(spark: SparkSession, base: str) -> DataFrame:
    return rollups.by_group(merged_figures(spark, base))


def top_clients(spark: SparkSession, base: str) -> DataFrame:
    return rollups.top_entities(merged_result(spark, base), "clients")


def top_units(spark: SparkSession, base: str) -> DataFrame:
    return rollups.top_entities(merged_result(spark, base), "units")


def top_services(spark: SparkSession, base: str) -> DataFrame:
    return rollups.top_entities(merged_result(spark, base), "services", count_name="registros")


def entity_clients(spark: SparkSession, base: str) -> DataFrame:
    return rollups.entity_table(merged_result(spark, base), "clients")


def entity_units(spark: SparkSession, base: str) -> DataFrame:
    return rollups.entity_table(merged_result(spark, base), "units")


def entity_services(spark: SparkSession, base: str) -> DataFrame:
    return rollups.entity_table(merged_result(spark, base), "services")


def entity_rates(spark: SparkSession, base: str) -> DataFrame:
    return rollups.entity_rates(entity_clients(spark, base))


def client_group_summary(spark: SparkSession, base: str) -> DataFrame:
    return rollups.client_group_summary(merged_result(spark, base))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return rollups.distinct_counts(merged_figures(spark, base))


def metrics_document(spark: SparkSession, base: str) -> DataFrame:
    """One nested metrics document per job for the dashboard.

    Its nine parts all read the merged rows, so they are checkpointed once.
    """
    return metrics.metrics_document(materialize(merged_result(spark, base)))
