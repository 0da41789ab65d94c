"""Runnable investigation and report queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators import causes, merge, sides
from cuadra.operators import investigate as inv
from cuadra.plans.reconciliation import actual_rows, merged_figures, merged_result, most_frequent_client, planned_rows
from cuadra.session import materialize

# Difference above which a key counts as a large discrepancy.
DISCREPANCY_THRESHOLD = 50


def missing_in_planned(spark: SparkSession, base: str) -> DataFrame:
    return inv.missing_in_planned(merged_figures(spark, base))


def missing_in_actual(spark: SparkSession, base: str) -> DataFrame:
    return inv.missing_in_actual(merged_figures(spark, base))


def missing_summary(spark: SparkSession, base: str) -> DataFrame:
    return inv.missing_summary(merged_figures(spark, base))


def run_totals(spark: SparkSession, base: str) -> DataFrame:
    return inv.run_totals(merged_figures(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return inv.run_summary(merged_figures(spark, base))


def entity_investigation(spark: SparkSession, base: str, client: str | None = None,
                         unit: str | None = None) -> DataFrame:
    """Drill-down on one client; by default the most frequent one and its main unit."""
    if client is None:
        client, unit = most_frequent_client(spark, base)
    return inv.entity_investigation(merged_result(spark, base), client, unit)


def discrepancies(spark: SparkSession, base: str, threshold: float = DISCREPANCY_THRESHOLD) -> DataFrame:
    return inv.discrepancies(merged_result(spark, base), threshold)


def top_differences(spark: SparkSession, base: str) -> DataFrame:
    return inv.top_differences(merged_result(spark, base))


def stats_report(spark: SparkSession, base: str) -> DataFrame:
    return inv.stats_report(merged_result(spark, base))


def investigation_report(spark: SparkSession, base: str, client: str | None = None,
                         unit: str | None = None) -> DataFrame:
    if client is None:
        client, unit = most_frequent_client(spark, base)
    return inv.investigation_report(merged_result(spark, base), client, unit)


def missing_causes(spark: SparkSession, base: str) -> DataFrame:
    """Why each unplanned or unstaffed service has no match on the other side."""
    staff, planned = actual_rows(spark, base), planned_rows(spark, base)
    actual_side, planned_side = materialize(sides.side_actual(staff)), materialize(sides.side_planned(planned))
    return causes.missing_causes(
        merge.merged_result(actual_side, planned_side), actual_side, planned_side,
        sides.clean_actual_rows(staff).where("not status_ok"), sides.clean_planned_rows(planned).where("not approved"))
