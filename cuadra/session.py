"""Spark session settings for reconciliation workloads.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and command-line use. ``checkpoint_dir`` reads the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library expects: UTC dates and adaptive
# execution (partition coalescing, skew splitting, runtime broadcast choice).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "cuadra", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's checkpoint folder; ``fallback`` only where none is set.

    Jobs that cut lineage or keep streaming state must write to storage every
    executor can reach, so on a cluster ``spark.checkpoint.dir`` must be set.
    A fallback is for sessions whose executors run in the same process as the
    driver; any other session without the setting is an error.
    """
    value = checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        if fallback is None:
            fallback = tempfile.mkdtemp(prefix="cuadra-checkpoints-")
        os.makedirs(fallback, exist_ok=True)
        value = fallback.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For results that several later aggregates read: each reads the written
    rows instead of recomputing the lineage, and a lost executor costs a
    re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
