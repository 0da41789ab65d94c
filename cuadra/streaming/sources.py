"""Streaming sources and run folders.

Tables arrive as folders of Parquet files; a stream reads new files in
order. A table stored as one Parquet file is read through a glob matching
just that file, since the file source lists folders.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cuadra.session import ensure_checkpoint_dir
from cuadra.sources.tables import table_path


def stream_path(path: str) -> str:
    """A path the file stream source can list: the folder, or a glob for one file."""
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.replace("file:", "", 1)):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files in arrival order with the stored schema."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_batches(like: DataFrame, table: str) -> DataFrame:
    """The rows that batches have written below ``table``, in folders named batch_id=<n>, with that number.

    ``like`` gives the columns, so a table without rows can be read too.
    """
    schema = T.StructType([*like.schema.fields, T.StructField("batch_id", T.LongType())])
    return like.sparkSession.read.schema(schema).parquet(table)


def run_folder(spark: SparkSession, job: str, base: str) -> str:
    """Stable folder for one job's checkpoints and outputs over one input folder.

    Lives under the cluster's checkpoint folder, so a restarted job finds its
    checkpoint and resumes instead of starting over.
    """
    root = ensure_checkpoint_dir(spark)
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/cuadra/{job}-{digest}"
