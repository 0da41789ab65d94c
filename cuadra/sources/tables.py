"""Reading the input tables of a reconciliation deployment.

A deployment keeps one Parquet dataset per table under a base folder
(``<base>/<table>.parquet``). Readers return lazy DataFrames, so Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables whose rows may arrive more than once; the named column identifies
# copies of one row.
COPY_KEYS = {
    "assigned_staff": "row_id",
    "access_log": "request_id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table as it is stored."""
    return spark.read.parquet(table_path(base, name))


def by_copy_key(df: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` partitioned on the column that identifies copies.

    De-duplication needs that shuffle anyway and reuses it; doing it before
    the per-row work (cleaning, classification) spreads that work evenly,
    however the table is stored. Restrict rows first, so that dropped rows are
    not shuffled. Tables without copies stay as they are.
    """
    key = COPY_KEYS.get(name)
    return df.repartition(key) if key else df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``; without rows as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """No rows, made without Python workers, which a list of rows would start on the executors."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
