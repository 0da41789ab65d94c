"""Raw sheet files as cell grids, stable row numbers and tolerant typing.

Uploaded sheets exported as delimited text are read without a header into
the grid shape the ingestion expects (one row per sheet row, ``cells``
array, 0-based ``row_no``). Row numbers follow file order and are assigned
without a window over a whole file: each input split numbers its own rows
and split offsets come from a small per-split count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where the header is: on a given 0-based row (data after it), or on the
# first row with ``skip`` further rows dropped after it.
HEADER_AT_ROW = "at_row"
HEADER_SKIP_AFTER = "skip_after_header"


def number_rows(df: DataFrame, file_col: str = "_file", split_col: str = "_split",
                order_col: str = "_order") -> DataFrame:
    """Add a 0-based ``row_no`` per file in (split, order) order.

    Each split's rows are numbered within the split (a window over one
    split, bounded by the split size); a per-(file, split) count table gives
    each split's offset with a running sum over splits.
    """
    w_local = Window.partitionBy(file_col, split_col).orderBy(order_col)
    local = df.withColumn("_local", F.row_number().over(w_local) - 1)
    counts = df.groupBy(file_col, split_col).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(file_col).orderBy(split_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    out = local.join(offsets, [file_col, split_col])
    return out.withColumn("row_no", (F.col("_offset") + F.col("_local")).cast("int")).drop("_offset", "_local")


def read_csv_grid(spark: SparkSession, path: str, side: str, job_id: int | None = None, sep: str = ",",
                  encoding: str = "UTF-8", null_value: str | None = None) -> DataFrame:
    """Read delimited sheet files as grid rows (line_id, file_id, job_id, side, sheet_name, row_no, cells).

    Every cell is read as text. The sheet is as wide as its widest line by
    separators, which a first pass counts (title rows are narrower than the
    table, so the first line does not tell). ``file_id`` is a hash of the file
    path; rows keep file order through the scan's split start and a
    per-split increasing id.
    """
    separators = F.length("value") - F.length(F.replace("value", F.lit(sep), F.lit("")))
    widest = spark.read.text(path).agg(F.max(separators)).first()[0] or 0
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(widest // len(sep) + 1)])
    reader = spark.read.schema(schema).option("header", "false").option("sep", sep).option("encoding", encoding)
    reader = reader.option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    raw = reader.csv(path)
    cols = raw.columns
    df = raw.select(
        F.array(*[F.col(c) for c in cols]).alias("cells"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
    )
    # Trailing empty cells beyond a row's last value are not part of the row.
    df = df.withColumn("cells", _trim_trailing_nulls(F.col("cells")))
    numbered = number_rows(df)
    return numbered.select(
        F.xxhash64("_file", "row_no").alias("line_id"),
        F.xxhash64("_file").alias("file_id"),
        F.lit(job_id).cast("bigint").alias("job_id"),
        F.lit(side).alias("side"),
        F.element_at(F.split("_file", "/"), -1).alias("sheet_name"),
        "row_no",
        "cells",
    )


def _trim_trailing_nulls(cells):
    last = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(cells), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(F.get(cells, i - 1).isNotNull(), i).otherwise(acc),
    )
    return F.when(F.size(cells) == 0, cells).otherwise(F.slice(cells, 1, F.greatest(last, F.lit(1))))


def data_rows(grid: DataFrame, header_row: int = 0, mode: str = HEADER_AT_ROW, skip: int = 0) -> DataFrame:
    """Rows holding data under a header.

    ``at_row``: the header is on ``header_row``; later rows are data.
    ``skip_after_header``: the first row is the header and the ``skip``
    rows after it are dropped.
    """
    if mode == HEADER_AT_ROW:
        return grid.filter(F.col("row_no") > header_row)
    if mode == HEADER_SKIP_AFTER:
        return grid.filter(F.col("row_no") > skip)
    raise ValueError(f"unknown header mode {mode!r}")


def tolerant_cast(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, dict[str, bool]]:
    """Cast each named column, or leave the whole column as it is if any value fails.

    One aggregate counts, per column, values that are present but do not
    cast; only that one row of counts reaches the driver. Returns the new
    frame and which columns were cast.
    """
    checks = [
        F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c)
        for c, t in types.items() if c in df.columns
    ]
    if not checks:
        return df, {}
    bad = df.agg(*checks).first().asDict()
    cast = {c: bad[c] == 0 for c in bad}
    out = df.withColumns({c: F.col(c).cast(types[c]) for c, ok in cast.items() if ok})
    return out, cast


