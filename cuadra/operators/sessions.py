"""Gap sessions per key that split hot keys across tasks.

Events of one key belong to one session while consecutive events are at
most ``gap`` apart. A window over the whole key would put a hot key (one
address sending a third of all requests) in one task. Instead:

1. Events are cut into fixed time chunks; sessions are found inside each
   (key, chunk) with window functions — a hot key spreads over its chunks.
2. Each chunk reduces to one summary row (first/last local session and
   their times); a window over these summaries per key (one row per chunk,
   not per event) decides which local sessions continue across chunk
   boundaries, carrying the global session start forward.
3. Local sessions take their global start and are summed per session.

The result is exactly the sequential sessionization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, keys: list[str], ts_us: str, gap_us: int, chunk_us: int = 3_600_000_000,
                 tie: str | None = None, first_n: int = 0) -> DataFrame:
    """One row per session: keys, session_start_us, last_us, n (events).

    ``events`` holds ``keys`` and a microsecond time column ``ts_us``. With
    ``first_n`` > 0 a ``first_us`` column holds the times of the session's
    first ``first_n`` events.
    """
    ev = events.select(*keys, F.col(ts_us).alias("_t"), *([F.col(tie)] if tie else [])).withColumn(
        "_chunk", F.floor(F.col("_t") / chunk_us))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col("_t")] + ([F.col(tie)] if tie else []))
    new = F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap_us, F.lit(True))
    ev = ev.withColumn("_new", new)
    ev = ev.withColumn("_local", F.max(F.when(F.col("_new"), F.col("_t"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    local_aggs = [F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")]
    if first_n:
        wl = Window.partitionBy(*keys, "_chunk", "_local").orderBy(*[F.col("_t")] + ([F.col(tie)] if tie else []))
        ev = ev.withColumn("_ord", F.row_number().over(wl))
        local_aggs.append(F.array_sort(F.collect_list(F.when(F.col("_ord") <= first_n, F.col("_t")))).alias("_firsts"))
    local = ev.groupBy(*keys, "_chunk", "_local").agg(*local_aggs)

    summary = local.groupBy(*keys, "_chunk").agg(
        F.min("_local").alias("_first_start"),
        F.max("_local").alias("_last_start"),
        F.max("_last").alias("_chunk_last"),
        F.count(F.lit(1)).alias("_n_local"),
    )
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    continues = F.coalesce((F.col("_first_start") - F.lag("_chunk_last").over(wk)) <= gap_us, F.lit(False))
    summary = summary.withColumn("_continues", continues)
    single = F.col("_n_local") == 1
    own_tail = F.when(single & F.col("_continues"), F.lit(None)).otherwise(
        F.when(single, F.col("_first_start")).otherwise(F.col("_last_start")))
    summary = summary.withColumn("_tail", F.last(own_tail, ignorenulls=True).over(
        wk.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("_head", F.when(F.col("_continues"), F.lag("_tail").over(wk))
                                 .otherwise(F.col("_first_start")))

    tagged = local.join(summary.select(*keys, "_chunk", "_first_start", "_head"), [*keys, "_chunk"])
    tagged = tagged.withColumn("_start", F.when(F.col("_local") == F.col("_first_start"), F.col("_head"))
                               .otherwise(F.col("_local")))
    out = tagged.groupBy(*keys, "_start").agg(F.max("_last").alias("last_us"), F.sum("_n").alias("n"))
    result = out.select(*keys, F.col("_start").alias("session_start_us"), "last_us", F.col("n").cast("bigint"))
    if not first_n:
        return result
    # The first n events lie in the session's first n local sessions (each has one event or more).
    ws = Window.partitionBy(*keys, "_start").orderBy("_local")
    heads = tagged.withColumn("_head_rank", F.row_number().over(ws)).filter(F.col("_head_rank") <= first_n)
    firsts = heads.groupBy(*keys, "_start").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_firsts"))), 1, first_n).alias("first_us"))
    return result.join(firsts.withColumnRenamed("_start", "session_start_us"), [*keys, "session_start_us"])


def prior_count(events: DataFrame, keys: list[str], ts_us: str, flag: str, chunk_us: int = 3_600_000_000,
                tie: str | None = None, name: str = "prior") -> DataFrame:
    """Add ``name``: how many earlier events of the key have ``flag`` true.

    A running count within each (key, time chunk) plus the totals of the
    key's earlier chunks (a running sum over one row per chunk), so a hot
    key is counted in parallel over its chunks.
    """
    ev = events.withColumn("__chunk", F.floor(F.col(ts_us) / chunk_us))
    order = [F.col(ts_us)] + ([F.col(tie)] if tie else [])
    w = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("__within", F.coalesce(F.sum(F.col(flag).cast("long")).over(w), F.lit(0)))
    totals = ev.groupBy(*keys, "__chunk").agg(F.sum(F.col(flag).cast("long")).alias("__tot"))
    wk = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__before", F.coalesce(F.sum("__tot").over(wk), F.lit(0))).drop("__tot")
    out = ev.join(totals, [*keys, "__chunk"])
    return out.withColumn(name, F.col("__before") + F.col("__within")).drop("__chunk", "__before", "__within")
