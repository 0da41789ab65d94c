"""Shards of near equal bytes over fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots, whatever the
number of shards. Bytes are added up by slot, and a small versioned map says
which shard holds each slot. Rebalancing edits that map, so only the records
of moved slots change shards. All work on records is done by DataFrame
operations; only the map, whose size is the number of slots, is edited on the
driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SLOTS = 4096
MAP_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def virtual_slot(*key: str | Column) -> Column:
    """The slot of a record, by a hash of its key."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes in each occupied slot; ``records`` has virtual_slot and size."""
    return {r.virtual_slot: r.bytes for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def rebalance(shard_of: dict[int, int], weight: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map under which the shards' bytes are nearly equal.

    Slots of shards that no longer exist move first, the heaviest to the
    lightest shard. Then slots move, or change places, between the heaviest
    shard and the lightest until the two differ by less than a thousandth, or
    no move brings them closer.
    """
    edited = {slot: shard for slot, shard in shard_of.items() if shard < shards}
    held: list[set[int]] = [set() for _ in range(shards)]
    load = [0] * shards
    for slot, shard in edited.items():
        held[shard].add(slot)
        load[shard] += weight.get(slot, 0)

    def move(slot: int, to: int) -> None:
        if (shard := edited.get(slot)) is not None:
            held[shard].remove(slot)
            load[shard] -= weight.get(slot, 0)
        edited[slot] = to
        held[to].add(slot)
        load[to] += weight.get(slot, 0)

    for slot in sorted(shard_of.keys() - edited.keys(), key=lambda s: (-weight.get(s, 0), s)):
        move(slot, min(range(shards), key=lambda s: (load[s], s)))
    while len(held) > 1:
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[heavy] - load[light]
        if gap * 1000 <= max(load):
            break
        # A change of x bytes leaves a gap of |gap - 2x|; the best x is half the gap.
        goal, best = gap / 2, (gap, None, None)
        single = min((s for s in held[heavy] if 0 < weight.get(s, 0) < gap), key=lambda s: (abs(weight[s] - goal), s), default=None)
        if single is not None:
            best = (abs(gap - 2 * weight[single]), single, None)
        if best[0] > gap / 4:
            there = sorted((weight.get(s, 0), s) for s in held[light])
            for slot in held[heavy]:
                for size, other in there:
                    change = weight.get(slot, 0) - size
                    if 0 < change < gap and abs(gap - 2 * change) < best[0]:
                        best = (abs(gap - 2 * change), slot, other)
        if best[1] is None:
            break
        move(best[1], light)
        if best[2] is not None:
            move(best[2], heavy)
    return edited


def first_map(shards: int) -> dict[int, int]:
    return {slot: slot % shards for slot in range(SLOTS)}


def newest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Number and slots of the newest version of the map at ``path``; version 0 without slots before the first."""
    try:
        versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    version = versions.agg(F.max("version")).first()[0] or 0
    return version, {r.virtual_slot: r.shard for r in versions.where(F.col("version") == version).collect()}


def store_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Adds a version of the map to the table at ``path``."""
    spark.createDataFrame([(version, *x) for x in sorted(shard_of.items())], MAP_SCHEMA).coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def shard_records(records: DataFrame, path: str, shards: int = 24, order: list[str] | None = None) -> DataFrame:
    """Adds shard, and the record's place in it (``slot``, without gaps from 0).

    ``records`` has virtual_slot and size; columns named shard or slot are
    replaced. The newest version of the map at ``path`` is edited until the
    shards' bytes are nearly equal, and stored as one more version if that
    changed it; the first starts from slots spread evenly. Places are counted
    within each virtual slot, after those of the slots before it in the shard,
    so no task sorts a whole shard. Ties in ``order`` are numbered in any order.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    version, before = newest_map(spark, path)
    shard_of = rebalance(before or first_map(shards), {r.virtual_slot: r.bytes for r in held}, shards)
    if shard_of != before:
        store_map(spark, path, version + 1, shard_of)

    counts = {r.virtual_slot: r.n for r in held}
    mapped = spark.createDataFrame([(slot, shard, counts[slot]) for slot, shard in shard_of.items() if slot in counts], "virtual_slot int, shard int, n bigint")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapped.select("virtual_slot", F.struct("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).alias("slot"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*(order or ["size"]))).cast("bigint") - 1
    placed = records.withColumn("shard", place).join(F.broadcast(starts), "virtual_slot")
    return placed.withColumns({"shard": F.col("slot.shard"), "slot": F.col("shard") + F.col("slot.first")})
