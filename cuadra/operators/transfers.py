"""Proposals to move surplus staff to open posts of the same service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def staff_transfers(sites: DataFrame) -> DataFrame:
    """Who could move where, per job and service: whole persons from the largest surplus to the largest shortage.

    ``sites`` has job_id, cliente, unidad, servicio, personal_real and
    personal_estimado. Freed persons and open posts are numbered site by site;
    equal numbers meet. Every site starts a stretch of numbers on its side, and
    between two starts of either side one pair of sites meets, so no site is
    compared with others.
    """
    spare = F.floor(F.col("personal_real") - F.greatest("personal_estimado", F.lit(0.0)))
    open_posts = F.floor(F.col("personal_estimado") - F.col("personal_real"))
    place = ["job_id", "servicio"]
    site = F.struct("cliente", "unidad").alias("site")
    sides = [sites.select(*place, site, F.lit(gives).alias("gives"), n.cast("bigint").alias("n")).where("n >= 1") for gives, n in ((True, spare), (False, open_posts))]
    rows = sides[0].union(sides[1])
    before = Window.partitionBy(*place, "gives").orderBy(F.desc("n"), "site").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))

    # Both sides' sites that start at one number are one row.
    starts = rows.groupBy(*place, "start").agg(
        F.max(F.when(F.col("gives"), F.col("site"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("site"))).alias("taker"))
    totals = rows.groupBy(*place).agg(F.sum(F.when(F.col("gives"), F.col("n"))).alias("spare"), F.sum(F.when(~F.col("gives"), F.col("n"))).alias("posts"))
    along = Window.partitionBy(*place).orderBy("start")
    moves = starts.withColumns({
        "giver": F.last("giver", ignorenulls=True).over(along), "taker": F.last("taker", ignorenulls=True).over(along), "next": F.lead("start").over(along)})
    moves = moves.join(totals.where("spare is not null and posts is not null"), place)
    staff = F.least(F.coalesce("next", F.greatest("spare", "posts")), "spare", "posts") - F.col("start")
    return moves.withColumn("staff", staff).where("staff > 0").select(
        *place, F.col("giver.cliente").alias("from_cliente"), F.col("giver.unidad").alias("from_unidad"),
        F.col("taker.cliente").alias("to_cliente"), F.col("taker.unidad").alias("to_unidad"), "staff")
