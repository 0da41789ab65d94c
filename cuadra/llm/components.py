"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest connected node of every linked node.

    ``links`` has the columns a and b. Returns node and root, a row for each
    node that has a link to another. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest of them, until each
    component is one star. Rounds are checkpointed, so lost executors cost a
    re-read.
    """
    links = materialize(ordered(links.select("a", "b")))
    while not is_stars(links):
        both = links.union(links.select("b", "a")).toDF("node", "other")
        larger = both.join(smallest(both), "node").where("other > node").select("other", "least")
        links = ordered(larger.toDF("a", "b"))
        down = links.toDF("node", "other")
        least = smallest(down)
        links = materialize(ordered(down.join(least, "node").select("other", "least").union(least.select("node", "least")).toDF("a", "b")))
    return links.toDF("node", "root").union(links.select("b", "b").distinct())


def ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def smallest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))


def is_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or has one link, to a centre."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up = 1 and down = 1").isEmpty()
