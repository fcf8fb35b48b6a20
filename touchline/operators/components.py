"""Connected components of a graph given as a table of links.

Alternating large-star and small-star rounds: each round points the
neighbours of every node at the smallest node among them, so long chains
shorten by a constant factor a round and hubs need only grouped minima
(combined before the shuffle), never a node's whole neighbourhood in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); component is the group's smallest node.

    Links may repeat, run in either direction or join a node with itself;
    links with a NULL end are ignored. Node ids can be of any ordered type."""
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    before = None
    while (state := _state(now)) != before and state[0]:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct())
        now = materialize(small, "links")
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))
