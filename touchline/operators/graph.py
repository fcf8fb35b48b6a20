"""Connected groups of leads and accounts that appear together on live touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.touches import live_touches


def touch_entity_components(touches: DataFrame) -> DataFrame:
    """One row per lead or account seen on a live touch with the smallest node
    id of its connected group and the group's size."""
    live = live_touches(touches).select("lead_id", "account_id").distinct()
    nodes = live.select(F.explode(F.array(
        F.struct(F.col("lead_id").alias("node_id"), F.lit("lead").alias("node_type")),
        F.struct(F.col("account_id").alias("node_id"), F.lit("account").alias("node_type")))).alias("n")).select(
        "n.*").where("node_id is not null").distinct()
    groups = connected_components(live.select(F.col("lead_id").alias("a"), F.col("account_id").alias("b")))
    out = nodes.join(groups.withColumnRenamed("node", "node_id"), "node_id", "left").withColumn(
        "component_id", F.coalesce("component", "node_id"))
    sizes = out.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component_id").select("node_id", "node_type", "component_id", "component_size")
