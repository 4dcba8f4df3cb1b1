"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``links`` has the long columns a and b.  Every pass takes the smallest
    component among a node's neighbours.  All nodes of a component follow the one
    that found the smallest, and each follows its component's own node, so long
    chains shrink quickly.  Each pass is written to the checkpoint folder and read
    from there, so the next one is planned by the size of its rows, however many
    joins led to them.
    """
    ends = [F.struct(F.col(one).alias("a"), F.col(two).alias("b"))
            for one in ("a", "b") for two in ("a", "b")]
    both = written(links.where("a <> b").select(F.inline(F.array(*ends))).distinct(), "components")
    state = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    while True:
        # Every node is its own neighbour too, which tells its component so far.
        lower = written(both.join(state.withColumnRenamed("node", "b"), "b").groupBy(
            F.col("a").alias("node")).agg(
                F.min("component").alias("component"),
                F.min(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("before")),
            "components")
        if lower.where("component < before").isEmpty():
            return lower.select("node", "component")
        follow = lower.select(F.inline(F.array(*(
            F.struct(F.col(name).alias("component"), F.col("component").alias("lowest"))
            for name in ("node", "before"))))).groupBy("component").agg(
                F.min("lowest").alias("lowest"))
        state = lower.join(follow, "component", "left").select(
            "node", F.least("component", "lowest").alias("component"))
