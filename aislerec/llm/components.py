"""Connected components of links between documents, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for each end of a link in ``links`` (a, b).

    A component is named by its smallest node.  Each round a node takes the
    smallest name among itself and its neighbours, then the name that this
    name's own node has, so names travel ever longer steps.  Only minima are
    aggregated: a node with very many links never has them in one place.
    """
    both = work.keep(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                     .union(links.select("b", "a")).distinct())
    names = work.keep(both.groupBy("node").agg(F.min("other").alias("least"))
                      .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (both.join(names.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        step = names.join(near, "node").select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("was"))
        of_name = names.select(F.col("node").alias("next"), F.col("component").alias("far"))
        after = work.keep(step.join(of_name, "next").select(
            "node", F.least("next", "far").alias("component"), "was"))
        work.drop(names)
        names = after
        if names.where("component != was").isEmpty():
            work.drop(both)
            return names.select("node", "component")
