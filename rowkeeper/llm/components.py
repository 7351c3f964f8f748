"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links(a, b); component is the smallest node that a path reaches.

    Every round each node joins its smallest neighbour and the links between joined nodes
    are drawn again, so the links left shrink by half at least. Links from a node to
    itself only name the node; an empty table gives an empty result.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = links.filter("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        steps = stored(both.groupBy(F.col("a").alias("old")).agg(F.least(F.col("old"), F.min("b")).alias("new")), "steps")
        nodes = stored(
            nodes.join(steps, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component")), "components"
        )
        links = stored(
            links.join(steps.toDF("a", "a2"), "a").join(steps.toDF("b", "b2"), "b").filter("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "links",
        )
    return nodes
