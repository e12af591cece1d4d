"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopresence.llm.store import drop, save


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``.

    Each round maps every node to its smallest neighbour and contracts the
    graph, which at least halves the nodes of a component; the maps are then
    followed from the first round to the last.  A component that holds most
    nodes is spread like any other, as rounds only aggregate and join.
    """
    both = lambda t: t.select("a", "b").union(t.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = save(both(links.where("a <> b")).distinct(), "links")
    labels = None
    while not edges.isEmpty():
        nearest = save(
            edges.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "nearest")
        to_a = nearest.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = nearest.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        # A node's own step is a link too: its target may itself have moved on.
        moved = edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        steps = nearest.join(to_a.withColumnRenamed("a", "component"), "component").select(
            F.col("component").alias("a"), F.col("new_a").alias("b"))
        contracted = save(both(moved.union(steps).where("a <> b")).distinct(), "links")
        if labels is None:
            labels = nearest
        else:
            following = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            followed = save(
                labels.join(following, "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")), "labels")
            drop(labels, nearest)
            labels = followed
        drop(edges)
        edges = contracted
    drop(edges)
    if labels is None:
        kind = links.schema["a"].dataType.simpleString()
        return links.sparkSession.createDataFrame([], f"node {kind}, component {kind}")
    return labels
