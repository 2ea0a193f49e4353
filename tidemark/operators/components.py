"""Connected components of graphs whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Every edge leads from a node to a smaller one. Two steps take turns: the first leads
    edges on from their smaller end to its smallest neighbour, the second links a node's
    smaller neighbours to the smallest of them. So trees flatten, and the number of steps
    grows with the logarithm of the longest chain. They end when neither changes an edge.
    Each step is one join that keeps the number of edges, and is checkpointed to the
    shared folder, so that a lost executor costs one step. No neighbourhood is ever held
    in memory: its minimum is an aggregate that combines on the map side, and joins are
    merge joins, which read the edges of a node one after the other. Broadcast tables of
    all steps would pile up in the driver.
    Returns ``node`` and ``component``; nulls are no nodes.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null").distinct().checkpoint()
    onward, unchanged = True, 0
    while unchanged < 2:
        least = current.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least")).hint("merge")
        met = current.join(least, F.col("b" if onward else "a") == F.col("_node"), "left")
        changes = Observation()
        met = met.observe(changes, F.count_if(F.col("_least") != F.col("b")).alias("changed"))
        if onward:
            moved = met.select("a", F.coalesce("_least", "b").alias("b"))
        else:
            moved = met.select(F.when(F.col("b") == F.col("_least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_least").alias("b"))
        current = moved.checkpoint()
        unchanged = 0 if changes.get.get("changed") else unchanged + 1
        onward = not onward
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), "b"))).alias("end")
    return current.select(ends).groupBy("end.node").agg(F.min("end.b").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each entity with the smallest entity id of its connected component.

    ``links`` has columns ``entity`` and ``ident``: entities that share an
    identifier are connected, transitively. Each is linked to the smallest entity
    of its identifier, so an identifier that very many entities share gives one
    edge for each, not one for each pair. Returns ``entity`` and ``component``;
    entities appear if they have at least one row (use a null ``ident`` for
    isolated ones).
    """
    known = links.where("ident is not null")
    least = known.groupBy("ident").agg(F.min("entity").alias("b"))
    edges = known.join(least, "ident").select(F.col("entity").alias("a"), "b")
    labels = components(edges.where("a != b"))
    return links.select("entity").distinct().join(labels.withColumnRenamed("node", "entity"), "entity", "left").select("entity", F.coalesce("component", "entity").alias("component"))
