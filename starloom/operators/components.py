"""Connected components by Spark joins, for graphs of any size and shape.

Each round replaces the edges by edges that lead closer to the smallest node:
first every node points its larger neighbours at its smallest one, then every
node points its smaller neighbours there.  When nothing changes, each node has
one edge to the smallest node of its component.  Chains shrink by a constant
factor each round, so the number of rounds grows with the logarithm of the
longest chain, and there is no limit on it.

Rounds are checkpointed to the shared checkpoint folder, which cuts the lineage
and survives lost executors.  Set ``spark.cleaner.referenceTracking.cleanCheckpoints``
to have Spark remove the checkpoints that are no longer referenced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One half of a round over edges (a > b); ``larger`` picks the neighbours that are pointed anew."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")).select(F.col("a").alias("n"), "m")
    moved = near.join(least, near["a"] == least["n"])
    if larger:
        return moved.where(F.col("b") > F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    pointed = moved.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pointed.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def linked_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node of an edge between different nodes; label is the smallest node reachable.

    Edges with a null end and edges from a node to itself are ignored.
    """
    work_root(edges.sparkSession)
    current = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint(eager=True)
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _toward_smallest(_toward_smallest(current, True), False).checkpoint(eager=True)
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("label", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def connected_components(membership: DataFrame, entity: str, value: str) -> DataFrame:
    """Component label (smallest entity id) for every entity of ``membership``.

    ``membership`` has one row per (entity, shared value); entities without
    any value should appear with a null value so they still get a label.  Each
    value links its entities to the smallest of them, so a value held by a
    million entities gives a million edges rather than a trillion pairs.
    """
    held = membership.where(F.col(value).isNotNull()).select(entity, value).distinct()
    first = held.groupBy(value).agg(F.min(entity).alias("__first"))
    labels = linked_components(held.join(first, value), entity, "__first").withColumnRenamed("node", entity)
    return membership.select(entity).distinct().join(labels, entity, "left").select(
        entity, F.coalesce("label", entity).alias("label")
    )
