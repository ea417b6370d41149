"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.scratch import saved, scratch
from emberline.operators.skew import join_hot


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is its smallest id.

    Each round replaces every vertex by its first neighbour (itself included)
    and drops the links that fell together, so the graph shrinks by a constant
    share until no link is left, however long its paths are. Vertices are
    compared by id in even rounds, which ends stars at once, and by a hash that
    changes with the round in odd ones, which breaks up long chains. Links that
    touch a null are ignored.
    """
    with scratch(links.sparkSession) as keep:
        links = keep(links.select("a", "b").where("a <> b").distinct())
        steps: list[DataFrame] = []
        while not links.isEmpty():
            rank = F.struct("b") if len(steps) % 2 == 0 else F.struct(F.xxhash64("b", F.lit(len(steps))), "b")
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            own = links.select(F.explode(F.array("a", "b")).alias("a")).select("a", F.col("a").alias("b"))
            to = keep(both.unionByName(own).groupBy("a").agg(F.min(rank)["b"].alias("to")))
            steps.append(to)
            left = links.join(to, "a").select(F.col("to").alias("a"), "b")
            right = left.join(to.withColumnRenamed("a", "b"), "b").select("a", F.col("to").alias("b"))
            links = keep(right.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if not steps:
            return saved(links.select(F.col("a").alias("id"), F.col("b").alias("component")))
        found = steps[0].select(F.col("a").alias("id"), "to")
        for step in steps[1:]:
            later = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
            found = found.join(later, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
        found = keep(found)
        smallest = keep(found.groupBy("to").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")))
        return saved(join_hot(found, smallest.select("to", "component"), smallest.select("to", "size"), "to").select("id", "component"))
