"""Link-graph structure: vertices, dense ids, degrees, sinks and transition tables.

Edges are a bag of ``(src, dst)`` rows: parallel edges and self-loops count as
they occur, and nothing here deduplicates them. All operators are joins and
aggregations on the edge table; none collects vertices to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.ordering import dense_index


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids that occur at either end of an edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct()


def index_vertices(edges: DataFrame) -> DataFrame:
    """Dense 0-based ``vid`` per vertex in ascending binary id order.

    The index is assigned by range buckets plus a prefix sum of bucket counts
    (see :func:`emberline.operators.ordering.dense_index`), so no single task
    ever sorts the whole vertex set.
    """
    indexed = dense_index(vertices(edges), order=["id"])
    return indexed.select("id", (F.col("pos") - 1).alias("vid"))


def numbered(keep: Callable[[DataFrame], DataFrame], edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, vid)`` of every vertex, and all edge rows as ``src, dst`` between these numbers.

    Numbers follow the order of the ids. Both tables are saved with ``keep``.
    """
    names = keep(index_vertices(edges))
    for end in ("src", "dst"):
        edges = edges.join(names.select(F.col("id").alias(end), F.col("vid").alias(f"_{end}")), end)
    return names, keep(edges.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows per source; vertices without an outgoing edge are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def sinks(edges: DataFrame) -> DataFrame:
    """Vertices that never occur as ``src``."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    sources = edges.select(F.col("src").alias("id")).distinct()
    return targets.join(sources, "id", "left_anti")


def add_sink_loops(edges: DataFrame) -> DataFrame:
    """Every edge row plus one self-loop ``(v, v)`` at each sink."""
    loops = sinks(edges).select(F.col("id").alias("src"), F.col("id").alias("dst"))
    return edges.select("src", "dst").unionByName(loops)


def property_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex and edge tables of the graph in dense ids.

    Vertices: ``vid, id, rank = 1/n, out_degree`` (0 for sinks).
    Edges: ``src_vid, dst_vid``, one row per edge row.

    ``n`` is a scalar (one count action); the id mapping is joined to the edges
    by key, so at scale both sides shuffle on the id and nothing is broadcast
    whose size grows with the graph.
    """
    index = index_vertices(edges).cache()
    n = index.count()
    degrees = out_degrees(edges)
    verts = index.join(degrees, "id", "left").select(
        "vid",
        "id",
        F.lit(1.0 / n if n else 0.0).alias("rank"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
    )
    src_ids = index.select(F.col("id").alias("src"), F.col("vid").alias("src_vid"))
    dst_ids = index.select(F.col("id").alias("dst"), F.col("vid").alias("dst_vid"))
    encoded = edges.join(src_ids, "src").join(dst_ids, "dst").select("src_vid", "dst_vid")
    return verts, encoded


def transition_probabilities(edges: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Damped probability ``(1 - epsilon) / out_degree`` on every repaired edge row.

    Sinks first get a self-loop. The uniform ``epsilon / n`` teleport part is
    implicit: listing it would need all n² vertex pairs.
    """
    repaired = add_sink_loops(edges)
    degrees = repaired.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return repaired.join(degrees, "src").select(
        "src", "dst", (F.lit(1.0 - epsilon) / F.col("out_degree")).alias("p")
    )


def transition_row_sums(transitions: DataFrame, teleport: float = 0.0) -> DataFrame:
    """Total outgoing probability per ``src`` plus ``teleport``; 1 for a valid chain."""
    return transitions.groupBy("src").agg((F.sum("p") + F.lit(teleport)).alias("total"))


def pagerank_row_sums(edges: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Outgoing probability of every vertex of the damped chain, teleport included."""
    sums = transition_row_sums(transition_probabilities(edges, epsilon), teleport=epsilon)
    return sums.select(F.col("src").alias("id"), "total")
