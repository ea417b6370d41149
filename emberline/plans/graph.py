"""Link-graph, Markov-chain and PageRank jobs bound to ``links``, ``transitions`` and ``state_mass``.

Iterative jobs keep their per-round state under the session's checkpoint
directory, in a folder named after the job and its input, so a restarted job
resumes from the last completed round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import graph, markov, pagerank, structure
from emberline.plans.tables import job_state, table


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "links").select("src", "dst")


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertices(_links(spark, folder))


def index_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.index_vertices(_links(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.out_degrees(_links(spark, folder))


def property_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.property_graph(_links(spark, folder))[0]


def property_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.property_graph(_links(spark, folder))[1]


def sinks(spark: SparkSession, folder: str) -> DataFrame:
    return graph.sinks(_links(spark, folder))


def add_sink_loops(spark: SparkSession, folder: str) -> DataFrame:
    return graph.add_sink_loops(_links(spark, folder))


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.transition_probabilities(_links(spark, folder), epsilon=0.1)


def transition_row_sums(spark: SparkSession, folder: str) -> DataFrame:
    return graph.transition_row_sums(table(spark, folder, "transitions"), teleport=0.0)


def pagerank_row_sums(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank_row_sums(_links(spark, folder), epsilon=0.1)


def total_mass(spark: SparkSession, folder: str) -> DataFrame:
    return markov.total_mass(table(spark, folder, "state_mass"))


def markov_step(spark: SparkSession, folder: str) -> DataFrame:
    return markov.markov_step(table(spark, folder, "state_mass"), table(spark, folder, "transitions"))


def markov_iterate(spark: SparkSession, folder: str) -> DataFrame:
    return markov.markov_iterate(
        spark,
        table(spark, folder, "state_mass"),
        table(spark, folder, "transitions"),
        k=100,
        state_dir=job_state(spark, "markov_iterate", folder, 100),
    )


def pagerank_uniform(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.pagerank(
        spark, _links(spark, folder), job_state(spark, "pagerank", folder, 0.1, 100), epsilon=0.1, iterations=100
    )


def pagerank_from(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.pagerank_from(
        spark,
        _links(spark, folder),
        table(spark, folder, "state_mass"),
        job_state(spark, "pagerank_from", folder, 0.1, 100),
        epsilon=0.1,
        iterations=100,
    )


def pagerank_leaky(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.pagerank_leaky(
        spark, _links(spark, folder), job_state(spark, "pagerank_leaky", folder, 0.1, 101), epsilon=0.1, iterations=101
    )


def pagerank_undamped(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.pagerank_undamped(
        spark, _links(spark, folder), job_state(spark, "pagerank_undamped", folder, 100), max_iterations=100
    )


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.pagerank_converged(
        spark, _links(spark, folder), job_state(spark, "pagerank_converged", folder, 0.1, 1e-12), epsilon=0.1
    )


def pagerank_converged_personalised(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks as seen from the pages of ``state_mass``, where every new visit starts."""
    return pagerank.pagerank_converged(
        spark,
        _links(spark, folder),
        job_state(spark, "pagerank_converged_personalised", folder, 0.1, 1e-12),
        epsilon=0.1,
        home=table(spark, folder, "state_mass"),
    )


def strongly_connected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that visitors can go round in, and those that they cannot leave by links."""
    return structure.strong_components(_links(spark, folder))


def clicks_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """How far each page is from the home page, to find content that is buried or cut off."""
    return structure.clicks_from(_links(spark, folder), "/")


def linked_triples(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the neighbours of each page are linked among themselves."""
    return structure.linked_triples(_links(spark, folder))


def core_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each page lies in the densely linked core of the site."""
    return structure.core_numbers(_links(spark, folder))


# DuckDB SQL stating the expected results, over views named links, transitions and state_mass.
VERTICES_SQL = "SELECT src AS id FROM links UNION SELECT dst FROM links"
INDEX_VERTICES_SQL = f"""
SELECT id, CAST(row_number() OVER (ORDER BY id COLLATE "C") - 1 AS BIGINT) AS vid FROM ({VERTICES_SQL})
"""
OUT_DEGREES_SQL = "SELECT src AS id, CAST(count(*) AS BIGINT) AS out_degree FROM links GROUP BY src"
SINKS_SQL = "SELECT DISTINCT dst AS id FROM links WHERE dst NOT IN (SELECT src FROM links)"
ADD_SINK_LOOPS_SQL = f"SELECT src, dst FROM links UNION ALL SELECT id, id FROM ({SINKS_SQL})"
TRANSITION_PROBABILITIES_SQL = f"""
WITH repaired AS ({ADD_SINK_LOOPS_SQL}),
     deg AS (SELECT src, count(*) AS d FROM repaired GROUP BY src)
SELECT r.src, r.dst, 0.9 / deg.d AS p FROM repaired r JOIN deg USING (src)
"""
PROPERTY_GRAPH_VERTICES_SQL = f"""
WITH v AS ({INDEX_VERTICES_SQL}), n AS (SELECT count(*) AS n FROM v)
SELECT v.vid, v.id, 1.0 / n.n AS rank, CAST(coalesce(d.out_degree, 0) AS BIGINT) AS out_degree
FROM v CROSS JOIN n LEFT JOIN ({OUT_DEGREES_SQL}) d USING (id)
"""
PROPERTY_GRAPH_EDGES_SQL = f"""
WITH v AS ({INDEX_VERTICES_SQL})
SELECT s.vid AS src_vid, d.vid AS dst_vid FROM links l JOIN v s ON l.src = s.id JOIN v d ON l.dst = d.id
"""
TRANSITION_ROW_SUMS_SQL = "SELECT src, sum(p) AS total FROM transitions GROUP BY src"
PAGERANK_ROW_SUMS_SQL = f"SELECT src AS id, sum(p) + 0.1 AS total FROM ({TRANSITION_PROBABILITIES_SQL}) GROUP BY src"
TOTAL_MASS_SQL = "SELECT coalesce(sum(rank), 0.0) AS mass FROM state_mass"
MARKOV_STEP_SQL = """
SELECT t.dst AS id, sum(s.rank * t.p) AS rank FROM state_mass s JOIN transitions t ON s.id = t.src GROUP BY t.dst
"""
LINKED_TRIPLES_SQL = f"""
WITH n AS (SELECT DISTINCT src AS a, dst AS b FROM (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links) WHERE src <> dst),
     t AS (SELECT x.a AS id, count(*) // 2 AS triples FROM n x JOIN n y ON x.b = y.a JOIN n z ON y.b = z.a AND z.b = x.a GROUP BY x.a),
     d AS (SELECT a AS id, count(*) AS neighbours FROM n GROUP BY a)
SELECT id, coalesce(neighbours, 0) AS neighbours, CAST(coalesce(triples, 0) AS BIGINT) AS triples,
       CASE WHEN neighbours > 1 THEN coalesce(triples, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM ({VERTICES_SQL}) LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""
