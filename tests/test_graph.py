"""Graph structure, Markov steps and the three PageRank variants."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import graph, markov, pagerank
from emberline.plans import graph as plans
from emberline.plans import logs as log_plans
from helpers import assert_same_rows, duck

F4 = [("A", "B"), ("B", "A"), ("A", "C"), ("B", "C"), ("C", "B")]
F5 = [("A", "B"), ("A", "C"), ("B", "C")]


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def ranks(df):
    return {r.id: r.rank for r in df.collect()}


def test_structure_of_small_graph(spark):
    e = edges_of(spark, F4 + [("C", "B")])
    assert {r.id: r.vid for r in graph.index_vertices(e).collect()} == {"A": 0, "B": 1, "C": 2}
    assert {r.id: r.out_degree for r in graph.out_degrees(e).collect()} == {"A": 2, "B": 2, "C": 2}
    e5 = edges_of(spark, F5)
    assert [r.id for r in graph.sinks(e5).collect()] == ["C"]
    assert sorted(tuple(r) for r in graph.add_sink_loops(e5).collect()) == sorted(F5 + [("C", "C")])
    p = {(r.src, r.dst): r.p for r in graph.transition_probabilities(edges_of(spark, F4)).collect()}
    assert p == pytest.approx({("A", "B"): 0.45, ("A", "C"): 0.45, ("B", "A"): 0.45, ("B", "C"): 0.45, ("C", "B"): 0.9})


def test_property_graph(spark):
    verts, enc = graph.property_graph(edges_of(spark, F5))
    assert sorted(tuple(r) for r in verts.collect()) == [
        (0, "A", pytest.approx(1 / 3), 2),
        (1, "B", pytest.approx(1 / 3), 1),
        (2, "C", pytest.approx(1 / 3), 0),
    ]
    assert sorted(tuple(r) for r in enc.collect()) == [(0, 1), (0, 2), (1, 2)]


def test_markov_step_and_iterate(spark, scratch):
    dist = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", 0.0)], "id string, rank double")
    t = spark.createDataFrame(
        [("a", "a", 0.1), ("a", "a", 0.1), ("a", "b", 0.3), ("a", "c", 0.5)], "src string, dst string, p double"
    )
    one = ranks(markov.markov_step(dist, t))
    assert one == pytest.approx({"a": 0.2, "b": 0.3, "c": 0.5})
    two = ranks(markov.markov_iterate(spark, dist, t, 2, f"{scratch}/m"))
    assert two == pytest.approx({"a": 0.04, "b": 0.06, "c": 0.1})
    assert ranks(markov.markov_iterate(spark, dist, t, 0, f"{scratch}/m0")) == {"a": 1.0, "b": 0.0, "c": 0.0}


def test_markov_iterate_resumes(spark, scratch):
    dist = spark.createDataFrame([("a", 1.0)], "id string, rank double")
    t = spark.createDataFrame([("a", "b", 0.5), ("a", "a", 0.5), ("b", "a", 1.0)], "src string, dst string, p double")
    direct = ranks(markov.markov_iterate(spark, dist, t, 13, f"{scratch}/direct"))
    markov.markov_iterate(spark, dist, t, 10, f"{scratch}/resumed")
    resumed = ranks(markov.markov_iterate(spark, dist, t, 13, f"{scratch}/resumed"))
    assert resumed == pytest.approx(direct, rel=1e-14)


def test_pagerank_matches_recorded_ranks(spark, scratch):
    got = ranks(pagerank.pagerank(spark, edges_of(spark, F4), f"{scratch}/pr"))
    assert got["A"] == pytest.approx(0.22988505747126467, abs=1e-12)
    assert got["B"] == pytest.approx(0.4367816091954029, abs=1e-12)
    assert got["C"] == pytest.approx(0.33333333333333376, abs=1e-12)
    conv = ranks(pagerank.pagerank_converged(spark, edges_of(spark, F4), f"{scratch}/conv"))
    assert conv == pytest.approx({"A": 20 / 87, "B": 38 / 87, "C": 29 / 87}, rel=1e-9)


def test_ranks_of_sinks_settle_in_few_rounds_also_after_a_stop(spark, scratch, monkeypatch):
    e = edges_of(spark, [("A", "B"), ("A", "C"), ("C", "B")])
    a, c = 0.1 / 3, 0.1 / 3 + 0.45 * 0.1 / 3
    exact = {"A": a, "C": c, "B": 1 - a - c}
    assert ranks(pagerank.pagerank_converged(spark, e, f"{scratch}/whole", max_iterations=20)) == pytest.approx(exact, rel=1e-12)
    with monkeypatch.context() as stopped:
        stopped.setattr(pagerank.iteration, "_finish", lambda *_: None)
        with pytest.raises(RuntimeError):
            pagerank.pagerank_converged(spark, e, f"{scratch}/stopped", max_iterations=1)
    assert ranks(pagerank.pagerank_converged(spark, e, f"{scratch}/stopped", max_iterations=20)) == pytest.approx(exact, rel=1e-12)


def test_ranks_that_swing_settle_in_few_rounds(spark, scratch):
    # Visitors go to and fro between two pages, so that plain rounds need over 200.
    links = [("a", "b"), ("b", "a"), ("p", "q"), ("q", "p"), ("x", "a"), ("x", "p"), ("x", "p"), ("y", "p")]
    e = edges_of(spark, links)
    assert ranks(pagerank.pagerank_converged(spark, e, f"{scratch}/all", max_iterations=60)) == pytest.approx(_stationary(links), rel=1e-10)
    home = spark.createDataFrame([("x", 3.0), ("b", 1.0)], "id string, rank double")
    got = ranks(pagerank.pagerank_converged(spark, e, f"{scratch}/home", max_iterations=60, home=home))
    assert got == pytest.approx(_stationary(links, {"x": 3.0, "b": 1.0}), rel=1e-10)


def test_a_round_does_not_sort_the_edges(spark, scratch):
    table = pagerank._edge_table(spark, edges_of(spark, F5), 0.9, True, scratch)
    state = table.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).distinct()
    plan = pagerank._flow(state, table, salted=False, flow_only=True)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_ranks_that_have_not_converged_are_an_error(spark, scratch):
    with pytest.raises(RuntimeError, match="after 3 rounds"):
        pagerank.pagerank_converged(spark, edges_of(spark, F4), f"{scratch}/few", max_iterations=3)
    assert pagerank.pagerank_converged(spark, edges_of(spark, F4).limit(0), f"{scratch}/none").count() == 0


def test_a_vertex_must_pass_on_all_of_its_rank(spark):
    table = spark.createDataFrame([("A", 0.45), ("A", 0.45), ("B", 0.8)], "src string, w double")
    pagerank._check_row_sums(table.where("src = 'A'"), 0.9)
    with pytest.raises(ValueError):
        pagerank._check_row_sums(table, 0.9)


@pytest.mark.parametrize("rounds", [1, 2])
def test_variants_differ_on_sinks(spark, scratch, rounds):
    e = edges_of(spark, F5)
    expected = {
        "pagerank": {1: (Fraction(1, 30), Fraction(11, 60), Fraction(47, 60)), 2: (Fraction(1, 30), Fraction(29, 600), Fraction(551, 600))},
        "leaky": {1: (Fraction(1, 30), Fraction(11, 60), Fraction(29, 60)), 2: (Fraction(7, 300), Fraction(23, 600), Fraction(61, 300))},
        "undamped": {1: (Fraction(1, 3), Fraction(1, 6), Fraction(1, 2)), 2: (Fraction(1, 3), Fraction(1, 6), Fraction(1, 6))},
    }
    got = {
        "pagerank": ranks(pagerank.pagerank(spark, e, f"{scratch}/a", iterations=rounds)),
        "leaky": ranks(pagerank.pagerank_leaky(spark, e, f"{scratch}/b", iterations=rounds)),
        "undamped": ranks(pagerank.pagerank_undamped(spark, e, f"{scratch}/c", max_iterations=rounds)),
    }
    for name, by_round in expected.items():
        a, b, c = (float(x) for x in by_round[rounds])
        assert got[name] == pytest.approx({"A": a, "B": b, "C": c}, abs=1e-15), name


def _dense(links):
    ids = sorted({x for e in links for x in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d in links:
        m[ix[d], ix[s]] += 1
        out[ix[s]] += 1
    return ids, ix, m, out


def _brute_force(links, rounds, repair, start=None):
    ids, ix, m, out = _dense(links)
    n = len(ids)
    if repair:
        for i in range(n):
            if out[i] == 0:
                out[i] = 1
                m[i, i] += 1
    w = m / np.where(out > 0, out, 1)
    r = np.full(n, 1 / n) if start is None else start
    for _ in range(rounds):
        r = 0.1 * r.sum() / n + 0.9 * (w @ r)
    return {v: r[ix[v]] for v in ids}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pagerank_variants_against_brute_force(spark, data_dir, scratch, sf):
    folder = f"{data_dir}/{sf}"
    links = duck(folder).execute("SELECT src, dst FROM links").fetchall()
    e = spark.read.parquet(f"{folder}/links.parquet")
    got = ranks(pagerank.pagerank(spark, e, f"{scratch}/p", iterations=12))
    assert got == pytest.approx(_brute_force(links, 12, True), rel=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    leaky = ranks(pagerank.pagerank_leaky(spark, e, f"{scratch}/l", iterations=7))
    assert leaky == pytest.approx(_brute_force(links, 7, False), rel=1e-12)


def _stationary(links, home=None):
    """Ranks that one round leaves as they are, from a dense linear system."""
    ids, ix, m, out = _dense(links)
    for i in np.flatnonzero(out == 0):
        out[i] = m[i, i] = 1
    t = np.array([1.0 if home is None else home.get(v, 0.0) for v in ids])
    r = np.linalg.solve(np.eye(len(ids)) - 0.9 * m / out, 0.1 * t / t.sum())
    return {v: r[ix[v]] for v in ids}


def test_personalised_ranks_solve_their_equation(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    expected = _stationary(con.execute("SELECT src, dst FROM links").fetchall(), dict(con.execute("SELECT id, rank FROM state_mass").fetchall()))
    got = ranks(plans.pagerank_converged_personalised(spark, folder))
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-15)
    nowhere = spark.createDataFrame([("elsewhere", 1.0)], "id string, rank double")
    with pytest.raises(ValueError):
        pagerank.pagerank_converged(spark, edges_of(spark, F4), f"{scratch}/n", home=nowhere)


def test_traffic_ranks_solve_their_equation(spark, data_dir):
    folder = f"{data_dir}/odd"
    moves = duck(folder).execute(f"""
        SELECT src, url FROM (SELECT url, moment, lag(url) OVER visit AS src, lag(moment) OVER visit AS before
                              FROM ({log_plans._TIMED_REQUESTS_SQL}) WINDOW visit AS (PARTITION BY host ORDER BY moment, source, line_no))
        WHERE moment - before <= INTERVAL 30 MINUTE""").fetchall()
    got = {r.url: r.rank for r in log_plans.traffic_pagerank(spark, folder).collect()}
    assert got == pytest.approx(_stationary(moves), rel=1e-9)


def test_pagerank_from_drops_unknown_start_ids(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    links = con.execute("SELECT src, dst FROM links").fetchall()
    ids, ix, _, _ = _dense(links)
    start = np.zeros(len(ids))
    for i, mass in con.execute("SELECT id, rank FROM state_mass").fetchall():
        if i in ix:
            start[ix[i]] = mass
    got = ranks(
        pagerank.pagerank_from(
            spark, spark.read.parquet(f"{folder}/links.parquet"), spark.read.parquet(f"{folder}/state_mass.parquet"),
            f"{scratch}/f", iterations=11,
        )
    )
    assert got == pytest.approx(_brute_force(links, 11, True, start), rel=1e-12, abs=1e-18)
    assert sum(got.values()) == pytest.approx(start.sum(), abs=1e-9)


def test_row_sums_are_one(spark, data_dir):
    got = plans.pagerank_row_sums(spark, f"{data_dir}/sf0.001").collect()
    assert all(abs(r.total - 1.0) < 1e-12 for r in got)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("vertices", plans.VERTICES_SQL),
        ("index_vertices", plans.INDEX_VERTICES_SQL),
        ("out_degrees", plans.OUT_DEGREES_SQL),
        ("sinks", plans.SINKS_SQL),
        ("add_sink_loops", plans.ADD_SINK_LOOPS_SQL),
        ("transition_probabilities", plans.TRANSITION_PROBABILITIES_SQL),
        ("property_graph_vertices", plans.PROPERTY_GRAPH_VERTICES_SQL),
        ("property_graph_edges", plans.PROPERTY_GRAPH_EDGES_SQL),
        ("transition_row_sums", plans.TRANSITION_ROW_SUMS_SQL),
        ("pagerank_row_sums", plans.PAGERANK_ROW_SUMS_SQL),
        ("total_mass", plans.TOTAL_MASS_SQL),
        ("markov_step", plans.MARKOV_STEP_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_graph_queries_match_duckdb_sql(spark, data_dir, name, sql, sf):
    folder = f"{data_dir}/{sf}"
    got = getattr(plans, name)(spark, folder).collect()
    assert_same_rows(got, duck(folder).execute(sql).fetchall())


def test_no_cartesian_product_in_pagerank_round(spark, scratch):
    e = edges_of(spark, F5)
    table = pagerank._edge_table(spark, e, 0.9, True, scratch)
    state = spark.createDataFrame([("A", 0.3, 0.3, 1)], "id string, rank double, prev double, fanout int")
    plan = pagerank._flow(state, table)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_salted_hubs_give_the_same_ranks(spark, data_dir, scratch, sf):
    folder = f"{data_dir}/{sf}"
    links = duck(folder).execute("SELECT src, dst FROM links").fetchall()
    e = spark.read.parquet(f"{folder}/links.parquet")
    # Split every source with more than two targets over several salts.
    got = ranks(pagerank.damped_pagerank(spark, e, f"{scratch}/s", iterations=6, split_rows=2))
    assert got == pytest.approx(_brute_force(links, 6, True), rel=1e-12)
    table = pagerank.weighted_edges(e, 0.9, True, split_rows=2)
    assert table.agg({"salt": "max"}).first()[0] > 0
    undamped = ranks(pagerank.pagerank_undamped(spark, e, f"{scratch}/u", max_iterations=5, split_rows=2))
    plain = ranks(pagerank.pagerank_undamped(spark, e, f"{scratch}/p", max_iterations=5))
    assert undamped == pytest.approx(plain, rel=1e-12)


def test_salted_markov_iterate_matches_plain(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    dist = spark.read.parquet(f"{folder}/state_mass.parquet")
    t = spark.read.parquet(f"{folder}/transitions.parquet")
    salted = ranks(markov.markov_iterate(spark, dist, t, 7, f"{scratch}/s", split_rows=2))
    plain = ranks(markov.markov_iterate(spark, dist, t, 7, f"{scratch}/p"))
    expected = {r.id: r.rank for r in dist.collect()}
    for _ in range(7):
        expected = ranks(markov.markov_step(spark.createDataFrame(list(expected.items()), "id string, rank double"), t))
    assert salted == pytest.approx(plain, rel=1e-12) and plain == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("variant,rounds", [(pagerank.pagerank, "iterations"), (pagerank.pagerank_undamped, "max_iterations")])
def test_rounds_move_numbers_instead_of_ids(spark, scratch, monkeypatch, variant, rounds):
    kinds, iterate = [], pagerank.iteration.iterate

    def watched(*args, initial, **others):
        kinds.append(dict(initial().dtypes)["id"])
        return iterate(*args, initial=initial, **others)

    monkeypatch.setattr(pagerank.iteration, "iterate", watched)
    assert set(ranks(variant(spark, edges_of(spark, F5), scratch, **{rounds: 2}))) == {"A", "B", "C"}
    assert kinds == ["bigint"]


def test_ranks_that_leak_are_not_written_every_round(spark, scratch, monkeypatch):
    saved, path = [], pagerank.iteration.round_path
    monkeypatch.setattr(pagerank.iteration, "round_path", lambda folder, k, run: saved.append(k) or path(folder, k, run))
    got = ranks(pagerank.pagerank_leaky(spark, edges_of(spark, F5), scratch, iterations=12))
    assert got == pytest.approx(_brute_force([(s, d) for s, d in F5], 12, False), rel=1e-12)
    assert saved == [0, 10, 12]


def test_undamped_rounds_only_move_ranks_once_no_vertex_drops_out(spark, scratch, monkeypatch):
    # A path of three into a ring, which feeds a sink, beside a path that falls silent.
    links = [("a", "b"), ("b", "c"), ("c", "r"), ("r", "s"), ("s", "t"), ("t", "r"), ("t", "z"), ("x", "y")]
    ids = sorted({v for link in links for v in link})
    rank, active = dict.fromkeys(ids, 1 / len(ids)), set(ids)
    for _ in range(11):
        sent = [(d, rank[s] / sum(s == other for other, _ in links)) for s, d in links if s in active]
        active = {d for d, _ in sent}
        rank |= {v: sum(share for d, share in sent if d == v) for v in active}
    kinds, flow = [], pagerank._flow
    monkeypatch.setattr(pagerank, "_flow", lambda *a, flow_only=False, **b: kinds.append(flow_only) or flow(*a, flow_only=flow_only, **b))
    got = ranks(pagerank.pagerank_undamped(spark, edges_of(spark, links), scratch, max_iterations=11, save_every=3))
    assert got == pytest.approx(rank, rel=1e-12)
    assert kinds == [False] * 6 + [True] * 5
