"""Groups, distances, triples and cores of link graphs against searches written out in Python."""

import random
from collections import defaultdict

import pytest

from emberline.operators import structure
from emberline.operators.components import connected_components
from emberline.plans import graph as plans
from helpers import assert_same_rows, duck


def reach(ahead, start):
    steps, waiting = {start: 0}, [start]
    for page in waiting:
        for other in ahead[page]:
            if other not in steps:
                steps[other] = steps[page] + 1
                waiting.append(other)
    return steps


def groups_by_search(links):
    ahead, back, pages = defaultdict(set), defaultdict(set), set()
    for a, b in links:
        ahead[a].add(b)
        back[b].add(a)
        pages |= {a, b}
    found = {}
    for page in sorted(pages):
        if page not in found:
            group = reach(ahead, page).keys() & reach(back, page).keys()
            closed = all(b in group for a in group for b in ahead[a])
            found |= {member: (min(group), len(group), closed) for member in group}
    return found


def cores_by_peeling(links):
    near = defaultdict(set)
    for a, b in links:
        near[a], near[b] = near[a] | {b} - {a}, near[b] | {a} - {b}
    core, depth = {}, 0
    while near:
        page = min(near, key=lambda x: len(near[x]))
        depth = max(depth, len(near[page]))
        core[page] = depth
        for other in near.pop(page):
            near[other].discard(page)
    return core


def made_graphs():
    """Made-up graphs: the example of open and closed groups, a long chain, a long ring with tails, ladders, and random ones."""
    name = lambda k: f"/{k:04d}"
    chain = [(name(k), name(k + 1)) for k in range(120)]
    ring = chain[:80] + [(name(80), name(0)), (name(7), "/out"), ("/in", name(9)), ("/in", "/in")]
    ladder = [(f"/{side}{k}", f"/{other}{k + 1}") for k in range(12) for side in "ab" for other in "ab"] + [("/a12", "/b0")]
    rng = random.Random(4)
    loose = [(name(rng.randrange(90)), name(rng.randrange(90))) for _ in range(110)]
    dense = [(name(rng.randrange(60)), name(rng.randrange(60))) for _ in range(240)] + [("/x", "/x")]
    return {"small": [("A", "B"), ("B", "A"), ("B", "C")], "chain": chain, "ring": ring, "ladder": ladder, "loose": loose * 2, "dense": dense}


@pytest.mark.parametrize("name", ["small", "chain", "ring", "ladder", "loose", "dense"])
def test_groups_match_searches_both_ways(spark, name):
    links = made_graphs()[name]
    got = structure.strong_components(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == groups_by_search(links) and len(got) == len({r["id"] for r in got})


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_site_groups_cores_and_triples(spark, data_dir, sf):
    con = duck(f"{data_dir}/{sf}")
    links = con.execute("SELECT src, dst FROM links").fetchall()
    got = plans.strongly_connected_pages(spark, f"{data_dir}/{sf}").collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == groups_by_search(links)
    got = plans.core_pages(spark, f"{data_dir}/{sf}").collect()
    assert {r["id"]: r["core"] for r in got} == cores_by_peeling(links)
    assert_same_rows(plans.linked_triples(spark, f"{data_dir}/{sf}").collect(), con.execute(plans.LINKED_TRIPLES_SQL).fetchall())
    got = {r["id"]: r["clicks"] for r in plans.clicks_from_home(spark, f"{data_dir}/{sf}").collect()}
    ahead = defaultdict(set)
    for a, b in links:
        ahead[a].add(b)
    steps = reach(ahead, "/")
    assert got == {page: steps.get(page) for link in links for page in link}


@pytest.mark.parametrize("name", ["small", "ring", "dense"])
def test_cores_and_clicks_of_made_graphs(spark, name):
    links = made_graphs()[name][:70]
    table = spark.createDataFrame(links, "src string, dst string")
    assert {r["id"]: r["core"] for r in structure.core_numbers(table).collect()} == cores_by_peeling(links)
    assert all(r["clicks"] is None for r in structure.clicks_from(table, "/nowhere").collect())


def test_graphs_without_links(spark):
    none = spark.createDataFrame([], "src string, dst string")
    for found in (structure.strong_components, structure.clicks_from, structure.linked_triples, structure.core_numbers):
        assert found(none).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(70, 70), (None, 5)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 40)}


def test_cores_are_found_with_numbers_instead_of_ids(spark, monkeypatch):
    kinds, stored = [], structure.bucketed_table
    monkeypatch.setattr(structure, "bucketed_table", lambda s, pairs, *rest: kinds.append(pairs.dtypes) or stored(s, pairs, *rest))
    table = spark.createDataFrame([("/b", "/a"), ("/c", "/b"), ("/a", "/c"), ("/d", "/a")], "src string, dst string")
    assert {r["id"]: r["core"] for r in structure.core_numbers(table).collect()} == {"/a": 2, "/b": 2, "/c": 2, "/d": 1}
    assert kinds == [[("a", "bigint"), ("b", "bigint")]]


def test_groups_are_found_with_numbers_instead_of_ids(spark, monkeypatch):
    kinds, named = [], structure._named_groups
    monkeypatch.setattr(structure, "_named_groups", lambda keep, arcs: kinds.append(arcs.dtypes) or named(keep, arcs))
    table = spark.createDataFrame([("/b", "/a"), ("/a", "/b"), ("/b", "/c")], "src string, dst string")
    found = {r["id"]: (r["component"], r["size"], r["closed"]) for r in structure.strong_components(table).collect()}
    assert found == {"/a": ("/a", 2, False), "/b": ("/a", 2, False), "/c": ("/c", 1, True)}
    assert kinds == [[("src", "bigint"), ("dst", "bigint")]]
