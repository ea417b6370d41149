"""The shape of a link graph: groups that reach each other, distances, triples and cores.

Links are a bag of ``(src, dst)`` rows with ids that are never null. Parallel links
and self-loops change nothing here. Every round of a loop ends in a written
table, so plans stay short and lost executors cost one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.graph import numbered, vertices
from emberline.operators.iteration import bucketed_table, checkpoint_root, drop_bucketed_table, new_run_id
from emberline.operators.ordering import dense_index
from emberline.operators.scratch import saved, scratch
from emberline.operators.skew import join_hot

Keep = Callable[[DataFrame], DataFrame]

_COMPACT = 10  # rounds after which the tables of a search are merged


def _arcs(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").where("src <> dst").distinct()


def _shrunk(keep: Keep, arcs: DataFrame, turn: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round of making the graph smaller without changing who reaches whom among the pages left.

    Pages without links in or without links out are groups of their own. A page
    with a single link in (or out) is folded into the page at its other end, if a
    coin toss lets that one stay. Returns the links left, the pages
    taken out, and for each folded page ``v`` into ``u`` the pages ``w`` on its other side.
    """
    kind = dict(arcs.dtypes)["src"]
    ends = arcs.select(F.col("src").alias("v"), F.col("dst").alias("after"), F.lit(None).cast(kind).alias("before")).unionByName(
        arcs.select(F.col("dst").alias("v"), F.lit(None).cast(kind).alias("after"), F.col("src").alias("before"))
    )
    degrees = ends.groupBy("v").agg(
        F.count("before").alias("ins"), F.count("after").alias("outs"), F.min("before").alias("before"), F.min("after").alias("after")
    )
    stays = lambda page: F.xxhash64(page, F.lit(turn)) % 2 == 0
    single_in, single_out = (F.col("ins") == 1) & stays("before"), (F.col("outs") == 1) & stays("after")
    gone = keep(degrees.select(
        "v",
        F.when((F.col("ins") == 0) | (F.col("outs") == 0), F.lit("alone"))
        .when(~stays("v") & single_in, F.lit("in"))
        .when(~stays("v") & single_out, F.lit("out"))
        .alias("kind"),
        F.when(single_in, F.col("before")).otherwise(F.col("after")).alias("u"),
    ).where("kind is not null"))
    for end in ("src", "dst"):
        moved = gone.select(F.col("v").alias(end), F.col("kind").alias(f"{end}_kind"), F.col("u").alias(f"{end}_u"))
        arcs = arcs.join(moved, end, "left")
    alone = (F.coalesce("src_kind", F.lit("")) == "alone") | (F.coalesce("dst_kind", F.lit("")) == "alone")
    arcs = keep(arcs.where(~alone).select(
        "src", "dst", "src_kind", "dst_kind", F.coalesce("src_u", "src").alias("a"), F.coalesce("dst_u", "dst").alias("b")
    ))
    sides = arcs.where("src_kind = 'in'").select(F.col("src").alias("v"), F.col("a").alias("u"), F.col("b").alias("w")).unionByName(
        arcs.where("dst_kind = 'out'").select(F.col("dst").alias("v"), F.col("b").alias("u"), F.col("a").alias("w"))
    )
    left = arcs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return keep(_arcs(left)), gone.select("v"), sides


def _least_reaching(keep: Keep, arcs: DataFrame, pages: DataFrame) -> DataFrame:
    """``(id, root)``: the smallest page from which each page can be reached, itself included."""
    best = keep(pages.select("id", F.col("id").alias("root")))
    changed = best
    while not changed.isEmpty():
        offered = changed.join(arcs, changed["id"] == arcs["src"]).groupBy(F.col("dst").alias("id")).agg(F.min("root").alias("offer"))
        lower = F.coalesce(F.col("offer") < F.col("root"), F.lit(False))
        best = keep(best.join(offered, "id", "left").select("id", F.least("root", "offer").alias("root"), lower.alias("new")))
        changed = best.where("new").select("id", "root")
        best = best.select("id", "root")
    return best


def _reached(keep: Keep, arcs: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, steps)``: how many links lead from the nearest page of ``start`` to each page that can be reached."""
    found = frontier = keep(start.select("id", F.lit(0).alias("steps")))
    turn = 0
    while not frontier.isEmpty():
        turn += 1
        following = frontier.join(arcs, frontier["id"] == arcs["src"]).select(F.col("dst").alias("id")).distinct()
        frontier = keep(following.join(found, "id", "left_anti").select("id", F.lit(turn).alias("steps")))
        found = found.unionByName(frontier)
        if turn % _COMPACT == 0:
            found = keep(found)
    return found


def _named_groups(keep: Keep, arcs: DataFrame) -> DataFrame:
    """``(id, name)`` of pages in groups that reach each other; pages left out are groups of their own, named by their id."""
    end = lambda rows, name, **columns: rows.select(F.col("id").alias(name), *(F.col(c).alias(new) for new, c in columns.items()))
    folded, groups, left, size = [], [], arcs, arcs.count()
    while size:
        left, gone, sides = _shrunk(keep, left, len(folded))
        folded.append((gone, sides))
        before, size = size, left.count()
        if size > 0.9 * before:
            roots = _least_reaching(keep, left, left.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
            left = left.join(end(roots, "src", a="root"), "src").join(end(roots, "dst", b="root"), "dst")
            left = keep(left.where("a = b").select("src", "dst"))
            back = left.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            group = keep(_reached(keep, back, roots.where("id = root")).join(roots, "id").select("id", F.col("root").alias("name")))
            groups.append((len(folded), group))
            left = keep(left.join(end(group, "src"), "src", "left_anti").join(end(group, "dst"), "dst", "left_anti"))
            size = left.count()
    known = arcs.sparkSession.createDataFrame([], "id {0}, name {0}".format(dict(arcs.dtypes)["src"]))
    for number in range(len(folded), 0, -1):
        for group in [group for at, group in groups if at == number]:
            known = known.unionByName(group)
        gone, sides = folded[number - 1]
        # A folded page belongs to the group of its neighbour if its other side does.
        sides = sides.join(end(known, "u", a="name"), "u", "left").join(end(known, "w", b="name"), "w", "left")
        joined = sides.where(F.coalesce("a", "u") == F.coalesce("b", "w")).select("v", F.coalesce("a", "u").alias("name")).distinct()
        known = keep(known.unionByName(gone.join(joined, "v").select(F.col("v").alias("id"), "name")))
    return known


def strong_components(links: DataFrame) -> DataFrame:
    """``id, component, size, closed``: the groups of pages that can all reach each other.

    ``component`` is the smallest id of the group, and ``closed`` says that no link
    leaves it. The graph is first folded together, which takes few rounds even for
    very long chains. In what is left, every page learns the smallest page that
    reaches it; the pages that reach that one back are its group. All this is done
    with numbers in the order of the ids, which are much shorter than URLs.
    """
    with scratch(links.sparkSession) as keep:
        names, links = numbered(keep, links)
        arcs = keep(_arcs(links))
        named = keep(vertices(links).join(_named_groups(keep, arcs), "id", "left").select("id", F.coalesce("name", "id").alias("name")))
        ends = (named.select(F.col("id").alias(end), F.col("name").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
        leaving = arcs.join(next(ends), "src").join(next(ends), "dst").where("a <> b").select(F.col("a").alias("name"), F.lit(False).alias("closed"))
        sizes = keep(named.groupBy("name").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("component")))
        described = sizes.join(leaving.distinct(), "name", "left").withColumn("closed", F.coalesce("closed", F.lit(True)))
        described = described.join(names.select(F.col("vid").alias("component"), F.col("id").alias("first")), "component")
        found = join_hot(named, described, sizes, "name").select(F.col("id").alias("vid"), F.col("first").alias("component"), "size", "closed")
        return saved(found.join(names, "vid").select("id", "component", "size", "closed"))


def clicks_from(links: DataFrame, home: str = "/") -> DataFrame:
    """``id, clicks``: the fewest links to follow from ``home`` to each page; null where none lead there.

    Each round follows only the links of the pages that the last one reached first.
    """
    pages = vertices(links)
    with scratch(links.sparkSession) as keep:
        found = _reached(keep, keep(_arcs(links)), pages.where(F.col("id") == home))
        return saved(pages.join(found, "id", "left").select("id", F.col("steps").alias("clicks")))


def neighbour_pairs(links: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: every pair of pages that a link joins, in either direction."""
    return links.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def linked_triples(links: DataFrame) -> DataFrame:
    """``id, neighbours, triples, clustering``: how many triples of mutual neighbours each page is in.

    Pages are numbered by their number of neighbours, and each pair points to the
    higher number. No page then has more than about the square root of twice all
    pairs ahead of it, so hubs do not multiply rows. ``clustering`` is the share of
    a page's pairs of neighbours that are neighbours too.
    """
    with scratch(links.sparkSession) as keep:
        pairs = keep(neighbour_pairs(links))
        degrees = _both_ways(pairs).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
        ranked = keep(dense_index(degrees, ["neighbours", "id"], pos_col="place"))
        for end in ("a", "b"):
            pairs = pairs.join(ranked.select(F.col("id").alias(end), F.col("place").alias(f"{end}_place")), end)
        ahead = keep(pairs.select(F.least("a_place", "b_place").alias("low"), F.greatest("a_place", "b_place").alias("high")))
        first, second = ahead.select("low", F.col("high").alias("x")), ahead.select("low", F.col("high").alias("y"))
        closing = ahead.select(F.col("low").alias("x"), F.col("high").alias("y"))
        triples = first.join(second, "low").where("x < y").join(closing, ["x", "y"])
        counts = triples.select(F.explode(F.array("low", "x", "y")).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("triples"))
        found = ranked.join(counts, "place", "left").select("id", "neighbours", "triples")
        joined = vertices(links).join(found, "id", "left").fillna(0, ["neighbours", "triples"])
        possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
        return saved(joined.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triples") / possible)))


def core_numbers(links: DataFrame) -> DataFrame:
    """``id, core``: the largest k for which a page is in a set that gives each of its pages k neighbours.

    Every page starts from its number of neighbours. A page can be no deeper than
    the largest k for which k neighbours are at least that deep, so estimates
    fall round by round until they all agree. A round only looks at pages with a
    neighbour whose estimate fell in the last one. The pairs are stored by page,
    so that finding those does not move them.
    """
    spark = links.sparkSession
    falling = Window.partitionBy("id").orderBy(F.desc("level"))
    path = f"{checkpoint_root(spark).rstrip('/')}/pairs-{new_run_id()}"
    with scratch(spark) as keep:
        names, links = numbered(keep, links)
        pairs = bucketed_table(spark, _both_ways(neighbour_pairs(links)), "a", path)
        depth = keep(pairs.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("core")))
        asked = depth
        while not asked.isEmpty():
            seen = asked.select(F.col("id").alias("a"), F.col("core").alias("own")).join(pairs, "a").join(depth.withColumnRenamed("id", "b"), "b")
            counted = seen.groupBy(F.col("a").alias("id"), "own", F.least("core", "own").alias("level")).agg(F.count(F.lit(1)).alias("n"))
            reach = counted.withColumn("reach", F.least(F.sum("n").over(falling), "level"))
            fallen = keep(reach.groupBy("id", "own").agg(F.max("reach").alias("new")).where("new < own").select("id", "new"))
            depth = keep(depth.join(fallen, "id", "left").select("id", F.coalesce("new", "core").alias("core")))
            near = fallen.select(F.col("id").alias("a")).join(pairs, "a").select(F.col("b").alias("id")).distinct()
            asked = keep(depth.join(near, "id", "left_semi"))
        drop_bucketed_table(spark, pairs, path)
        cores = names.join(depth.withColumnRenamed("id", "vid"), "vid", "left")
        return saved(cores.select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core")))
