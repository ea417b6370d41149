"""Three PageRank variants over a link graph, by power iteration.

All variants use one weighted edge table ``(src, dst, w, mult, carry)``:
parallel edges are merged into one row with their multiplicity, ``w`` is the
share of the source's rank sent along the row, and one ``carry`` row per vertex
(a zero-weight self-edge unless a real self-loop already exists) makes every
vertex appear in every round's output and carries its previous rank. A round is
then one join on ``src`` and one sum per ``dst``; the all-pairs teleport part is
the scalar ``epsilon * M / n``.

The edge table is written once, bucketed and sorted by ``src``, so each round
shuffles only the vertex-sized rank table and the partial sums, never the edges.
Vertices go by their numbers until the last round is done, as those take far less
room in a shuffle than ids such as URLs.
Rank tables are written every ten rounds (see :mod:`emberline.operators.iteration`),
which bounds lineage and lets a stopped job resume.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import iteration
from emberline.operators.graph import add_sink_loops, numbered, out_degrees, vertices
from emberline.operators.scratch import saved, scratch


# A source with more distinct targets than this is split over several salted
# sub-buckets, so no single task holds all the edges of a hub.
SPLIT_ROWS = 1_000_000

# How far sums of probabilities and ranks may be off through rounding.
CHECK_TOLERANCE = 1e-9

# Ranks of earlier rounds, the latest first, from which the limit is estimated.
EARLIER = ["prev", "prev2", "prev3", "prev4"]


def weighted_edges(
    edges: DataFrame, damping: float, repair_sinks: bool, split_rows: int = SPLIT_ROWS, solve_loops: bool = False
) -> DataFrame:
    """``src, salt, dst, w, mult, carry, lone, kept`` with ``w = damping · mult / out(src)``.

    One row per distinct ``(src, dst)`` pair plus one carry row per vertex.
    The rows of a source with ``m`` distinct targets are spread over
    ``ceil(m / split_rows)`` salts by a hash of the target; the carry row has
    salt 0, and the source's rank is sent to each of its salts. ``lone`` marks the
    carry rows of vertices that no edge leads to.

    With ``solve_loops`` a loop has the weight 0, ``kept`` is the share that a source
    returns to itself, and its other weights are divided by ``1 - kept``: they say where
    rank goes once it leaves. Loops then count as no edge for ``lone``.
    """
    bag = add_sink_loops(edges) if repair_sinks else edges.select("src", "dst")
    degrees = bag.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    merged = bag.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    flows = merged.join(degrees, "src").select(
        "src",
        "dst",
        (F.lit(damping) * F.col("mult") / F.col("_out")).alias("w"),
        "mult",
        F.lit(0).alias("carry"),
        F.lit(False).alias("lone"),
    )
    entered = (bag.where("src <> dst") if solve_loops else bag).select(F.col("dst").alias("id")).distinct().withColumn("entered", F.lit(True))
    carry = vertices(edges).join(entered, "id", "left").select(
        F.col("id").alias("src"),
        F.col("id").alias("dst"),
        F.lit(0.0).alias("w"),
        F.lit(0).cast("long").alias("mult"),
        F.lit(1).alias("carry"),
        F.col("entered").isNull().alias("lone"),
    )
    table = flows.unionByName(carry).groupBy("src", "dst").agg(
        F.sum("w").alias("w"), F.sum("mult").alias("mult"), F.sum("carry").alias("carry"), F.max("lone").alias("lone")
    )
    loop = (F.col("src") == F.col("dst")) if solve_loops else F.lit(False)
    fanout = table.groupBy("src").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(split_rows))).cast("int").alias("_fan"),
        F.sum(F.when(loop, F.col("w")).otherwise(F.lit(0.0))).alias("kept"),
    )
    onward = F.when(loop, F.lit(0.0)).otherwise(F.col("w") / (F.lit(1.0) - F.col("kept")))
    salt = F.when(F.col("carry") > 0, F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("_fan"))).cast("int")
    return table.join(fanout, "src").select(
        "src", salt.alias("salt"), "dst", onward.alias("w"), "mult", "carry", "lone", "kept"
    )


def fanouts(table: DataFrame) -> DataFrame:
    """``id, fanout``: how many salts each vertex's outgoing rows use."""
    return table.groupBy(F.col("src").alias("id")).agg((F.max("salt") + 1).cast("int").alias("fanout"))


def _edge_table_at(
    spark: SparkSession,
    edges: DataFrame,
    damping: float,
    repair_sinks: bool,
    state_dir: str,
    split_rows: int = SPLIT_ROWS,
    solve_loops: bool = False,
):
    path = f"{state_dir.rstrip('/')}/edges-{iteration.new_run_id()}"
    with scratch(spark) as keep:
        table = keep(weighted_edges(edges, damping, repair_sinks, split_rows, solve_loops))
        salted = has_salts(table)
        keys = ["src", "salt"] if salted else ["src"]
        return iteration.bucketed_table(spark, table, keys, path), path, salted


def has_salts(table: DataFrame) -> bool:
    """True when some source is split over more than one salt."""
    return table.where(F.col("salt") > 0).limit(1).count() > 0


def _edge_table(spark: SparkSession, edges: DataFrame, damping: float, repair_sinks: bool, state_dir: str):
    return _edge_table_at(spark, edges, damping, repair_sinks, state_dir)[0]


def _flow(
    state: DataFrame,
    table: DataFrame,
    active_only: bool = False,
    carried: tuple[str, ...] = (),
    salted: bool = True,
    flow_only: bool = False,
) -> DataFrame:
    """Per vertex: incoming flow, message count, previous rank and ``carried`` columns.

    Columns that a round does not use are not shuffled. The ranks of a partition are
    looked up in a hash table, so the far larger edge table is never sorted.
    With ``flow_only`` no other column than ``flow`` is right, and the carry rows of
    vertices that edges lead to are left out.

    The state is read once per round: its own columns reach the next round
    through the carry rows rather than through a second join, so a chain of
    unsaved rounds stays a linear plan.
    """
    if flow_only:
        table = table.where((F.col("w") > 0) | F.col("lone"))
    extra = [*(["active"] if active_only else []), *carried]
    if salted:
        senders = state.select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"), "rank", *extra
        )
        joined = senders.hint("shuffle_hash").join(table, ["src", "salt"])
    else:
        # No hub was split: join on the source alone, which lines up with the
        # previous round's sum by target and so needs no shuffle of the ranks.
        senders = state.select(F.col("id").alias("src"), "rank", *extra)
        joined = senders.hint("shuffle_hash").join(table.drop("salt"), "src")
    gate = F.col("active") if active_only else F.lit(True)
    return joined.groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.when(gate, F.col("rank") * F.col("w")).otherwise(F.lit(0.0))).alias("flow"),
        F.sum(F.when(gate, F.col("mult")).otherwise(F.lit(0))).alias("messages"),
        F.sum(F.col("rank") * F.col("carry")).alias("prev"),
        *[F.sum(F.col(c) * F.col("carry")).alias(c) for c in carried],
    )


def _mass(state: DataFrame) -> float:
    return float(state.agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])


def _nearer_the_limit(state: DataFrame, earlier: list[str]) -> DataFrame:
    """``state`` with the mean of its last rounds that changes least in a round, instead of its ranks.

    The weights of the mean add up to 1 and may be negative. Changes are measured in
    proportion to the ranks. The limit of the rounds that follow stays the same.
    """
    rounds = ["rank", *earlier]
    changes = [F.col(a) - F.col(b) for a, b in zip(rounds, earlier)]
    products = [F.sum(a * b / F.abs("rank")) for a in changes for b in changes]
    found = state.where("rank <> 0").agg(*products).first()
    gram = np.array([x or 0.0 for x in found]).reshape(len(changes), -1)
    if not np.trace(gram) > 0:
        return state
    # The small addition keeps the weights moderate when the changes are nearly alike.
    weights = np.linalg.solve(gram / np.trace(gram) + 1e-12 * np.eye(len(gram)), np.ones(len(gram)))
    mean = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights / weights.sum(), rounds)), F.lit(0.0))
    return state.withColumn("rank", mean)


def _check_row_sums(table: DataFrame, damping: float) -> None:
    """Raise an error unless the weights of every source add up to ``damping``."""
    sums = table.groupBy("src").agg(F.sum("w").alias("total"))
    worst = sums.agg(F.max(F.abs(F.col("total") - F.lit(damping)))).first()[0]
    if (worst or 0.0) > CHECK_TOLERANCE:
        raise ValueError(f"transition probabilities of a vertex miss their sum by {worst}")


def damped_pagerank(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    start: DataFrame | None = None,
    epsilon: float = 0.1,
    iterations: int = 100,
    repair_sinks: bool = True,
    tolerance: float | None = None,
    save_every: int = 10,
    split_rows: int = SPLIT_ROWS,
    personal: bool = False,
) -> DataFrame:
    """Damped PageRank: ``r'(v) = ε·M/n + (1-ε)·Σ r(u)·mult/out(u)``.

    With ``repair_sinks`` every sink first gets a self-loop, so the mass ``M``
    is conserved; without it sinks keep only their teleport share and ``M``
    shrinks each round (summed up anew before each). ``start`` gives
    ``(id, rank)``; ids that are not vertices are dropped and missing vertices
    start at 0. Without ``start`` every vertex starts at ``1/n``. With
    ``personal`` the starting ranks are scaled to a total of 1 and teleport
    follows them instead of reaching every vertex alike. With
    ``tolerance`` the loop stops once no rank changes by more than that
    fraction in a round, and running out of ``iterations`` first is an error.
    Only the limit counts then, so each round solves a vertex's loop to itself at
    once, ``r'(v) = (ε·M/n + flow from others) / (1 - share kept)``. Its limit is
    the same, and sinks do not take hundreds of rounds to fill up. The rounds move
    ``r(v)·(1 - share kept)``, for which a loop is no edge at all. After each saved
    round they go on from an estimate of the limit, which spares many rounds.
    With ``repair_sinks`` it is also an error when a vertex does not pass on all
    of its rank, or when the final ranks do not add up to the starting mass.
    Returns ``id, rank, out_degree``.
    """
    with scratch(spark) as keep:
        names, edges = numbered(keep, edges)
        if start is not None:
            start = start.join(names, "id").select(F.col("vid").alias("id"), "rank")
        final = _damped_rounds(
            spark, keep, edges, state_dir, start, epsilon, iterations, repair_sinks, tolerance, save_every, split_rows, personal
        )
        return saved(_named(final, names, edges).select("id", "rank", "out_degree"))


def _named(final: DataFrame, names: DataFrame, edges: DataFrame) -> DataFrame:
    """The final state with the ids and out-degrees of its numbered vertices."""
    ranked = final.drop("out_degree").join(out_degrees(edges), "id", "left").withColumnRenamed("id", "vid")
    return ranked.join(names, "vid").withColumn("out_degree", F.coalesce("out_degree", F.lit(0)).cast("long"))


def _damped_rounds(
    spark: SparkSession,
    keep: Callable[[DataFrame], DataFrame],
    edges: DataFrame,
    state_dir: str,
    start: DataFrame | None,
    epsilon: float,
    iterations: int,
    repair_sinks: bool,
    tolerance: float | None,
    save_every: int,
    split_rows: int,
    personal: bool,
) -> DataFrame:
    """The last state of :func:`damped_pagerank`, for edges between numbered vertices."""
    solve_loops = tolerance is not None
    table, table_path, salted = _edge_table_at(spark, edges, 1.0 - epsilon, repair_sinks, state_dir, split_rows, solve_loops)
    if repair_sinks:
        # With loops solved, what a vertex keeps stands in its carry row only.
        passed = F.col("w") * (F.lit(1.0) - F.col("kept")) + F.col("kept") * F.col("carry")
        _check_row_sums(table.select("src", passed.alias("w")), 1.0 - epsilon)
    verts = vertices(edges)
    n = verts.count()

    def initial() -> DataFrame:
        if start is None:
            base = verts.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
        else:
            given = start.select("id", F.col("rank").cast("double").alias("rank"))
            base = verts.join(given, "id", "left").select("id", F.coalesce("rank", F.lit(0.0)).alias("rank"))
        home = []
        if personal:
            total = _mass(base)
            if not total > 0:
                raise ValueError("no vertex has starting mass to teleport to")
            base = base.withColumn("rank", F.col("rank") / F.lit(total))
            home = [F.col("rank").alias("home")]
        if salted:
            base = base.join(fanouts(table), "id")
        return base.withColumn("prev", F.col("rank")).select("id", "rank", *prev, *fanout, *home)

    conserved: dict[str, float] = {}
    fanout = ["fanout"] if salted else []
    prev = ["prev"] if tolerance is not None else []

    def step(state: DataFrame, k: int) -> DataFrame:
        if repair_sinks:
            if "mass" not in conserved:
                # Rounds that solve loops at once only end with the starting mass.
                conserved["mass"] = _mass(state if tolerance is None or k == 1 else initial())
            mass = conserved["mass"]
        else:
            mass = _mass(state)
        home = ["home"] if personal else []
        teleport = F.lit(epsilon * mass) * F.col("home") if personal else F.lit(epsilon * mass / n if n else 0.0)
        # Earlier ranks are only needed in saved rounds, for the test for convergence and the next estimate.
        known = [c for c in EARLIER if c in state.columns]
        if (k - 1) % save_every == 0:
            state, known = _nearer_the_limit(state, known) if len(known) > 2 else state, []
        until_saved = 0 if k == iterations else -k % save_every
        needed = max(0, len(EARLIER) - until_saved) if tolerance is not None else 0
        carried = [f"{c}_" for c in known[: max(0, needed - 1)]]
        state = state.withColumnsRenamed({c: f"{c}_" for c in known})
        flow_only = not needed and not salted and not personal
        flow = _flow(state, table, carried=(*fanout, *home, *carried), salted=salted, flow_only=flow_only)
        shifted = [F.col(c).alias(name) for c, name in zip(["prev", *carried], EARLIER)] if needed else []
        return flow.select("id", (teleport + F.col("flow")).alias("rank"), *shifted, *(F.col(c).cast("int").alias(c) for c in fanout), *home)

    def converged(state: DataFrame, k: int) -> bool:
        worst = state.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.greatest(F.abs("rank"), F.lit(1e-300)))
        ).first()[0]
        return (worst or 0.0) <= tolerance

    final, rounds = iteration.iterate(
        spark,
        state_dir,
        initial=initial,
        step=step,
        rounds=iterations,
        save_every=save_every,
        stop=converged if tolerance is not None else None,
        # Without sink loops the mass changes every round and is summed up before the next one.
        hold=not repair_sinks,
    )
    settled = tolerance is None or converged(final, rounds)
    if solve_loops and settled:
        shares = table.where("carry > 0").select(F.col("src").alias("id"), "kept")
        final = keep(final.join(shares, "id").select("id", (F.col("rank") / (F.lit(1.0) - F.col("kept"))).alias("rank")))
    # The final ranks are a saved file; the edge table made for this run is no
    # longer needed.
    iteration.drop_bucketed_table(spark, table, table_path)
    if not settled:
        raise RuntimeError(f"ranks still change by more than {tolerance} a round after {rounds} rounds")
    if "mass" in conserved and abs(_mass(final) - conserved["mass"]) > CHECK_TOLERANCE * max(1.0, conserved["mass"]):
        raise RuntimeError(f"ranks add up to {_mass(final)} instead of {conserved['mass']}")
    return final


def pagerank(
    spark: SparkSession, edges: DataFrame, state_dir: str, epsilon: float = 0.1, iterations: int = 100
) -> DataFrame:
    """PageRank from a uniform start, sinks looping to themselves: ``id, rank``."""
    return damped_pagerank(spark, edges, state_dir, epsilon=epsilon, iterations=iterations).select("id", "rank")


def pagerank_from(
    spark: SparkSession,
    edges: DataFrame,
    start: DataFrame,
    state_dir: str,
    epsilon: float = 0.1,
    iterations: int = 100,
) -> DataFrame:
    """The same chain from a given start; teleport stays uniform (not personalised)."""
    return damped_pagerank(
        spark, edges, state_dir, start=start, epsilon=epsilon, iterations=iterations
    ).select("id", "rank")


def pagerank_leaky(
    spark: SparkSession, edges: DataFrame, state_dir: str, epsilon: float = 0.1, iterations: int = 101
) -> DataFrame:
    """Neighbour-sum PageRank where sinks have no self-loop and lose their damped mass."""
    return damped_pagerank(
        spark, edges, state_dir, epsilon=epsilon, iterations=iterations, repair_sinks=False
    ).select("id", "rank", "out_degree")


def pagerank_converged(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    epsilon: float = 0.1,
    tolerance: float = 1e-12,
    max_iterations: int = 10_000,
    home: DataFrame | None = None,
) -> DataFrame:
    """Stationary distribution of the damped, sink-repaired chain.

    Teleport reaches every vertex alike, or follows ``home(id, rank)`` if given.

    Iterates until the largest relative change in a round is at most
    ``tolerance``; since each round shrinks the error by the factor
    ``1 - epsilon``, the remaining error is below ``tolerance / epsilon``.
    """
    return damped_pagerank(
        spark,
        edges,
        state_dir,
        start=home,
        epsilon=epsilon,
        iterations=max_iterations,
        tolerance=tolerance,
        personal=home is not None,
    ).select("id", "rank")


def pagerank_undamped(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    max_iterations: int = 100,
    save_every: int = 10,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Message-passing PageRank without teleport.

    Every vertex starts active at ``1/n``. Each round every active vertex sends
    ``rank / out`` along each edge row; a vertex that receives at least one
    message takes their sum and stays active, one that receives none keeps its
    rank and goes inactive. Stops after ``max_iterations`` rounds or once no
    active vertex has an outgoing edge (checked on saved rounds; a round after
    that point changes nothing). Returns ``id, rank, out_degree``.
    """
    with scratch(spark) as keep:
        names, edges = numbered(keep, edges)
        final = _undamped_rounds(spark, edges, state_dir, max_iterations, save_every, split_rows)
        return saved(_named(final, names, edges).select("id", "rank", "out_degree"))


def _undamped_rounds(
    spark: SparkSession, edges: DataFrame, state_dir: str, max_iterations: int, save_every: int, split_rows: int
) -> DataFrame:
    """The last state of :func:`pagerank_undamped`, for edges between numbered vertices."""
    table, table_path, salted = _edge_table_at(spark, edges, 1.0, False, state_dir, split_rows)
    verts = vertices(edges)
    n = verts.count()
    fanout = ["fanout"] if salted else []

    def initial() -> DataFrame:
        base = verts.join(fanouts(table), "id") if salted else verts
        return base.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"), F.lit(True).alias("active"), *fanout)

    # A vertex that no message reaches is never reached again. After a round that left out
    # no further vertex, the same ones are reached for good, and the others keep their ranks.
    inactive: list[DataFrame] = []

    def step(state: DataFrame, k: int) -> DataFrame:
        saving = k % save_every == 0 or k == max_iterations
        if (k - 1) % save_every == 0 and "left_out" in state.columns and not salted:
            settled = state.where("left_out").isEmpty()
            inactive[:] = [state.where("not active")] if settled else []
            state = state.where("active") if settled else state
        if inactive:
            reached = _flow(state, table, salted=False, flow_only=True).select(
                "id", F.col("flow").alias("rank"), F.lit(True).alias("active"), F.lit(False).alias("left_out")
            )
            return reached.unionByName(inactive[0]) if saving else reached
        flow = _flow(state.withColumn("was", F.col("active").cast("int")), table, active_only=True, carried=("was", *fanout), salted=salted)
        received = F.col("messages") > 0
        return flow.select(
            "id",
            F.when(received, F.col("flow")).otherwise(F.col("prev")).alias("rank"),
            received.alias("active"),
            *([(~received & (F.col("was") > 0)).alias("left_out")] if saving else []),
            *(F.col(c).cast("int").alias(c) for c in fanout),
        )

    def silent(state: DataFrame, k: int) -> bool:
        senders = table.where("mult > 0").select(F.col("src").alias("id"))
        return state.where("active").join(senders, "id", "left_semi").isEmpty()

    final, _ = iteration.iterate(
        spark, state_dir, initial=initial, step=step, rounds=max_iterations, save_every=save_every, stop=silent
    )
    iteration.drop_bucketed_table(spark, table, table_path)
    return final
