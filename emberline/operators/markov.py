"""Markov chains over an explicit transition list.

A distribution is ``(id, rank)``; transitions are a bag of ``(src, dst, p)``
rows where repeated pairs add up. One step is an equi-join on the source and a
sum per target, so it partially aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import iteration


def total_mass(dist: DataFrame) -> DataFrame:
    """One row: the sum of ``rank`` (0.0 for an empty distribution)."""
    return dist.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).cast("double").alias("mass"))


def merge_transitions(transitions: DataFrame) -> DataFrame:
    """Collapse repeated ``(src, dst)`` rows into one row with their summed ``p``."""
    return transitions.groupBy("src", "dst").agg(F.sum("p").alias("p"))


def markov_step(dist: DataFrame, transitions: DataFrame) -> DataFrame:
    """``r'(v) = Σ r(u)·p(u, v)`` over rows whose source has a rank.

    No normalising: mass of states without outgoing rows is lost, and states
    reached by no row are absent (a reached state with total 0 stays).
    """
    moved = dist.select(F.col("id").alias("src"), "rank").join(transitions, "src")
    return moved.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("rank"))


# A state with more outgoing rows than this is split over several salted
# sub-buckets, so no single task holds all the rows of a hub.
SPLIT_ROWS = 1_000_000


def salted_chain(transitions: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Merged transitions as ``src, salt, dst, p, dst_fanout``.

    A source with ``m`` rows spreads them over ``ceil(m / split_rows)`` salts
    by a hash of the target; ``dst_fanout`` is the target's own salt count, so
    a step's output already knows how to fan out in the next step.
    """
    merged = merge_transitions(transitions)
    fan = merged.groupBy("src").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(split_rows))).cast("int").alias("_fan")
    )
    with_fan = merged.join(fan, "src").withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("_fan")).cast("int"))
    dst_fan = fan.select(F.col("src").alias("dst"), F.col("_fan").alias("dst_fanout"))
    return with_fan.join(dst_fan, "dst", "left").select(
        "src", "salt", "dst", "p", F.coalesce("dst_fanout", F.lit(1)).cast("int").alias("dst_fanout")
    )


def prepare_chain(
    spark: SparkSession, transitions: DataFrame, state_dir: str, split_rows: int = SPLIT_ROWS
) -> tuple[DataFrame, str]:
    """Salted transitions written once, bucketed and sorted by ``(src, salt)``.

    Later steps join to it without shuffling or sorting the chain again; only
    the rank table moves each round.
    """
    path = f"{state_dir.rstrip('/')}/chain-{iteration.new_run_id()}"
    table = salted_chain(transitions, split_rows)
    return iteration.bucketed_table(spark, table, ["src", "salt"], path), path


def _salted_step(state: DataFrame, chain: DataFrame) -> DataFrame:
    senders = state.select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"), "rank"
    )
    moved = senders.join(chain, ["src", "salt"])
    return moved.groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.col("rank") * F.col("p")).alias("rank"), F.max("dst_fanout").alias("fanout")
    )


def markov_iterate(
    spark: SparkSession,
    dist: DataFrame,
    transitions: DataFrame,
    k: int,
    state_dir: str,
    save_every: int = 10,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Exactly ``k`` steps of :func:`markov_step` with no convergence test.

    The rank table is written to ``state_dir`` after each saved step, so a
    restarted job resumes from the last completed step. ``k = 0`` returns the
    start distribution.
    """
    chain, chain_path = prepare_chain(spark, transitions, state_dir, split_rows)
    fan = chain.groupBy(F.col("src").alias("id")).agg((F.max("salt") + 1).cast("int").alias("fanout"))

    def initial() -> DataFrame:
        start = dist.select("id", F.col("rank").cast("double").alias("rank"))
        return start.join(fan, "id", "left").select("id", "rank", F.coalesce("fanout", F.lit(1)).alias("fanout"))

    final, _ = iteration.iterate(
        spark,
        state_dir,
        initial=initial,
        step=lambda state, _k: _salted_step(state, chain),
        rounds=k,
        save_every=save_every,
    )
    iteration.drop_bucketed_table(spark, chain, chain_path)
    return final.select("id", "rank")
