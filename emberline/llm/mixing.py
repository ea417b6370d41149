"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted per cell (source, language, topic). The cell weights are then
scaled to the target share of every source, of every language and of every
topic in turn, until all three hold together. Small cells reach their weight by
repeating their texts, so that the texts of large ones need not be left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.scratch import saved

#: Topics by the words that mark them, in order of precedence. Rare topics are lifted, so
#: nothing that should not be repeated, such as secrets or contacts, may be one.
TOPICS = {
    "code": "#include|function *[(]|return |def [a-z_]+[(]",
    "legal": "license|copyright|warranty",
}


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern occurs in the text, upper or lower case, or ``general``."""
    text = F.lower(text)
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in (TOPICS if topics is None else topics).items()]
    return F.coalesce(*found, F.lit("general"))


def fitted_weights(cells: DataFrame, margins: list[str], targets: dict[str, DataFrame] | None, temper: float, tolerance: float, rounds: int) -> DataFrame:
    """``cells`` (margins and ``tokens``) with ``weight``, whose shares meet every target."""
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in margins:
        if targets and name in targets:
            share = targets[name].select(F.col("value").alias(name), F.col("share").alias(f"{name}_share"))
            fitted = fitted.join(share, name, "left").fillna(0.0, [f"{name}_share"])
        else:
            sizes = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("size"))
            total = sizes.agg(F.sum("size").alias("total"))
            share = sizes.join(F.broadcast(total)).select(name, (F.col("size") / F.col("total")).alias(f"{name}_share"))
            fitted = fitted.join(share, name)
    fitted = fitted.checkpoint()
    for done in range(0, rounds, 4):
        for _ in range(4):
            for name in margins:
                fitted = fitted.withColumn("now", F.sum("weight").over(Window.partitionBy(name))).withColumn(
                    "weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"{name}_share"), "now"), F.lit(0.0))
                )
        fitted = fitted.checkpoint()
        off = [
            fitted.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"{name}_share")).alias("off")).select("off")
            for name in margins
        ]
        worst = off[0]
        for one in off[1:]:
            worst = worst.unionByName(one)
        if (worst.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return fitted.select(*margins, "tokens", "weight")


def sampling_plan(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    topic: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    temper: float = 0.8,
    seed: int = 0,
    tolerance: float = 1e-6,
    rounds: int = 40,
    growth: float = 2.0,
    row: Column | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, ``source``, ``lang``, ``topic``, ``tokens``, ``weight``, ``probability``, ``sampled``, ``copies``.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to a table of ``value`` and
    ``share``; values it leaves out get no weight. Without one, a value's target is
    its own token count to the power ``temper``, which lifts small values. Null
    sources and languages count as the value ``unknown``. Tokens are runs of
    non-blanks; null and empty texts have none, and take the probability of
    their cell. ``weight`` is the cell's share of the mix per token.

    ``copies`` says how often a text is in the mix, ``sampled`` whether it is at all,
    and ``probability`` how likely that was. The mix is as large as it takes to hold
    every text that has a weight, but at most ``growth`` times the tokens of the
    input; only beyond that are texts of the least wanted cells left out. Fractions
    of a copy are drawn by a hash of id and ``seed`` (without an id, of the text), so
    a rerun draws the same and rows of one cell that repeat an id share their fate.
    Fitting stops within ``tolerance`` of all targets, or after ``rounds`` where they
    contradict each other. ``row`` is any column of ``docs`` to return as ``row``.
    """
    margins = ["source", "lang", "topic"]
    loose = F.when(F.col(id_col).isNull(), F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.pmod(F.xxhash64(id_col, loose, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("draw"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("unknown")).alias("lang"),
        F.coalesce(topic_of(F.col(text_col)) if topic is None else topic, F.lit("general")).alias("topic"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        *([] if row is None else [row.alias("row")]),
    )
    cells = saved(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
    fitted = fitted_weights(cells, margins, targets, temper, tolerance, rounds)
    per_token = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    fitted = fitted.select(*margins, "tokens", F.col("weight").alias("mass"), per_token.alias("weight"))
    once = fitted.agg(
        F.greatest(F.min(F.when(F.col("weight") > 0, F.col("weight"))), F.try_divide(F.sum("mass"), F.sum("tokens") * growth)).alias("once")
    )
    rates = saved(
        fitted.join(F.broadcast(once)).select(*margins, "weight", F.coalesce(F.try_divide("weight", "once"), F.lit(0.0)).alias("rate"))
    )
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") - F.floor("rate")).cast("long")
    return rows.join(rates, margins).select(
        F.col("id").alias(id_col),
        *margins,
        "tokens",
        "weight",
        F.least("rate", F.lit(1.0)).alias("probability"),
        (copies > 0).alias("sampled"),
        copies.alias("copies"),
        *([] if row is None else ["row"]),
    )


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`sampling_plan` says, all columns unchanged."""
    plan = sampling_plan(docs, row=F.struct("*"), **options).where("sampled")
    return plan.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
