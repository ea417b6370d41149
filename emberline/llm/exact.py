"""Exact duplicate texts, found without ever gathering the copies of one text.

Copies are merged in three steps: within each task, then among the tasks that
share a salt, then among the salts. Every step groups by the text itself next
to its digest, so two texts are only ever merged when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.scratch import saved


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16, digest=sha256) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal when identical after :func:`normalised`; null counts as
    empty, so all null and empty texts form one group. ``keep_id`` is the
    smallest id of the group. Rows that repeat an id share its outcome, and
    count towards ``group_size``. Other columns of ``docs`` are not looked at.
    ``digest`` may be any function of the text: where it clashes, texts decide.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body")).withColumn(
        "digest", digest(F.col("body"))
    )
    merged = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        .groupBy("digest", "body")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    groups = saved(merged.select("digest", "keep_id", "group_size"))
    clashes = groups.groupBy("digest").count().where("count > 1").select("digest")
    members = texts.select("id", "digest")
    if clashes.isEmpty():
        found = members.join(groups, "digest")
    else:
        clashes = saved(clashes)
        alike = texts.join(clashes, "digest", "left_semi")
        named = groups.join(clashes, "digest", "left_semi").withColumnRenamed("digest", "own")
        leaders = alike.join(named, (F.col("id") == F.col("keep_id")) & (F.col("digest") == F.col("own"))).select(
            "digest", "body", "keep_id", "group_size"
        ).distinct()
        found = (
            members.join(clashes, "digest", "left_anti")
            .join(groups, "digest")
            .unionByName(alike.join(leaders, ["digest", "body"]).drop("body"))
        )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Different texts stay apart, also where they share an id or have none.
    """
    place = lambda digest: F.struct(F.col(id_col).alias("id"), digest.alias("digest"))
    kept = exact_copies(docs, id_col, text_col).where("kept").select(place(F.col("digest")).alias("_place")).distinct()
    placed = docs.withColumn("_place", place(sha256(normalised(F.col(text_col)))))
    return placed.join(kept, "_place", "left_semi").dropDuplicates(["_place"]).select(*docs.columns)
