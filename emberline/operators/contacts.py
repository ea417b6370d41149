"""People who belong together because they share phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.components import connected_components
from emberline.operators.scratch import saved, scratch
from emberline.operators.skew import join_hot


def shared_phone_groups(people: DataFrame) -> DataFrame:
    """``id, group_id, size``: groups of entries that a chain of shared phone numbers joins.

    Numbers are compared by their digits alone; a number without digits joins
    nobody. ``group_id`` is the smallest id of the group. Each entry is linked to the
    first one with the same number, so a number that very many share costs one row each.
    """
    with scratch(people.sparkSession) as keep:
        digits = F.regexp_replace("phone.number", "[^0-9]", "")
        numbers = keep(people.select("id", F.explode("phones").alias("phone")).select("id", digits.alias("number")).where("number <> ''").distinct())
        shared = keep(numbers.groupBy("number").agg(F.count(F.lit(1)).alias("people"), F.min("id").alias("first")).where("people > 1"))
        links = join_hot(numbers, shared.select("number", "first"), shared.select("number", "people"), "number")
        found = connected_components(links.select(F.col("first").alias("a"), F.col("id").alias("b")))
        grouped = keep(people.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("group_id")))
        sizes = keep(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")))
        return saved(join_hot(grouped, sizes, sizes, "group_id").select("id", "group_id", "size"))
