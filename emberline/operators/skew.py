"""Joins whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(rows: DataFrame, partners: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the one row that ``partners`` has for their ``key``, however uneven the keys are.

    ``counts`` has the key and, in its second column, its number of rows. A key
    that holds over a thousandth of all rows would fill one task. There are less
    than a thousand of them, so their list is broadcast; their rows are dealt over
    several tasks, each of which gets a copy of the partner.
    """
    count = counts.columns[1]
    share = max(1000, (counts.agg(F.sum(count)).first()[0] or 0) // 1000)
    hot = counts.where(F.col(count) > share).select(key, F.ceil(F.col(count) / share).cast("int").alias("_parts"))
    hot = F.broadcast(hot.checkpoint())
    deal = F.pmod(F.xxhash64(F.spark_partition_id(), *(c for c in rows.columns if c != key)), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(hot, key, "left").withColumn("_part", deal.cast("int")).drop("_parts")
    copied = partners.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.join(copied.drop("_parts"), [key, "_part"]).drop("_part")
