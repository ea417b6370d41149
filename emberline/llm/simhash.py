"""SimHash fingerprints of documents, and the search for near ones."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIR = (1 << 32) + 1  # picks bits k and k + 32 of a shifted hash


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint``, a 64-bit number.

    Every word votes on each bit with its hash, weighted by the cube of its length
    up to ten letters, so that rare long words outweigh common short ones. Two
    bits are summed in one number, which holds for up to two million words. A
    null text or one without words has fingerprint 0. Rows that repeat the keys
    vote together.
    """
    words = texts.select(*keys, F.explode_outer(F.split(text_col, r"[\x20\x09-\x0D]+")).alias("word")).select(
        *keys,
        F.xxhash64("word").alias("hash"),
        F.coalesce(F.pow(F.least(F.length("word"), F.lit(10)), F.lit(3)).cast("long"), F.lit(0)).alias("weight"),
    )
    votes = words.groupBy(*keys).agg(
        F.sum("weight").alias("all"),
        *(
            F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"s{k}")
            for k in range(32)
        ),
    )
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"s{k}", 32)
        for bit, sum_of in ((k, low), (k + 32, high)):
            bits = bits.bitwiseOR(F.shiftleft((2 * sum_of > F.col("all")).cast("long"), bit))
    return votes.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def _tables(fingerprint: Column, radius: int, blocks: int) -> Column:
    edges = [64 * k // blocks for k in range(blocks + 1)]
    tables = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
        mask -= (1 << 64) if mask >> 63 else 0
        tables.append(F.struct(F.lit(number).alias("number"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*tables)


def near_fingerprints(asked: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``(asked, known, distance)`` of fingerprints that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; repeats and nulls are dropped, so
    copies of a text cost nothing. ``radius`` differing bits leave at least
    ``blocks - radius`` blocks untouched, so one table per such choice of blocks,
    joined on the bits in them, finds every pair.
    """
    side = lambda rows, name: (
        rows.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.explode(_tables(F.col(name), radius, blocks)).alias("slot"))
    )
    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("known")))
    left, right = side(asked, "asked"), side(known, "known")
    return (
        left.join(right, (left["slot"] == right["slot"]) & (distance <= radius))
        .select("asked", "known", distance.alias("distance"))
        .distinct()
    )


def next_ids(ids: DataFrame) -> DataFrame:
    """``(id, next)`` in descending order of id; after the smallest comes the largest.

    Ids are cut into ranges; within one a window finds the neighbour, and the
    borders come from a table with one row per range.
    """
    ranges = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        ids.select("id").dropna().distinct().repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()).checkpoint()
    )
    edges = dealt.groupBy("range").agg(F.max("id").alias("last"))
    order = Window.orderBy("range")
    edges = edges.select(
        "range", F.coalesce(F.lag("last").over(order), F.max("last").over(Window.partitionBy())).alias("before")
    )
    inside = F.lag("id").over(Window.partitionBy("range").orderBy("id"))
    return dealt.withColumn("next", inside).join(edges, "range").select("id", F.coalesce("next", "before").alias("next"))
